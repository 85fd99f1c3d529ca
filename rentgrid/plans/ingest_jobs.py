"""Collection loading jobs: lookups, income documents and incident files.

Each job writes its collection under a fresh folder of the work area and
returns the collection as read back, so the result reflects what was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgrid.plans.inputs import Inputs
from rentgrid.session import fresh_run_dir
from rentgrid.sources import ingest


def ingest_lookup_collections(spark: SparkSession, base: str) -> DataFrame:
    """Both lookups as collections, after checking ids; (collection, _id, name)."""
    t = Inputs(spark, base).tables
    target = fresh_run_dir(spark, "collections")
    ingest.ingest_lookups(t.rent_lookup, t.income_lookup, target)
    rent = spark.read.parquet(f"{target}/rent_lookup")
    inc = spark.read.parquet(f"{target}/income_lookup")
    return (rent.select(F.lit("rent_lookup").alias("collection"), "_id", F.col("ne").alias("name"))
            .unionByName(inc.select(F.lit("income_lookup").alias("collection"), "_id",
                                    F.col("neighborhood").alias("name"))))


INGEST_LOOKUP_COLLECTIONS_SQL = """
SELECT 'rent_lookup' AS collection, _id, ne AS name FROM rent_lookup
UNION ALL SELECT 'income_lookup', _id, neighborhood FROM income_lookup"""


def ingest_income_documents(spark: SparkSession, base: str) -> DataFrame:
    """The income documents as a collection, one row per document."""
    target = fresh_run_dir(spark, "collections")
    ingest.ingest_income_documents(Inputs(spark, base).tables.income_opendata, target)
    return spark.read.parquet(f"{target}/income_opendata")


INGEST_INCOME_DOCUMENTS_SQL = """
SELECT _id AS doc_id, neigh_name AS name, district_id, district_name, info FROM income_opendata"""


def ingest_incident_files(spark: SparkSession, base: str) -> DataFrame:
    """All incident rows as one collection with a single spaced count field."""
    target = fresh_run_dir(spark, "collections")
    ingest.ingest_incidents(Inputs(spark, base).tables.incidents, target)
    return spark.read.parquet(f"{target}/incidents")


INGEST_INCIDENT_FILES_SQL = """
SELECT source_file, Codi_Incident, Descripcio_Incident, Codi_Districte, Codi_Barri, Nom_barri, NK_Any,
       Mes_any, Numero_incidents_GUB, CodiIncident, DescripcioIncident, CodiDistricte, CodiBarri,
       NomBarri, NKAny, MesAny, coalesce(NumeroDIncidentsGUB, NombreDIncidentsGUB) AS NumeroDIncidentsGUB
FROM incidents"""
