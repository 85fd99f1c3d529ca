"""Police incident operators.

Incident rows come from yearly files in two layouts: an underscored one
(``Codi_Incident``, ``Nom_barri`` ...) and a spaced one whose field names had
spaces (``CodiIncident``, ``NomBarri`` ...). The spaced count field is spelled
``NumeroDIncidentsGUB`` in some files and ``NombreDIncidentsGUB`` in others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentgrid.functions.columns import text_equals_any
from rentgrid.operators.lookups import resolve

# The incident code of thefts and other acts against private property.
THEFT_CODE = "610"

UNDERSCORED = {"code": "Codi_Incident", "name": "Nom_barri", "year": "NK_Any",
               "count": "Numero_incidents_GUB"}
SPACED = {"code": "CodiIncident", "name": "NomBarri", "year": "NKAny",
          "count": "NumeroDIncidentsGUB", "count_alt": "NombreDIncidentsGUB"}


def _spaced_count():
    return F.coalesce(F.col(SPACED["count"]), F.col(SPACED["count_alt"]))


def unify_count_spellings(incidents: DataFrame) -> DataFrame:
    """All columns unchanged, except that the spaced count takes its value from
    either spelling and the second spelling is dropped."""
    cols = [(_spaced_count().alias(SPACED["count"]) if c == SPACED["count"] else F.col(c))
            for c in incidents.columns if c != SPACED["count_alt"]]
    return incidents.select(*cols)


def filter_incident_code(incidents: DataFrame, code: str = THEFT_CODE) -> DataFrame:
    """Rows whose code in either layout equals ``code`` as exact text ('0610',
    ' 610' or '2610' do not match 610); a NULL code never matches."""
    return incidents.where(text_equals_any(code, UNDERSCORED["code"], SPACED["code"]))


def unify_incident_layouts(incidents: DataFrame) -> DataFrame:
    """(name, year, n) taken per row from the layout whose name is not NULL,
    underscored first; rows with neither name are left out."""
    under = F.col(UNDERSCORED["name"]).isNotNull()
    spaced = F.col(SPACED["name"]).isNotNull()
    return (incidents.where(under | spaced)
            .select(F.when(under, F.col(UNDERSCORED["name"])).otherwise(F.col(SPACED["name"])).alias("name"),
                    F.when(under, F.col(UNDERSCORED["year"])).otherwise(F.col(SPACED["year"])).alias("year"),
                    F.when(under, F.col(UNDERSCORED["count"])).otherwise(_spaced_count()).alias("n")))


def theft_rows(incidents: DataFrame, code: str = THEFT_CODE) -> DataFrame:
    """(name, year, n) of the rows with incident ``code``, both layouts unified.

    The code filter comes first so that it reaches the Parquet scan."""
    return unify_incident_layouts(filter_incident_code(incidents, code))


def totals_per_name_year(rows: DataFrame) -> DataFrame:
    """Sum of counts per (name, year) as a 64-bit integer; NULL when all are NULL."""
    return rows.groupBy("name", "year").agg(F.sum(F.col("n").cast("bigint")).alias("n"))


def average_yearly(totals: DataFrame) -> DataFrame:
    """Mean yearly total per name over the years that have rows."""
    return totals.groupBy("name").agg(F.avg("n").alias("incidents"))


def guarded_total(averages: DataFrame) -> DataFrame:
    """One row with the sum of the yearly averages. Reading it in any way, also only
    counting it, fails when the sum is missing or zero: the check is a filter, which
    no later step can leave out."""
    total = F.col("total_incidents")
    sound = F.when(total.isNull() | (total == 0),
                   F.raise_error(F.lit("incident total is zero or missing; refusing to continue")).cast("boolean")).otherwise(F.lit(True))
    return averages.agg(F.sum("incidents").cast("double").alias("total_incidents")).where(sound)


def resolve_incidents(averages: DataFrame, income_names: DataFrame) -> DataFrame:
    """Yearly averages per name, re-keyed by id through the income lookup."""
    return resolve(averages, "name", income_names, drop_name=True).select("neighborhood_id", "incidents")


def yearly_by_id(totals: DataFrame, income_names: DataFrame) -> DataFrame:
    """Totals per (neighborhood id, year), summed over the names that map to the id."""
    return (resolve(totals, "name", income_names)
            .groupBy("neighborhood_id", "year")
            .agg(F.sum("n").alias("incidents")))


def yearly_changes(yearly: DataFrame) -> DataFrame:
    """Each (neighborhood id, year) with data, its previous year with data and the change
    since; a year without data is skipped, a total of 0 is data."""
    before = Window.partitionBy("neighborhood_id").orderBy("year")
    known = yearly.where(F.col("year").isNotNull() & F.col("incidents").isNotNull())
    return (known.withColumn("previous_year", F.lag("year").over(before)).withColumn("previous_incidents", F.lag("incidents").over(before))
            .withColumn("change", F.col("incidents") - F.col("previous_incidents")))


def code_summary(incidents: DataFrame) -> DataFrame:
    """Rows, incident total and distinct names per raw code and year.

    The layout is the underscored one when its code is not NULL, else the spaced one.
    """
    under = F.col(UNDERSCORED["code"]).isNotNull()

    def pick(underscored, spaced):
        return F.when(under, F.col(underscored)).otherwise(spaced)

    rows = incidents.select(
        pick(UNDERSCORED["code"], F.col(SPACED["code"])).alias("code"),
        pick(UNDERSCORED["year"], F.col(SPACED["year"])).alias("year"),
        pick(UNDERSCORED["count"], _spaced_count()).alias("n"),
        pick(UNDERSCORED["name"], F.col(SPACED["name"])).alias("name"))
    return rows.groupBy("code", "year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("n").cast("bigint")).alias("incidents"),
        F.countDistinct("name").alias("names"))


def file_quality(incidents: DataFrame) -> DataFrame:
    """Per source file: rows, exact repeated rows, rows filling both layouts'
    names, rows with neither name, and rows whose year (from the layout chosen
    by name, underscored first) differs from the four-digit year in the file name."""
    distinct_rows = incidents.groupBy(*incidents.columns).agg(F.count(F.lit(1)).alias("__n"))
    n = F.col("__n")
    under = F.col(UNDERSCORED["name"]).isNotNull()
    spaced = F.col(SPACED["name"]).isNotNull()
    year = F.when(under, F.col(UNDERSCORED["year"])).when(spaced, F.col(SPACED["year"]))
    file_year = F.regexp_extract("source_file", r"(\d{4})", 1).try_cast("int")
    return distinct_rows.groupBy("source_file").agg(
        F.sum(n).alias("rows"),
        (F.sum(n) - F.count(F.lit(1))).alias("repeated_rows"),
        F.sum(F.when(under & spaced, n).otherwise(0)).alias("both_layouts"),
        F.sum(F.when(~under & ~spaced, n).otherwise(0)).alias("no_name"),
        F.sum(F.when(year != file_year, n).otherwise(0)).alias("other_year"))
