"""The consolidation never replaces good output with a bad or empty result."""

import os

import pytest
from pyspark.sql import Row

from rentgrid import schemas
from rentgrid.operators import incidents
from rentgrid.plans import consolidation
from rentgrid.sources import ingest


def _write_tables(spark, base, incident_rows, lookup_name="Alpha"):
    listing = {f.name: None for f in schemas.LISTINGS.fields}
    listing.update(propertyCode="p1", snapshot="2020_01_01_portal", neighborhood="Alpha", price=1.0, size=1.0)
    tables = {
        "listings": [Row(**listing)],
        "rent_lookup": [Row(_id="Q1", ne=lookup_name, ne_n=None, di=None, di_n=None)],
        "income_lookup": [Row(_id="Q1", neighborhood="el Alpha", neighborhood_n=None, district=None, district_n=None)],
        "income_opendata": [Row(_id="d1", neigh_name="el Alpha", district_id=1, district_name="x",
                                info=[Row(year=2017, pop=10, RFD=1.0)])],
        "incidents": incident_rows,
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLE_SCHEMAS[name]).write.parquet(os.path.join(base, f"{name}.parquet"))


def _incident(code, n):
    row = {f.name: None for f in schemas.INCIDENTS.fields}
    row.update(source_file="f.json", Codi_Incident=code, Nom_barri="el Alpha", NK_Any=2017, Numero_incidents_GUB=n)
    return Row(**row)


def _existing_table(spark, path):
    spark.createDataFrame([Row(marker="old")]).write.parquet(path)


def test_zero_incident_total_fails_and_writes_nothing(spark, scratch):
    base = os.path.join(scratch, "in")
    _write_tables(spark, base, [_incident("610", 0), _incident("21M", 5)])
    out = os.path.join(scratch, "zone")
    _existing_table(spark, out)
    with pytest.raises(Exception, match="incident total"):
        consolidation.run_consolidation(spark, base, out)
    assert [r.marker for r in spark.read.parquet(out).collect()] == ["old"]


def test_missing_incident_total_fails(spark, scratch):
    base = os.path.join(scratch, "in")
    _write_tables(spark, base, [_incident("611", 3)])
    with pytest.raises(Exception, match="incident total"):
        incidents.guarded_total(incidents.average_yearly(incidents.totals_per_name_year(
            incidents.theft_rows(spark.read.parquet(os.path.join(base, "incidents.parquet")))))).collect()


def test_empty_result_keeps_existing_table(spark, scratch):
    base = os.path.join(scratch, "in")
    _write_tables(spark, base, [_incident("610", 4)], lookup_name="Elsewhere")
    out = os.path.join(scratch, "zone")
    _existing_table(spark, out)
    with pytest.raises(consolidation.EmptyResultError):
        consolidation.run_consolidation(spark, base, out)
    assert [r.marker for r in spark.read.parquet(out).collect()] == ["old"]


def test_lookup_with_repeated_or_missing_id_is_refused(spark, scratch):
    good = spark.createDataFrame([Row(_id="Q1", ne="a"), Row(_id="Q2", ne="b")])
    repeated = spark.createDataFrame([Row(_id="Q1", ne="a"), Row(_id="Q1", ne="b")])
    missing = spark.createDataFrame([Row(_id="Q1", ne="a"), Row(_id=None, ne="b")], "_id string, ne string")
    target = os.path.join(scratch, "collections")
    for bad in (repeated, missing):
        with pytest.raises(ingest.DocumentIdError):
            ingest.ingest_lookups(good, bad, target)
        assert not os.path.exists(target)


def test_ingest_rerun_replaces(spark, scratch):
    rent = spark.createDataFrame([Row(_id="Q1", ne="a")])
    inc = spark.createDataFrame([Row(_id="Q1", neighborhood="el a")])
    target = os.path.join(scratch, "collections")
    ingest.ingest_lookups(rent, inc, target)
    ingest.ingest_lookups(rent, inc, target)
    assert spark.read.parquet(os.path.join(target, "rent_lookup")).count() == 1


def test_incident_json_with_spaced_field_names(spark, scratch):
    # Two made-up yearly files, one per layout, each a JSON array.
    folder = os.path.join(scratch, "raw")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.json"), "w", encoding="utf-8") as fh:
        fh.write('[{"Codi_Incident": "610", "Nom_barri": "el Alpha", "NK_Any": 2016, "Numero_incidents_GUB": 4}]')
    with open(os.path.join(folder, "b.json"), "w", encoding="utf-8") as fh:
        fh.write('[{"Codi Incident": "610", "Nom barri": "la Beta", "NK Any": 2018, '
                 '"Número d\'incidents GUB": 6},\n {"Codi Incident": "0610", "Nom barri": "x", '
                 '"NK Any": 2018, "Nombre d\'incidents GUB": 2}]')
    df = ingest.read_incident_json(spark, folder)
    assert df.columns == [f.name for f in schemas.INCIDENTS.fields]
    got = sorted((r.source_file, r.CodiIncident, r.NumeroDIncidentsGUB, r.NombreDIncidentsGUB,
                  r.Numero_incidents_GUB) for r in df.collect())
    assert got == [("a.json", None, None, None, 4), ("b.json", "0610", None, 2, None),
                   ("b.json", "610", 6, None, None)]
    assert sorted(r.name for r in incidents.theft_rows(df).collect()) == ["el Alpha", "la Beta"]


def test_json_collections_are_loaded_with_declared_schemas(spark, scratch):
    # Made-up lookup and income documents, one JSON object per line.
    folder = os.path.join(scratch, "json")
    os.makedirs(folder)
    with open(os.path.join(folder, "rent.json"), "w", encoding="utf-8") as fh:
        fh.write('{"_id": "Q1", "ne": "Alpha", "extra": 1}\n{"_id": "Q2", "ne": null}\n')
    with open(os.path.join(folder, "income.json"), "w", encoding="utf-8") as fh:
        fh.write('{"_id": "d1", "neigh_name": "el Alpha", "info": [{"RFD": 90.5, "pop": 10, "year": 2017}]}\n'
                 '{"_id": "d2", "neigh_name": "la Beta", "info": []}\n')
    target = os.path.join(scratch, "collections")
    ingest.ingest_json_collections(spark, {"rent_lookup": os.path.join(folder, "rent.json"),
                                           "income_opendata": os.path.join(folder, "income.json")}, target)
    rent = spark.read.parquet(os.path.join(target, "rent_lookup"))
    assert rent.schema == schemas.RENT_LOOKUP and rent.count() == 2
    docs = {r["_id"]: r["info"] for r in spark.read.parquet(os.path.join(target, "income_opendata")).collect()}
    assert docs["d1"][0]["pop"] == 10 and docs["d1"][0]["RFD"] == 90.5 and docs["d2"] == []
