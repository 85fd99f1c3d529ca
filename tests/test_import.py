"""From raw files to the formatted zone, and the command line's connector options."""

import glob
import json
import os
import shutil

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rentgrid.__main__ import arguments, scoring_topics
from rentgrid.operators import joins
from rentgrid.plans.consolidation import run_consolidation
from rentgrid.schemas import INCOME_OPENDATA, LISTINGS
from rentgrid.sources import ingest


def raw_files(spark, folder, count="4", first="2020_03_01_portal"):
    """A tiny market made up for the test: one neighborhood, one listing in two snapshots."""
    def put(name, rows):
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as out:
            json.dump(rows, out)
        return path

    collections = {
        "rent_lookup": put("rent.json", [{"_id": "Q1", "ne": "Raval", "di": "Center"}]),
        "income_lookup": put("income_names.json", [{"_id": "Q1", "neighborhood": "el Raval"}]),
        "income_opendata": put("income.json", [{"_id": "d1", "neigh_name": "el Raval", "info": [
            {"year": 2016, "pop": 100, "RFD": 70.0}, {"year": 2017, "pop": 200, "RFD": 90.0}]}])}
    put("incidents/2018.json", [{"Codi_Incident": "610", "Nom_barri": "el Raval", "NK_Any": 2018, "Numero_incidents_GUB": count},
                                {"Codi_Incident": "610", "Nom_barri": "el Raval", "NK_Any": 2018, "Numero_incidents_GUB": 2}])
    put("incidents/2019.json", [{"Codi Incident": "610", "Nom barri": "el Raval", "NK Any": "2019", "Número d'incidents GUB": "10"}])
    columns = [f for f in LISTINGS.fieldNames() if f != "snapshot"]
    for snapshot, price in ((first, 900.0), ("2020_02_01_portal", 800.0)):
        row = {"propertyCode": "7", "neighborhood": "Raval", "price": price}
        df = spark.createDataFrame([tuple(row.get(c) for c in LISTINGS.fieldNames())], LISTINGS)
        df.select(columns).write.parquet(os.path.join(folder, "listings", snapshot))
    return collections, os.path.join(folder, "incidents"), os.path.join(folder, "listings")


def test_raw_files_to_formatted_zone(spark, scratch):
    tables, zone = os.path.join(scratch, "tables"), os.path.join(scratch, "zone")
    ingest.import_tables(spark, tables, *raw_files(spark, scratch), options={"multiLine": "true"})
    run_consolidation(spark, tables, zone)
    row, = spark.read.parquet(zone).collect()
    assert (row.propertyCode, row.price, row.neighborhood_id) == ("7", 900.0, "Q1")
    assert (row.population, row.rfd, row.incidents) == (150.0, 80.0, 8.0)


def test_second_import_replaces_the_first_and_a_failed_one_changes_nothing(spark, scratch):
    tables = os.path.join(scratch, "tables")

    def rows(name):
        return sorted(map(str, spark.read.parquet(os.path.join(tables, f"{name}.parquet")).collect()))

    files = raw_files(spark, scratch)
    names = ["rent_lookup", "income_lookup", "income_opendata", "incidents", "listings"]
    ingest.import_tables(spark, tables, *files, options={"multiLine": "true"})
    first = [rows(name) for name in names]
    ingest.import_tables(spark, tables, *files, options={"multiLine": "true"})
    assert [rows(name) for name in names] == first and len(first[4]) == 2
    bad = raw_files(spark, os.path.join(scratch, "bad"), count="")
    with pytest.raises(PySparkException):
        ingest.import_tables(spark, tables, *bad, options={"multiLine": "true"})
    assert [rows(name) for name in names] == first


def test_quoted_numbers_count_and_unreadable_ones_fail(spark, scratch):
    def read(line):
        path = os.path.join(scratch, str(len(os.listdir(scratch))))
        with open(path, "w") as out:
            out.write(line)
        return ingest.read_collection(spark, path, INCOME_OPENDATA).collect()

    row, = read('{"_id": "d", "neigh_name ": " el Clot ", "district_id": "7", "info": [{"year": "2016", "pop": 5.0, "RFD": "70.5"}, null]}')
    assert (row.neigh_name, row.district_id, row.info) == (" el Clot ", 7, [(2016, 5, 70.5), None])
    assert read('{"_id": "d", "info": null}')[0].info is None
    for bad in ('"district_id": "seven"', '"district_id": 7.5', '"info": [{"pop": ""}]', '"info": [{"RFD": "1,5"}]', '"district_id": 3000000000', '"info": ['):
        with pytest.raises((PySparkException, Py4JJavaError)):
            read('{"_id": "d", ' + bad + "}")


def test_one_incident_file_is_read_in_parts(spark, scratch):
    # Names made up for the test; a brace in a text must not end its record.
    names = [f'el "Clot" {n}' for n in range(300)]
    texts = {"plain.json": names, "braces.json": ["a } b", "{", "}, {"], "none.json": []}
    for file, found in texts.items():
        with open(os.path.join(scratch, file), "w") as out:
            json.dump([{"Nom_barri": name, "NK_Any": 2016, "Numero_incidents_GUB": "4"} for name in found], out, indent=1 if found == names else None)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        one = ingest.read_incident_json(spark, os.path.join(scratch, "plain.json"))
        assert len({r[0] for r in one.select(F.spark_partition_id()).collect()}) > 1
        got = ingest.read_incident_json(spark, scratch).select("source_file", "Nom_barri", "NK_Any", "Numero_incidents_GUB").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(map(tuple, got)) == sorted((file, name, 2016, 4) for file, found in texts.items() for name in found)
    for n, bad in enumerate(('[{"NK_Any": 2016}', '[{"NK_Any": 2016} {"NK_Any": 2017}]', '[{"NK_Any": 2016}, {"NK_Any": 20')):
        path = os.path.join(scratch, f"bad-{n}")
        with open(path, "w") as out:
            out.write(bad)
        with pytest.raises((PySparkException, Py4JJavaError)):
            ingest.read_incident_json(spark, path).collect()


@pytest.mark.parametrize("bad", [{"count": "4 or 5"}, {"first": "newest"}])
def test_import_fails_on_bad_counts_and_undated_listings(spark, scratch, bad):
    files = raw_files(spark, scratch, **bad)
    with pytest.raises(PySparkException):
        ingest.import_tables(spark, os.path.join(scratch, "tables"), *files, options={"multiLine": "true"})


def test_snapshot_names_come_from_rows_folders_or_files(spark, scratch):
    _, _, listings = raw_files(spark, scratch)
    row = spark.read.schema(LISTINGS).parquet(os.path.join(listings, "2020_02_01_portal"))
    row.withColumn("snapshot", F.lit("2020_05_01_own")).write.parquet(os.path.join(listings, "2020_04_01_portal"))
    row.coalesce(1).write.parquet(os.path.join(scratch, "one"))
    written, = glob.glob(os.path.join(scratch, "one", "*.parquet"))
    os.makedirs(os.path.join(listings, "undated"))
    shutil.copy(written, os.path.join(listings, "undated", "2020_06_01_file.snappy.parquet"))
    df = ingest.read_listing_folders(spark, listings)
    assert df.columns == LISTINGS.fieldNames()
    assert sorted(r.snapshot for r in df.collect()) == ["2020_02_01_portal", "2020_03_01_portal", "2020_05_01_own", "2020_06_01_file"]
    # The folder's name is cut out of a row's path once, however often it is used.
    assert df.select("snapshot")._jdf.queryExecution().optimizedPlan().toString().count("/([^/]+)/[^/]+$") == 1


def test_every_topic_has_its_own_options():
    args = arguments(["score", "--model", "m", "--source", "offers", "--sink", "scored", "--quarantine", "bad", "--checkpoint", "c",
                      "--source-option", "kafka.bootstrap.servers=a:1", "--sink-option", "kafka.bootstrap.servers=b:2",
                      "--quarantine-option", "compression=zstd"])
    assert [t.options for t in scoring_topics(args)] == [
        {"kafka.bootstrap.servers": "a:1"}, {"kafka.bootstrap.servers": "b:2"}, {"compression": "zstd"}]


def test_wide_rows_are_not_broadcast(spark):
    big = spark.createDataFrame([("a",), ("b",)], "name string")
    small = spark.createDataFrame([("a", "x" * 5000)], "k string, note string")
    assert joins.table_size(small)[0] == 1 and 5000 < joins.table_size(small)[1] < 5100
    spark.conf.set(joins.MAX_BROADCAST_BYTES_CONF, "1000")
    try:
        out = joins.join_small(big, small, "name", "k")
        assert "__salt" in out._jdf.queryExecution().executedPlan().toString()
        assert [r.name for r in out.collect()] == ["a"]
    finally:
        spark.conf.unset(joins.MAX_BROADCAST_BYTES_CONF)
