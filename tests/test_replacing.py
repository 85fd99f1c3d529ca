"""Stored tables stay complete when a writer stops before, during or after the replacement."""

import pytest
from pyspark.sql import Row

from rentgrid.operators import incidents
from rentgrid.operators.messages import parse_messages, quarantine_messages
from rentgrid.schemas import RENT_MESSAGES
from rentgrid.sources import sinks
from rentgrid.streaming import listings as listing_stream


def _stop(*_):
    raise RuntimeError("stopped")


def test_all_tables_are_replaced_or_none(spark, scratch):
    paths = [f"{scratch}/a", f"{scratch}/b"]

    def values():
        return [[r.v for r in spark.read.parquet(p).collect()] for p in paths if sinks.path_exists(spark, p)]

    def written(value, accept=lambda: None):
        sinks.replace_together(spark, {p: spark.createDataFrame([Row(v=value)]) for p in paths}, accept)

    with pytest.raises(RuntimeError):
        written(0, _stop)
    assert values() == []
    written(1)
    with pytest.raises(RuntimeError):
        written(2, _stop)
    failing = spark.range(1).selectExpr("raise_error('stopped') AS v")
    with pytest.raises(Exception, match="stopped"):
        sinks.replace_together(spark, {paths[0]: spark.createDataFrame([Row(v=3)]), paths[1]: failing})
    assert values() == [[1], [1]]
    written(4)
    assert values() == [[4], [4]]


def test_catalog_table_reads_the_folder_switched_to(spark, scratch):
    for value in (1, 2):
        spark.createDataFrame([Row(v=value)]).write.parquet(f"{scratch}/{value}")
        sinks.switch_table(spark, "switched_zone", f"{scratch}/{value}")
        assert [r.v for r in spark.table("switched_zone").collect()] == [value]
    spark.sql("DROP TABLE switched_zone")
    assert sinks.path_exists(spark, f"{scratch}/1")


def _rows(spark, *rows):
    from rentgrid import schemas
    from rentgrid.operators.listings import flatten_listings
    full = [{"propertyCode": code, "snapshot": snapshot, "price": price} for code, snapshot, price in rows]
    return flatten_listings(spark.createDataFrame([Row(**{f.name: r.get(f.name) for f in schemas.LISTINGS}) for r in full], schemas.LISTINGS), keep_snapshot=True)


def test_listing_batch_that_stops_loses_nothing(spark, scratch, monkeypatch):
    table = f"{scratch}/latest"
    first = _rows(spark, *[(str(k), "2020_01_01_x", 1.0) for k in range(20)])
    second = _rows(spark, ("3", "2020_02_01_x", 2.0), ("99", "2020_02_01_x", 2.0))

    def prices():
        return {r.propertyCode: r.price for r in listing_stream.read_latest_listings(spark, table).collect()}

    def damage(merged, path):
        # One of the buckets has lost rows when the writer stops.
        replace(merged.limit(1), path)
        _stop()

    assert prices() == {}
    replace = listing_stream.replace_buckets
    for epoch, (batch, before, after) in enumerate(((first, 0, 20), (second, 20, 21))):
        for stop in (_stop, damage):
            monkeypatch.setattr(listing_stream, "replace_buckets", stop)
            with pytest.raises(RuntimeError):
                listing_stream.upsert_writer(spark, table, 4, f"{scratch}/work")(batch, epoch)
            assert stop is damage or len(prices()) == before
        monkeypatch.setattr(listing_stream, "replace_buckets", replace)
        for _ in range(2):
            listing_stream.upsert_writer(spark, table, 4, f"{scratch}/work")(batch, epoch)
            assert len(prices()) == after
    assert prices()["3"] == 2.0 and prices()["4"] == 1.0


def test_price_followed_by_a_line_break_is_malformed(spark):
    values = [b"t,Q1,500", b"t,Q1,500\n", b"t,Q1,500\r\n", b"t,Q1,\n500", b"t,Q1,+7"]
    rows = [Row(**{f.name: None for f in RENT_MESSAGES} | {"value": bytearray(v), "offset": k}) for k, v in enumerate(values)]
    records = spark.createDataFrame(rows, RENT_MESSAGES)
    assert sorted(r.offset for r in parse_messages(records).collect()) == [0, 4]
    assert sorted(r.offset for r in quarantine_messages(records).collect()) == [1, 2, 3]


def test_zero_incident_total_fails_even_when_only_counted(spark):
    averages = spark.createDataFrame([("a", 0.0)], "name string, incidents double")
    with pytest.raises(Exception, match="zero or missing"):
        incidents.guarded_total(averages).count()


def test_rows_of_a_bucket_come_together_before_they_are_written(spark, scratch):
    rows = spark.range(0, 80, 1, 4).selectExpr("id", f"CAST(id % 2 AS INT) AS {listing_stream.BUCKET}")
    listing_stream.replace_buckets(rows, f"{scratch}/table")
    written = spark.read.parquet(f"{scratch}/table")
    assert sorted(r.id for r in written.collect()) == list(range(80))
    assert len(written.inputFiles()) == 2
