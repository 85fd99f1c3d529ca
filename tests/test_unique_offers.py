"""Offers delivered twice by a made-up topic: late, in other partitions, across a restart."""

import datetime
import os

import pytest
from pyspark.sql import Row

from rentgrid import schemas
from rentgrid.streaming import repeats
from rentgrid.streaming.io import Topic, read_batches

START = datetime.datetime(2021, 6, 1, tzinfo=datetime.timezone.utc)


def put(spark, inbox, name, values, partition=0):
    rows = [Row(key=None, value=None if v is None else bytearray(v.encode()), topic="offers", partition=partition, offset=k,
                timestamp=START + datetime.timedelta(days=int(name)), timestampType=0) for k, v in enumerate(values)]
    spark.createDataFrame(rows, schemas.RENT_MESSAGES).coalesce(1).write.parquet(os.path.join(inbox, name))


def test_repeats_are_recognised_late_and_after_a_restart(spark, scratch):
    inbox, sink = os.path.join(scratch, "inbox"), Topic("parquet", os.path.join(scratch, "offers"))

    def drain():
        repeats.run_unique_offers(spark, Topic("parquet", inbox + "/*"), sink, os.path.join(scratch, "checkpoint"),
                                  {"availableNow": True}, max_files_per_trigger=1).awaitTermination()
        return read_batches(spark, sink, repeats.OFFER_SCHEMA).collect()

    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass", None)
    put(spark, inbox, "1", ["a,Q1,500", "a,Q1,+500,more", "A,Q1,500", "a,,500", "a,Q1", None])
    put(spark, inbox, "2", ["a,Q1,0500", "a,Q1,501"], partition=1)
    first = drain()
    assert sorted((r.tag, r.neighborhood_id, r.price) for r in first) == [
        ("A", "Q1", 500), ("a", "", 500), ("a", "Q1", 500), ("a", "Q1", 501)]
    put(spark, inbox, "400", ["a,Q1,500", "a ,Q1,500", "a,Q1,501"])
    second = drain()
    assert len(second) == 5 and set(first) < set(second)
    late = next(r for r in second if r.tag == "a ")
    assert (late.partition, late.offset) == (0, 1)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) == before


def test_output_may_not_feed_the_input(spark, scratch):
    with pytest.raises(ValueError):
        repeats.run_unique_offers(spark, Topic("parquet", scratch), Topic("parquet", f"{scratch}/out"), "unused")
