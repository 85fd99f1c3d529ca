"""Hourly figures over a made-up offer topic: late records, any order, restarts."""

import datetime
import os
import random

import pytest
from pyspark.sql import Row

from rentgrid import schemas
from rentgrid.operators import messages, rooms
from rentgrid.streaming import hours
from rentgrid.streaming.io import Topic

START = datetime.datetime(2021, 6, 1, tzinfo=datetime.timezone.utc)


@pytest.fixture(scope="module")
def model_path(spark, tmp_path_factory):
    # Cheap rents have 1 room, dear ones 3.
    rows = [Row(neighborhood_id=f"Q{i % 3}", price=500.0 + i % 7 + 2500 * (i % 2), label=1.0 + 2 * (i % 2)) for i in range(200)]
    examples = spark.createDataFrame(rows)
    path = str(tmp_path_factory.mktemp("hourly") / "model")
    rooms.save_model(rooms.fit_room_classifier(examples, rooms.vocabulary(examples)), path)
    return path


def record(offset, minute, value):
    return Row(key=None, value=bytearray(value.encode()), topic="offers", partition=0, offset=offset,
               timestamp=START + datetime.timedelta(minutes=minute), timestampType=0)


RECORDS = [record(k, minute, value) for k, (minute, value) in enumerate([
    (0, "a,Q1,500"), (59, "b,Q1,3000"), (60, "c,Q1,501"), (61, "c,Q1,501"), (5, "d,,3001"), (130, "bad"),
    (180, "e,Q9,+0502"), (10_000, "f,Q1,3002"), (1, "late,Q1,502")])]


def put(spark, inbox, name, records):
    spark.createDataFrame(records, schemas.RENT_MESSAGES).coalesce(1).write.parquet(os.path.join(inbox, name))


def figures(df):
    return {((r.hour_start - datetime.datetime(2021, 6, 1)).total_seconds() / 3600, r.neighborhood_id):
            (r.offers, r.avg_price, r.avg_predicted_rooms) for r in df.collect()}


def test_late_records_count_in_their_own_hour_after_a_restart(spark, scratch, model_path):
    inbox, sink = os.path.join(scratch, "inbox"), Topic("parquet", os.path.join(scratch, "hours"))

    def drain():
        hours.run_hourly_predictions(spark, Topic("parquet", inbox + "/*"), model_path, sink, os.path.join(scratch, "checkpoint"),
                                     {"availableNow": True}, max_files_per_trigger=1).awaitTermination()
        return figures(hours.read_hourly_predictions(spark, sink))

    put(spark, inbox, "1", RECORDS[:4])
    put(spark, inbox, "2", RECORDS[4:8])
    before = drain()
    assert before[0, "Q1"] == (2, 1750.0, 2.0) and before[1, "Q1"] == (2, 501.0, 1.0)
    assert drain() == before
    put(spark, inbox, "3", RECORDS[8:])
    after = drain()
    assert after[0, "Q1"][:2] == (3, 4002 / 3)
    assert after == before | {(0, "Q1"): after[0, "Q1"]}
    assert after[0, ""][0] == after[3, "Q9"][0] == after[166, "Q1"][0] == 1 and len(after) == 5


def test_order_and_batches_change_nothing(spark, scratch, model_path):
    want = figures(hours.hourly_predictions(rooms.predict_rooms(
        rooms.load_model(model_path), messages.parse_messages(spark.createDataFrame(RECORDS, schemas.RENT_MESSAGES)))))
    shuffled = random.Random(1).sample(RECORDS, len(RECORDS))
    for k in range(0, len(shuffled), 2):
        put(spark, os.path.join(scratch, "inbox"), str(k), shuffled[k:k + 2])
    sink = Topic("parquet", os.path.join(scratch, "hours"))
    hours.run_hourly_predictions(spark, Topic("parquet", os.path.join(scratch, "inbox/*")), model_path, sink,
                                 os.path.join(scratch, "checkpoint"), {"availableNow": True}, max_files_per_trigger=1).awaitTermination()
    assert figures(hours.read_hourly_predictions(spark, sink)) == want


def test_output_may_not_feed_the_input(spark, model_path):
    topic = Topic("kafka", "offers", {"kafka.bootstrap.servers": "b:9092"})
    with pytest.raises(ValueError):
        hours.run_hourly_predictions(spark, topic, model_path, topic, "unused")
