"""Classifier behaviour and streaming restarts, on small rows built here."""

import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import Row
from pyspark.sql import functions as F

from rentgrid import schemas
from rentgrid.operators import listings, messages, rooms
from rentgrid.streaming import listings as listing_stream
from rentgrid.streaming import offers
from rentgrid.streaming.io import Topic, read_batches


def test_encoder_gives_minus_one_for_unknown_and_null(spark):
    df = spark.createDataFrame([Row(propertyCode="a", neighborhood_id="Q2"), Row(propertyCode="b", neighborhood_id="Q9"),
                                Row(propertyCode="c", neighborhood_id=None)], "propertyCode string, neighborhood_id string")
    coded = PipelineModel(rooms.neighborhood_encoder(["Q1", "Q2", "it's"])).transform(df)
    assert {r.propertyCode: r.code for r in coded.collect()} == {"a": 1, "b": -1, "c": -1}
    assert {r.propertyCode: r.code for r in rooms.encode_ids(df).collect()} == {"a": 0, "b": 1, "c": -1}


def test_codes_of_very_many_ids(spark):
    n = 120_000
    df = spark.range(n).select(F.col("id").cast("string").alias("propertyCode"), F.format_string("Q%07d", F.lit(n - 1) - F.col("id")).alias("neighborhood_id"))
    assert rooms.encode_ids(df).where(F.col("code") + F.col("propertyCode").cast("int") != n - 1).count() == 0
    vocab = rooms.vocabulary(df)
    assert len(vocab) == n
    coded = PipelineModel(rooms.neighborhood_encoder(vocab)).transform(df)
    assert coded.where(F.col("code") + F.col("propertyCode").cast("int") != n - 1).count() == 0


def test_metrics_on_known_predictions(spark):
    df = spark.createDataFrame([Row(label=1.0, prediction=p) for p in (1.0, 1.0, 2.0)] + [Row(label=2.0, prediction=2.0)])
    m = rooms.evaluation(df).first()
    assert m.test_rows == 4 and m.accuracy == pytest.approx(0.75) and m.weighted_recall == pytest.approx(0.75)


def test_split_is_repeatable_and_about_sixty_percent(spark):
    df = spark.range(20000).select(F.col("id").cast("string").alias("propertyCode"), F.lit("Q1").alias("neighborhood_id"))
    a = rooms.assign_side(df.repartition(7)).where("side = 'train'")
    b = rooms.assign_side(df.repartition(2)).where("side = 'train'")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert abs(a.count() / 20000 - 0.6) < 0.01


@pytest.fixture(scope="module")
def separable(spark):
    # Rent decides the room count: cheap rents are 1 room, dear ones 3 rooms.
    rows = [Row(propertyCode=str(i), neighborhood_id=f"Q{i % 3}", rooms=1 if i % 2 else 3,
                price=float(500 + (i % 7)) if i % 2 else float(3000 + (i % 11)), label=1.0 if i % 2 else 3.0)
            for i in range(600)]
    return spark.createDataFrame(rows)


def test_classifier_beats_majority_and_reloads(spark, separable, scratch):
    vocab = rooms.vocabulary(separable)
    model = rooms.fit_room_classifier(separable, vocab)
    path = os.path.join(scratch, "model")
    rooms.save_model(model, path)
    rooms.save_model(model, path)
    reloaded = rooms.load_model(path)
    a = rooms.predict_rooms(model, separable).select("propertyCode", "predicted_rooms")
    b = rooms.predict_rooms(reloaded, separable).select("propertyCode", "predicted_rooms")
    assert a.exceptAll(b).count() == 0
    acc = rooms.evaluation(reloaded.transform(separable)).first().accuracy
    majority = max(separable.groupBy("label").count().collect(), key=lambda r: r[1])[1] / separable.count()
    assert acc > majority + 0.2


def test_counted_examples_give_the_fit_of_all_examples(spark):
    # Made-up examples in which every combination occurs several times and no class is certain.
    combinations = [(f"Q{i % 3}", 600.0 + 200 * (i % 5), float((i * i + i % 4) % 3)) for i in range(40)]
    examples = spark.createDataFrame([c for k, c in enumerate(combinations) for _ in range(1 + k % 5)], "neighborhood_id string, price double, label double")
    counted = rooms.counted_examples(examples)
    assert counted.count() == len(set(combinations)) and counted.agg(F.sum("n")).first()[0] == examples.count()
    vocab = rooms.vocabulary(examples)
    plain = rooms.room_classifier(vocab).fit(rooms._nominal_label(examples.withColumn("n", F.lit(1.0)), 3))
    weighted = rooms.fit_room_classifier(examples, vocab, 3)
    a, b = ([r.probability for r in model.transform(examples.distinct().orderBy(*examples.columns)).collect()] for model in (plain, weighted))
    assert max(abs(x - y).max() for x, y in zip((p.toArray() for p in a), (p.toArray() for p in b))) < 1e-3
    assert [p.toArray().argmax() for p in a] == [p.toArray().argmax() for p in b]


def _write_messages(spark, folder, name, values, start):
    rows = [Row(key=None, value=bytearray(v.encode()), topic="offers", partition=0, offset=start + i,
                timestamp=None, timestampType=0) for i, v in enumerate(values)]
    spark.createDataFrame(rows, schemas.RENT_MESSAGES).coalesce(1).write.parquet(os.path.join(folder, name))


def test_scoring_restart_adds_no_duplicates(spark, separable, scratch):
    model_path = os.path.join(scratch, "model")
    rooms.save_model(rooms.fit_room_classifier(separable, rooms.vocabulary(separable)), model_path)
    inbox = os.path.join(scratch, "inbox")
    source = Topic("parquet", inbox + "/*")
    sink, quarantine = Topic("parquet", os.path.join(scratch, "scored")), Topic("parquet", os.path.join(scratch, "bad"))
    # Made-up offers, one malformed.
    _write_messages(spark, inbox, "b1", ["t1,Q1,510", "t2,Q2,3005", "oops"], 0)
    offers.run_scoring(spark, source, model_path, sink, quarantine, os.path.join(scratch, "cp"),
                       {"availableNow": True}).awaitTermination()
    _write_messages(spark, inbox, "b2", ["t3,Q9,3001"], 3)
    offers.run_scoring(spark, source, model_path, sink, quarantine, os.path.join(scratch, "cp"),
                       {"availableNow": True}).awaitTermination()
    scored = read_batches(spark, sink, offers.SCORED_SCHEMA)
    assert sorted(r.offset for r in scored.collect()) == [0, 1, 3]
    rejected = read_batches(spark, quarantine, offers.QUARANTINE_SCHEMA)
    assert [r.reason for r in rejected.collect()] == ["too_few_fields"]
    lines = {r.offset: r.line for r in scored.collect()}
    assert lines[0].startswith("t1,Q1,510,") and lines[3].startswith("t3,Q9,3001,")
    batch = {r.propertyCode: r.predicted_rooms for r in rooms.predict_rooms(
        rooms.load_model(model_path), spark.createDataFrame([Row(propertyCode="x", neighborhood_id="Q1", price=510)])).collect()}
    assert {r.offset: r.predicted_rooms for r in scored.collect()}[0] == batch["x"]
    with pytest.raises(ValueError):
        offers.run_scoring(spark, source, model_path, source, quarantine, os.path.join(scratch, "cp2"))


def test_offer_stats_survive_restart(spark, scratch):
    inbox = os.path.join(scratch, "inbox")
    source = Topic("parquet", inbox + "/*")
    out, cp = os.path.join(scratch, "stats"), os.path.join(scratch, "cp")
    _write_messages(spark, inbox, "b1", ["t,Q1,10", "t,Q1,20", "t,Q2,5"], 0)
    offers.run_offer_stats(spark, source, out, cp, {"availableNow": True}).awaitTermination()
    _write_messages(spark, inbox, "b2", ["t,Q1,30", "bad"], 3)
    offers.run_offer_stats(spark, source, out, cp, {"availableNow": True}).awaitTermination()
    got = {r.neighborhood_id: (r.offers, r.avg_price, r.min_price, r.max_price)
           for r in spark.read.parquet(offers.latest_snapshot_path(spark, out)).collect()}
    assert got == {"Q1": (3, 20.0, 10, 30), "Q2": (1, 5.0, 5, 5)}


def _listing(code, snapshot, price):
    values = {f.name: None for f in schemas.LISTINGS.fields}
    values.update(propertyCode=code, snapshot=snapshot, price=price)
    return Row(**values)


def test_latest_listings_upsert_ignores_late_older_rows(spark, scratch):
    inbox = os.path.join(scratch, "snapshots")
    batches = [[_listing("a", "2021_01_01_p", 3.0), _listing("b", "2020_01_01_p", 1.0)],
               [_listing("a", "2020_06_01_p", 2.0)],
               [_listing("b", "2020_05_01_p", 5.0), _listing("c", "2020_01_01_p", 7.0)]]
    table, cp = os.path.join(scratch, "table"), os.path.join(scratch, "cp")
    for k, rows in enumerate(batches):
        spark.createDataFrame(rows, schemas.LISTINGS).coalesce(1).write.parquet(os.path.join(inbox, f"b{k}"))
        listing_stream.run_latest_listings(spark, inbox + "/*", table, cp, {"availableNow": True},
                                           max_files_per_trigger=1).awaitTermination()
    got = {r.propertyCode: r.price for r in listing_stream.read_latest_listings(spark, table).collect()}
    assert got == {"a": 3.0, "b": 5.0, "c": 7.0}
    all_rows = spark.createDataFrame([r for b in batches for r in b], schemas.LISTINGS)
    batch = listings.latest_per_code(listings.flatten_listings(all_rows, keep_snapshot=True)).drop("snapshot")
    assert listing_stream.read_latest_listings(spark, table).exceptAll(batch).count() == 0


def test_replayed_upsert_batch_changes_nothing(spark, scratch):
    table = os.path.join(scratch, "table")
    merge = listing_stream.upsert_writer(spark, table, buckets=4)
    rows = spark.createDataFrame([_listing("a", "2021_01_01_p", 3.0), _listing("b", "2020_01_01_p", 1.0),
                                  _listing("a", "2020_01_01_p", 9.0)], schemas.LISTINGS)
    flat = listings.flatten_listings(rows, keep_snapshot=True)
    merge(flat, 0)
    first = sorted(tuple(r) for r in listing_stream.read_latest_listings(spark, table).collect())
    merge(flat, 0)
    again = sorted(tuple(r) for r in listing_stream.read_latest_listings(spark, table).collect())
    assert first == again and len(first) == 2


def test_metrics_agree_with_spark_evaluator(spark, separable):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator
    model = rooms.fit_room_classifier(separable, rooms.vocabulary(separable))
    predictions = model.transform(separable)
    ours = rooms.evaluation(predictions).first()
    for metric, value in (("accuracy", ours.accuracy), ("weightedRecall", ours.weighted_recall)):
        theirs = MulticlassClassificationEvaluator(metricName=metric).evaluate(predictions)
        assert abs(theirs - value) < 1e-9



def test_replayed_scoring_batch_replaces_its_output(spark, separable, scratch):
    model_path = os.path.join(scratch, "model")
    rooms.save_model(rooms.fit_room_classifier(separable, rooms.vocabulary(separable)), model_path)
    records = spark.createDataFrame(
        [Row(key=None, value=bytearray(b"t1,Q1,510"), topic="offers", partition=0, offset=0,
             timestamp=None, timestampType=0)], schemas.RENT_MESSAGES)
    sink = Topic("parquet", os.path.join(scratch, "scored"))
    scored = offers.score_offers(rooms.load_model(model_path), messages.parse_messages(records))
    from rentgrid.streaming.io import write_batch
    write_batch(scored, sink, 5, "line")
    write_batch(scored, sink, 5, "line")
    assert read_batches(spark, sink, offers.SCORED_SCHEMA).count() == 1


def test_sinks_that_could_feed_the_source_are_refused():
    src = Topic("parquet", "/data/inbox/*")
    assert src.same_as(Topic("parquet", "/data/inbox/scored"))
    assert src.same_as(Topic("parquet", "/data/inbox"))
    assert not src.same_as(Topic("parquet", "/data/scored"))
    assert Topic("kafka", "offers", {"kafka.bootstrap.servers": "b:9092"}).same_as(
        Topic("kafka", "offers", {"kafka.bootstrap.servers": "b:9092"}))
    assert not Topic("kafka", "offers").same_as(Topic("kafka", "predictions"))
    assert not Topic("kafka", "offers").same_as(Topic("parquet", "/data/offers"))
