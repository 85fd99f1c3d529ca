"""Laws of the jobs whose exact output is not fixed (model classes, streamed scores)."""

import os

import pytest
from pyspark.sql import functions as F

from rentgrid.operators import rooms
from rentgrid.plans import message_jobs, stream_jobs, training
from rentgrid.plans.consolidation import run_consolidation


@pytest.fixture(scope="module")
def trained(spark, data_root, tmp_path_factory):
    base = os.path.join(data_root, "sf0.001")
    work = str(tmp_path_factory.mktemp("trained"))
    run_consolidation(spark, base, f"{work}/zone")
    metrics = training.run_training(spark, f"{work}/zone", f"{work}/model").first()
    return base, work, metrics


def test_training_metrics_are_consistent(spark, trained):
    base, work, m = trained
    examples = training.room_training_examples(spark, base).count()
    assert m.train_rows + m.test_rows == examples
    if examples >= 500:
        assert abs(m.train_rows / examples - 0.6) <= 0.05
    assert 0.0 <= m.accuracy <= 1.0 and m.accuracy == pytest.approx(m.weighted_recall)


def test_confusion_counts_sum_to_the_test_side_and_give_accuracy(spark, trained):
    base, work, m = trained
    formatted = spark.read.parquet(f"{work}/zone")
    test = rooms.assign_side(rooms.training_examples(formatted)).where("side = 'test'")
    conf = rooms.confusion(rooms.load_model(f"{work}/model").transform(test)).collect()
    assert sum(r.n for r in conf) == m.test_rows
    assert sum(r.n for r in conf if r.label == r.prediction) / m.test_rows == pytest.approx(m.accuracy)
    assert all(0 <= r.prediction < rooms.NUM_CLASSES for r in conf)


def test_stream_scores_exactly_the_accepted_records(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    scored = stream_jobs.score_rent_stream(spark, base)
    parsed = message_jobs.parse_rent_messages(spark, base)
    keys = ["partition", "offset", "tag", "neighborhood_id", "price"]
    assert scored.select(*keys).exceptAll(parsed.select(*keys)).count() == 0
    assert parsed.select(*keys).exceptAll(scored.select(*keys)).count() == 0
    bad = scored.where(~F.col("predicted_rooms").between(0, rooms.NUM_CLASSES - 1)
                       | (F.col("line") != F.concat_ws(",", "tag", "neighborhood_id", F.col("price").cast("string"),
                                                        F.col("predicted_rooms").cast("string"))))
    assert bad.count() == 0


def test_batch_predictions_cover_every_priced_row(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    preds = training.predict_rooms_batch(spark, base)
    formatted = training.Inputs(spark, base).formatted.where(F.col("price").isNotNull())
    assert preds.count() == formatted.count()
    assert preds.where(~F.col("predicted_rooms").between(0, rooms.NUM_CLASSES - 1)).count() == 0
