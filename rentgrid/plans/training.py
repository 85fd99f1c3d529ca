"""The training stage and the jobs around the room-count classifier.

``run_training`` reads a written formatted zone, encodes neighborhoods with
the zone's sorted id vocabulary, splits examples 60/40 by a seeded hash of
their key, fits the classifier on the train side, saves it (replacing an
earlier model), reloads it and evaluates the reloaded model on the test side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgrid.operators import drift, rooms
from rentgrid.operators.messages import parse_messages
from rentgrid.plans.consolidation import run_consolidation
from rentgrid.plans.inputs import FORMATTED_SQL, Inputs
from rentgrid.session import fresh_run_dir


def _sides(formatted: DataFrame) -> DataFrame:
    return rooms.assign_side(rooms.training_examples(formatted))


def run_training(spark: SparkSession, formatted_path: str, model_path: str) -> DataFrame:
    """Trains, saves and evaluates; returns (train_rows, test_rows, accuracy, weighted_recall)."""
    formatted = spark.read.parquet(formatted_path).select("propertyCode", "neighborhood_id", "rooms", "price")
    vocab = rooms.vocabulary(formatted)
    sides = _sides(formatted)
    train = sides.where(F.col("side") == "train")
    test = sides.where(F.col("side") == "test")
    train_rows = train.count()
    model = rooms.fit_room_classifier(train, vocab)
    rooms.save_model(model, model_path)
    reloaded = rooms.load_model(model_path)
    metrics = rooms.evaluation(reloaded.transform(test))
    return metrics.select(F.lit(train_rows).cast("bigint").alias("train_rows"),
                          F.col("test_rows").cast("bigint"), "accuracy", "weighted_recall")


def _trained(spark: SparkSession, base: str) -> tuple[str, str, DataFrame]:
    zone = fresh_run_dir(spark, "formatted-zone")
    run_consolidation(spark, base, zone)
    model_path = fresh_run_dir(spark, "room-model")
    metrics = run_training(spark, zone, model_path)
    return zone, model_path, metrics


def encode_neighborhood_ids(spark: SparkSession, base: str) -> DataFrame:
    """Each formatted listing's id as its position in the sorted id vocabulary."""
    formatted = Inputs(spark, base).formatted
    return rooms.encode_ids(formatted)


ENCODE_NEIGHBORHOOD_IDS_SQL = f"""
WITH {FORMATTED_SQL}
SELECT propertyCode, neighborhood_id,
       CAST(dense_rank() OVER (ORDER BY neighborhood_id) - 1 AS INTEGER) AS code
FROM formatted"""


def room_training_examples(spark: SparkSession, base: str) -> DataFrame:
    """Labelled examples: rooms as label, neighborhood code and rent as features."""
    formatted = Inputs(spark, base).formatted
    return rooms.example_features(rooms.training_examples(formatted), formatted)


_EXAMPLES_SQL = f"""{FORMATTED_SQL},
coded AS (SELECT *, dense_rank() OVER (ORDER BY neighborhood_id) - 1 AS code FROM formatted),
examples AS (
  SELECT propertyCode, neighborhood_id, CAST(rooms AS DOUBLE) AS label,
         CAST(code AS DOUBLE) AS code_feature, CAST(price AS DOUBLE) AS price_feature
  FROM coded WHERE rooms IS NOT NULL AND price IS NOT NULL AND rooms BETWEEN 0 AND 39)"""

ROOM_TRAINING_EXAMPLES_SQL = f"WITH {_EXAMPLES_SQL} SELECT * FROM examples"


def split_train_test(spark: SparkSession, base: str) -> DataFrame:
    """Each example's side, 'train' (about 60%) or 'test', from a seeded hash of its key."""
    sides = _sides(Inputs(spark, base).formatted)
    return sides.select("propertyCode", "neighborhood_id", "side")


SPLIT_TRAIN_TEST_SQL = f"""
WITH {_EXAMPLES_SQL}
SELECT propertyCode, neighborhood_id,
       CASE WHEN ('0x' || substr(md5('11:' || propertyCode || '|' || neighborhood_id), 1, 8))::BIGINT % 100 < 60
            THEN 'train' ELSE 'test' END AS side
FROM examples"""


def train_room_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Consolidates, trains and saves the model in the work folder; returns its metrics."""
    return _trained(spark, base)[2]


def predict_rooms_batch(spark: SparkSession, base: str) -> DataFrame:
    """The saved classifier's room prediction for every formatted listing with a rent."""
    zone, model_path, _ = _trained(spark, base)
    formatted = spark.read.parquet(zone).select("propertyCode", "neighborhood_id", "rooms", "price")
    scored = rooms.predict_rooms(rooms.load_model(model_path), formatted)
    return scored.select("propertyCode", "neighborhood_id", "rooms", "predicted_rooms")


def room_classifier_confusion(spark: SparkSession, base: str) -> DataFrame:
    """(label, prediction, n) of the saved classifier on the held-out side."""
    zone, model_path, _ = _trained(spark, base)
    formatted = spark.read.parquet(zone).select("propertyCode", "neighborhood_id", "rooms", "price")
    test = _sides(formatted).where(F.col("side") == "test")
    return rooms.confusion(rooms.load_model(model_path).transform(test))


def room_model_input_drift(spark: SparkSession, base: str) -> DataFrame:
    """Per day, how far the offers' prices and neighborhoods are from the training examples."""
    inputs = Inputs(spark, base)
    return drift.input_drift(parse_messages(inputs.tables.rent_messages), inputs.formatted)


ROOM_MODEL_INPUT_DRIFT_SQL = f"""
WITH {_EXAMPLES_SQL},
m AS (SELECT epoch_us("timestamp") AS t, string_split(decode(value), ',') AS f FROM rent_messages WHERE value IS NOT NULL),
offers AS (
  SELECT DATE '1970-01-01' + CAST(floor(t / 86400000000) AS INTEGER) AS day, f[2] AS id, TRY_CAST(f[3] AS INTEGER) AS price
  FROM m WHERE len(f) >= 3 AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL),
days AS (SELECT day, count(*) AS offers,
                count(*) FILTER (WHERE id NOT IN (SELECT neighborhood_id FROM formatted)) / count(*) AS unknown_share
         FROM offers GROUP BY day),
total AS (SELECT count(*) AS examples FROM examples),
learned_prices AS (SELECT price_feature AS x, count(*) AS n FROM examples GROUP BY 1),
day_prices AS (SELECT day, CAST(price AS DOUBLE) AS x, count(*) AS n FROM offers GROUP BY 1, 2),
steps AS (
  SELECT d.day, d.offers, sum(coalesce(l.n, 0)) OVER w AS learned, sum(coalesce(o.n, 0)) OVER w AS offered
  FROM days d CROSS JOIN (SELECT x FROM learned_prices UNION SELECT x FROM day_prices) p
  LEFT JOIN learned_prices l ON l.x = p.x LEFT JOIN day_prices o ON o.x = p.x AND o.day = d.day
  WINDOW w AS (PARTITION BY d.day ORDER BY p.x)),
price_gaps AS (SELECT day, max(abs(learned / examples - offered / offers)) AS gap FROM steps, total GROUP BY day),
learned_ids AS (SELECT neighborhood_id AS id, count(*) AS n FROM examples GROUP BY 1),
day_ids AS (SELECT day, id, count(*) AS n FROM offers GROUP BY 1, 2),
id_gaps AS (
  SELECT d.day, sum(abs(coalesce(l.n, 0) / examples - coalesce(o.n, 0) / d.offers)) / 2 AS gap
  FROM total, days d CROSS JOIN (SELECT id FROM learned_ids UNION SELECT id FROM day_ids) i
  LEFT JOIN learned_ids l ON l.id = i.id LEFT JOIN day_ids o ON o.id = i.id AND o.day = d.day GROUP BY d.day)
SELECT d.day, d.offers, d.unknown_share, CASE WHEN examples > 0 THEN p.gap END AS price_gap,
       CASE WHEN examples > 0 THEN i.gap END AS neighborhood_gap
FROM total, days d JOIN price_gaps p ON p.day = d.day JOIN id_gaps i ON i.day = d.day"""
