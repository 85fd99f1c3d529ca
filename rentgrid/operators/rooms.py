"""Room-count classifier: encoding, examples, split, training and evaluation.

The model is a multinomial logistic regression over 40 classes (rooms 0 to
39) on two features, the neighborhood's position in a sorted id vocabulary
and the rent, with no intercept and no regularization. The encoding step is
part of the saved pipeline, so batch and stream scoring apply exactly the same
vocabulary; unknown or NULL ids encode as -1.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentgrid.operators.joins import join_small

NUM_CLASSES = 40
SPLIT_SEED = 11
TRAIN_PERCENT = 60


def ranked_ids(formatted: DataFrame, column: str = "neighborhood_id") -> DataFrame:
    """(id, code): the distinct non-NULL ids with their zero-based positions in byte order."""
    ids = formatted.where(F.col(column).isNotNull()).select(F.col(column).alias("id")).distinct()
    return ids.withColumn("code", (F.row_number().over(Window.orderBy("id")) - 1).cast("int"))


def vocabulary(formatted: DataFrame, column: str = "neighborhood_id") -> list[str]:
    """The distinct non-NULL ids in byte order, which a saved model has to hold."""
    return [r["id"] for r in ranked_ids(formatted, column).orderBy("code").collect()]


def neighborhood_encoder(vocab: list[str], input_col: str = "neighborhood_id", output_col: str = "code") -> list[Transformer]:
    """Pipeline stages adding the zero-based position of the id in ``vocab``, or -1."""
    index = f"{output_col}_index"
    return [StringIndexerModel.from_labels(vocab, inputCol=input_col, outputCol=index, handleInvalid="keep"),
            SQLTransformer(statement=f"SELECT *, CAST(IF(`{index}` < {len(vocab)}, `{index}`, -1) AS INT) AS `{output_col}` FROM __THIS__")]


def encoded(rows: DataFrame, ranked: DataFrame) -> DataFrame:
    """``rows`` with the ``code`` that :func:`ranked_ids` gives their id, or -1."""
    return join_small(rows, ranked, "neighborhood_id", "id", "left").withColumn("code", F.coalesce("code", F.lit(-1))).drop("id")


def encode_ids(formatted: DataFrame) -> DataFrame:
    """(propertyCode, neighborhood_id, code) for every formatted row."""
    return encoded(formatted.select("propertyCode", "neighborhood_id"), ranked_ids(formatted))


def training_examples(formatted: DataFrame, num_classes: int = NUM_CLASSES) -> DataFrame:
    """Rows with rooms in 0..num_classes-1 and a price, with ``label`` = rooms as a double."""
    rooms = F.col("rooms")
    kept = formatted.where(rooms.isNotNull() & F.col("price").isNotNull()
                           & (rooms >= 0) & (rooms < num_classes))
    return kept.withColumn("label", rooms.cast("double"))


def _features_stage() -> SQLTransformer:
    return SQLTransformer(statement="SELECT *, CAST(code AS DOUBLE) AS code_feature, "
                                    "CAST(price AS DOUBLE) AS price_feature FROM __THIS__")


def example_features(examples: DataFrame, formatted: DataFrame) -> DataFrame:
    """(propertyCode, neighborhood_id, label, code_feature, price_feature), with the codes
    of all ids in ``formatted``."""
    return _features_stage().transform(encoded(examples, ranked_ids(formatted))).select(
        "propertyCode", "neighborhood_id", "label", "code_feature", "price_feature")


def split_bucket(*key_cols: str, seed: int = SPLIT_SEED) -> Column:
    """A bucket 0..99 from the MD5 of the seed and the row key: repeatable for the
    same key whatever the partitioning, and unrelated to the features."""
    key = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in key_cols])
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(100))


def assign_side(examples: DataFrame, train_percent: int = TRAIN_PERCENT, seed: int = SPLIT_SEED,
                key_cols: tuple[str, ...] = ("propertyCode", "neighborhood_id")) -> DataFrame:
    """Adds ``side``: 'train' for about ``train_percent`` percent of keys, else 'test'."""
    side = F.when(split_bucket(*key_cols, seed=seed) < train_percent, F.lit("train")).otherwise(F.lit("test"))
    return examples.withColumn("side", side)


def _nominal_label(df: DataFrame, num_classes: int = NUM_CLASSES) -> DataFrame:
    """Declares the label nominal with ``num_classes`` values, so the model has
    that many classes even when some never occur in the training rows."""
    meta = {"ml_attr": {"type": "nominal", "num_vals": num_classes}}
    return df.withColumn("label", F.col("label").alias("label", metadata=meta))


def counted_examples(examples: DataFrame) -> DataFrame:
    """(label, neighborhood_id, price, n): how often each combination occurs. The model
    knows nothing else of an example, so fitting these rows by weight is the same fit."""
    return examples.groupBy("label", "neighborhood_id", "price").agg(F.count(F.lit(1)).cast("double").alias("n"))


def room_classifier(vocab: list[str], max_iter: int = 100, tol: float = 1e-6) -> Pipeline:
    """Encoder, feature vector and the logistic regression weighted by ``n``, as one pipeline."""
    lr = LogisticRegression(featuresCol="features", labelCol="label", family="multinomial",
                            fitIntercept=False, regParam=0.0, elasticNetParam=0.0,
                            maxIter=max_iter, tol=tol, standardization=True, weightCol="n")
    return Pipeline(stages=[*neighborhood_encoder(vocab), _features_stage(),
                            VectorAssembler(inputCols=["code_feature", "price_feature"],
                                            outputCol="features", handleInvalid="error"),
                            lr])


def fit_room_classifier(train: DataFrame, vocab: list[str], num_classes: int = NUM_CLASSES) -> PipelineModel:
    """Fits the classifier on labelled rows (``label``, ``neighborhood_id``, ``price``). Each
    iteration reads one row per combination of the three, however many examples there are."""
    return room_classifier(vocab).fit(_nominal_label(counted_examples(train), num_classes))


def predict_rooms(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Adds ``predicted_rooms``, the model's class as an integer, to rows with a price."""
    scored = model.transform(df.where(F.col("price").isNotNull()))
    return scored.withColumn("predicted_rooms", F.col("prediction").cast("int"))


def save_model(model: PipelineModel, path: str) -> None:
    """Saves the pipeline, replacing an earlier one at ``path``."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def evaluation(predictions: DataFrame) -> DataFrame:
    """One row: test rows, accuracy and class-frequency-weighted recall."""
    per_class = predictions.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col("prediction") == F.col("label")).cast("long")).alias("hits"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy())
    return per_class.withColumn("__share", share).agg(
        F.sum("n").alias("test_rows"),
        (F.sum("hits") / F.sum("n")).alias("accuracy"),
        F.sum(F.col("__share") * (F.col("hits") / F.col("n"))).alias("weighted_recall"))


def confusion(predictions: DataFrame) -> DataFrame:
    """(label, prediction, n) for every pair that occurs."""
    return predictions.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))
