"""Turns a table of documents into a tokenised training corpus.

    from corpus_pipeline import run
    corpus = run(spark, "/data/tables")

Each stage takes (spark, docs, folder of the tables) and returns a DataFrame; ``run``
writes each stage's result to the shared work folder and hands it to the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgrid.llm.byte_pairs import RANK_FILE, encoded
from rentgrid.llm.jaccard_join import joined_groups
from rentgrid.llm.mixing import mixed_documents
from rentgrid.llm.secret_scan import without_secrets
from rentgrid.llm.tables import read, stored
from rentgrid.llm.toxicity import without_toxic
from rentgrid.operators.joins import join_small


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without those that are more likely toxic than not."""
    return without_toxic(docs, read(spark, sf_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group with 80% of their five-word
    shingles in common."""
    groups = joined_groups(docs)
    copies = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("copy")).distinct()
    return join_small(docs, copies, "doc_id", "copy", "left_anti")


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials in their texts replaced by a mark."""
    return without_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents left out or repeated, so that the sources have their target weights."""
    return mixed_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the token ids of their texts, and the texts that these decode to."""
    return encoded(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop near copies", drop_near_copies),
    ("hide secrets", hide_secrets),
    ("mix sources", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus")
    return docs
