"""Splitting groups of any size into tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def paired_blocks(members: DataFrame, group: list[str], member: str, weight: str, limit: int) -> DataFrame:
    """``members`` with columns ``block_a`` and ``block_b``, so that any two rows of a
    ``group`` meet in at least one (group, block_a, block_b).

    A group whose ``weight`` sums to at most ``limit`` is one block. A larger one
    is dealt over blocks of about that weight by a hash of ``member``, and each
    of its rows is copied to every pair of blocks with its own, so that no task
    has to hold more than two blocks however large the group is. ``home`` is
    the row's own block.
    """
    totals = members.groupBy(*group).agg(F.ceil(F.sum(weight) / limit).cast("int").alias("blocks"))
    home = F.pmod(F.xxhash64(member), F.greatest("blocks", F.lit(1))).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.greatest("blocks", F.lit(1)) - 1))
    dealt = members.join(totals, group).withColumn("home", home).withColumn("other", other)
    return (dealt.withColumn("block_a", F.least("home", "other")).withColumn("block_b", F.greatest("home", "other"))
            .drop("blocks", "other"))
