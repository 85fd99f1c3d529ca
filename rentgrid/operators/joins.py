"""Joins of a large table against a side that is normally small.

Neighborhood names are heavily skewed (one neighborhood holds a large share
of all listings), so a plain shuffle join on the name would put that share in
one task. The small side is therefore broadcast, but only after its row count
and bytes are checked against bounds. Beyond the bound the join falls back to a salted
shuffle join: each large-side row goes to one of ``salts`` buckets chosen by a
deterministic hash of the row, and the other side is copied into every bucket,
so a hot key is spread over ``salts`` tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest small side, in rows, that is broadcast to every executor; a session
# can change it with the setting named by MAX_BROADCAST_ROWS_CONF.
MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_ROWS_CONF = "rentgrid.join.maxBroadcastRows"
# The same for its approximate size in bytes, since few rows can be wide ones.
MAX_BROADCAST_BYTES = 512 * 1024 * 1024
MAX_BROADCAST_BYTES_CONF = "rentgrid.join.maxBroadcastBytes"
# Buckets a hot key is spread over when the small side is too large to
# broadcast; a session can change it with the setting named by SALTS_CONF.
DEFAULT_SALTS = 64
SALTS_CONF = "rentgrid.join.salts"


def _setting(df: DataFrame, name: str, default: int) -> int:
    value = df.sparkSession.conf.get(name, None)
    return int(value) if value else default


def _column_bytes(field: T.StructField) -> Column:
    column = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
        column = F.to_json(F.struct(column))
    elif not isinstance(field.dataType, (T.StringType, T.BinaryType)):
        return F.lit(16)
    return F.coalesce(F.octet_length(column), F.lit(0)) + 16


def _measured(df: DataFrame) -> DataFrame:
    row_bytes = sum((_column_bytes(f) for f in df.schema.fields), F.lit(0))
    return df.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(row_bytes.cast("long")), F.lit(0)).alias("bytes"))


def table_size(df: DataFrame) -> tuple[int, int]:
    """(rows, approximate bytes) of ``df``, from one aggregation that moves no rows. The
    answer is remembered on the DataFrame, so a lookup used in several joins is measured once."""
    if getattr(df, "_rentgrid_size", None) is None:
        df._rentgrid_size = tuple(_measured(df).first())
    return df._rentgrid_size


def carry_size_check(derived: DataFrame, source: DataFrame) -> DataFrame:
    """Lets ``derived`` reuse ``source``'s remembered size. Only valid when ``derived``
    is no larger than ``source`` (a projection, a filter or a distinct of it), since
    the size then still bounds it."""
    derived._rentgrid_size = getattr(source, "_rentgrid_size", None)
    return derived


def count_together(frames: dict[str, DataFrame]) -> dict[str, int]:
    """Exact row counts of several small DataFrames in one Spark job.

    Their sizes are also remembered for :func:`join_small`, so joining these frames
    afterwards needs no further job to decide on a broadcast."""
    parts = None
    for name, df in frames.items():
        part = _measured(df).withColumn("name", F.lit(name))
        parts = part if parts is None else parts.unionByName(part)
    for row in parts.collect():
        frames[row["name"]]._rentgrid_size = (row["rows"], row["bytes"])
    return {name: df._rentgrid_size[0] for name, df in frames.items()}


def _salt_of_row(df: DataFrame, salts: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salts)).cast("int")


def join_small(big: DataFrame, small: DataFrame, big_key: str, small_key: str,
               how: str = "inner", null_safe: bool = True,
               max_broadcast_rows: int | None = None, salts: int | None = None) -> DataFrame:
    """Join ``big`` to ``small`` on ``big[big_key] = small[small_key]``.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. With
    ``null_safe`` a NULL key matches a NULL key. Semi and anti joins return
    only ``big``'s columns; the others return both sides' columns. The
    broadcast bounds and salt count default to the session settings named by
    ``MAX_BROADCAST_ROWS_CONF``, ``MAX_BROADCAST_BYTES_CONF`` and ``SALTS_CONF``, else to the module defaults.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how}")
    if max_broadcast_rows is None:
        max_broadcast_rows = _setting(big, MAX_BROADCAST_ROWS_CONF, MAX_BROADCAST_ROWS)
    if salts is None:
        salts = _setting(big, SALTS_CONF, DEFAULT_SALTS)
    rows, size = table_size(small)
    if rows <= max_broadcast_rows and size <= _setting(big, MAX_BROADCAST_BYTES_CONF, MAX_BROADCAST_BYTES):
        right = F.broadcast(small)
        cond = big[big_key].eqNullSafe(right[small_key]) if null_safe else big[big_key] == right[small_key]
        return big.join(right, cond, how)

    salt_col = "__salt"
    left = big.withColumn(salt_col, _salt_of_row(big, salts))
    right = small.withColumn(salt_col, F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    key_cond = left[big_key].eqNullSafe(right[small_key]) if null_safe else left[big_key] == right[small_key]
    joined = left.join(right, key_cond & (left[salt_col] == right[salt_col]), how)
    if how in ("left_semi", "left_anti"):
        return joined.drop(salt_col)
    return joined.drop(left[salt_col]).drop(right[salt_col])
