"""Equi-joins on one shared key column (SQL ``USING``): the key comes out once, first.

Strategy notes, for tables of very different sizes and skewed keys:

* ``broadcast_join`` ships the small side to every task, so the large side is never
  shuffled, as long as Spark finds it under its size threshold.
* ``adaptive_skew_join`` is a shuffled sort-merge join with adaptive execution's skew
  handling on, which splits an oversized join partition into several tasks and replicates
  the matching slice of the other side.
* ``salted_join`` spreads known hot keys over several sub-keys by hand, for joins that
  adaptive execution cannot split (or clusters where it is off).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SALT = "_tw_salt"


def inner_join(left: DataFrame, right: DataFrame, on: str | Sequence[str],
               strategy: str | None = None) -> DataFrame:
    """Inner join; ``strategy`` is an optional join hint (``merge``, ``shuffle_hash``...)."""
    if strategy:
        right = right.hint(strategy)
    return left.join(right, on, "inner")


def left_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Keep every left row; rows without a match get NULL right columns."""
    return left.join(right, on, "left")


def anti_join(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Left rows with no match on the right, left columns only.

    Only the existence of a key on the right matters, so the right keys are reduced to
    distinct values first. The reduction runs map-side, which also removes the pressure
    of a hot key before the shuffle.
    """
    keys = [on] if isinstance(on, str) else list(on)
    return left.join(right.select(*keys).distinct(), keys, "left_anti")


def broadcast_join(large: DataFrame, small: DataFrame, on: str | Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Join ``large`` to a lookup without shuffling ``large`` while the lookup is small.

    Spark compares the lookup's size in bytes, from the files and again from what was
    shuffled, with ``spark.sql.autoBroadcastJoinThreshold``; beyond it both sides are
    shuffled. Only the right side of inner, left, anti and semi joins can be broadcast.
    """
    if how not in ("inner", "left", "left_anti", "left_semi"):
        raise ValueError(f"broadcast of the right side does not support a {how!r} join")
    return large.join(small, on, how)


def adaptive_skew_join(left: DataFrame, right: DataFrame, on: str | Sequence[str],
                       how: str = "inner", skewed_partition_factor: float | None = None,
                       skewed_partition_bytes: str | None = None,
                       advisory_partition_bytes: str | None = None) -> DataFrame:
    """Shuffled sort-merge join whose oversized partitions adaptive execution splits.

    A partition is split when it exceeds both ``skewed_partition_factor`` times the median
    partition and ``skewed_partition_bytes``. The settings are session-wide and are read
    when the join runs, so they must still hold at the action.
    """
    spark = left.sparkSession
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    if skewed_partition_factor is not None:
        spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor",
                       str(skewed_partition_factor))
    if skewed_partition_bytes is not None:
        spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
                       skewed_partition_bytes)
    if advisory_partition_bytes is not None:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes",
                       advisory_partition_bytes)
    return left.join(right.hint("merge"), on, how)


def frequent_keys(df: DataFrame, key: str, min_share: float) -> list:
    """Keys that may hold at least ``min_share`` of the rows (no false negatives).

    Uses Spark's one-pass frequent-items sketch, whose memory per task is bounded by
    ``1 / min_share`` counters; the result has at most that many candidates, so it is safe
    to bring to the driver. Candidates may include a few keys just under the share.
    """
    row = df.select(key).stat.freqItems([key], support=min_share).first()
    return [k for k in (row[0] or []) if k is not None]


def salted_join(skewed: DataFrame, other: DataFrame, on: str, buckets: int = 4,
                how: str = "inner", hot_keys: Sequence | None = None,
                salt_by: Sequence[str] | None = None) -> DataFrame:
    """Join that spreads each hot key of ``skewed`` over ``buckets`` sub-keys.

    A row of ``skewed`` gets the salt ``pmod(xxhash64(salt_by), buckets)`` when its key is
    hot, else 0; ``other`` repeats each hot key's rows once per salt. The result equals
    the plain join. The salt is a hash of the row's own columns rather than a random
    number, so a retried task puts every row in the same bucket again. Only inner and left
    joins are allowed: a salted outer join would repeat unmatched rows of ``other``.
    ``hot_keys=None`` salts every key (``other`` grows ``buckets`` times).
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins only")
    if buckets < 1:
        raise ValueError("buckets must be at least 1")
    salt_cols = list(salt_by) if salt_by else [c for c in skewed.columns if c != on]
    key = F.col(on)
    hot = F.lit(True) if hot_keys is None else (key.isin(list(hot_keys)) if hot_keys
                                                else F.lit(False))
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]), F.lit(buckets)).cast("int")
    left = skewed.withColumn(_SALT, F.when(hot, spread).otherwise(F.lit(0)))
    right = other.withColumn(
        _SALT,
        F.explode(F.when(hot, F.sequence(F.lit(0), F.lit(buckets - 1)))
                  .otherwise(F.array(F.lit(0)))))
    return left.join(right, [on, _SALT], how).drop(_SALT)
