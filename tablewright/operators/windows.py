"""Window operators: previous value, change from it, row numbers and deduplication.

The plain forms (``previous_value``, ``number_rows``) partition the window by the group
key, so one task sorts each whole group; a hot group - one customer holding a third of
all sales - would run in a single task. The ``*_balanced`` forms give the same result for
any key distribution: rows are sorted into balanced ranges of the total order (a per-row
id breaks ties, so even copies of one row spread over ranges), each range is numbered in
one pass, and what crosses a range boundary - the running count and the last value of a
group that continues into the next range - is carried by a summary with one row per
range, which is small enough to broadcast whatever the size of the data.

Group keys may be NULL; NULL is a group value of its own, as in ``GROUP BY``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_RN = "_tw_rn"
_ROW = "_tw_row"        # unique row id, the last sort key
_RANGE = "_tw_range"    # index of the range a row was sorted into
_HEAD = "_tw_head"      # row belongs to the first group of its range
_LOCAL_RN = "_tw_local_rn"
_LOCAL_PREV = "_tw_local_prev"
_KEY_HASH = "_tw_key_hash"


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _key_hash(keys: list[str]) -> Column:
    """A 64-bit hash of the group key, used as the first sort key of a group.

    Spark's sort first compares an 8-byte prefix of the leading sort key. Customer ids
    or JSON documents share their first bytes, so that prefix would never decide and
    every comparison would read whole strings; a hash decides almost every comparison
    and, being equal within a group, keeps each group together.
    """
    return F.xxhash64(*[F.col(k) for k in keys])


def previous_value(df: DataFrame, keys: str | Sequence[str], order_by: Sequence[Column | str],
                   value: str, name: str) -> DataFrame:
    """``name`` = ``value`` of the preceding row within the group; NULL on the first row."""
    w = Window.partitionBy(*_keys(keys)).orderBy(*order_by)
    return df.withColumn(name, F.lag(value).over(w))


def change_from_previous(df: DataFrame, value: str, previous: str, name: str) -> DataFrame:
    """``name`` = ``value - previous``; NULL when either is NULL."""
    return df.withColumn(name, F.col(value) - F.col(previous))


def number_rows(df: DataFrame, keys: str | Sequence[str], order_by: Sequence[Column | str],
                name: str) -> DataFrame:
    """Number the rows of each group 1, 2, 3... in ``order_by`` order."""
    w = Window.partitionBy(*_keys(keys)).orderBy(*order_by)
    return df.withColumn(name, F.row_number().over(w))


def dedup_keep_first(df: DataFrame, keys: str | Sequence[str],
                     order_by: Sequence[Column | str]) -> DataFrame:
    """Keep the first row of each group under ``order_by``.

    Filtering on ``row_number() == 1`` lets Spark cut every group to one row inside each
    task before the shuffle (a partial per-group limit), so a hot group costs no more
    shuffle than any other. End ``order_by`` with a unique column for a repeatable choice.
    The window is keyed by a hash of the group key first (see ``_key_hash``).
    """
    keys = _keys(keys)
    w = Window.partitionBy(_KEY_HASH, *keys).orderBy(*order_by)
    return (df.withColumn(_KEY_HASH, _key_hash(keys))
            .withColumn(_RN, F.row_number().over(w))
            .filter(F.col(_RN) == 1)
            .drop(_RN, _KEY_HASH))


def _range_pass(key_names: list[str], value_name: str | None, summary: bool):
    """Per-range pass over rows sorted by group key and order, built as a closure so that
    it ships to executors by value.

    With ``summary=False`` each row gets its range index, its number within its group
    counted from the start of the range, the previous value within the group (NULL at
    the range's first row) and whether it belongs to the range's first group. With
    ``summary=True`` the range yields one row: its first and last group keys, the last
    value, the rows of its last group, whether it holds a single group, and its size.
    """
    def run(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        last_key, last_val, first_key, key_types, val_type = None, None, None, None, None
        run_len, groups, total = 0, 0, 0
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            keys = [batch.column(k) for k in key_names]
            if key_types is None:
                key_types = [a.type for a in keys]
                first_key = tuple(a[0].as_py() for a in keys)
            same = np.ones(n, dtype=bool)
            if n > 1:
                for a in keys:
                    x, y = a.slice(1), a.slice(0, n - 1)
                    eq = pc.or_(pc.fill_null(pc.equal(x, y), False),
                                pc.and_(pc.is_null(x), pc.is_null(y)))
                    same[1:] &= eq.to_numpy(zero_copy_only=False)
            same[0] = last_key is not None and tuple(a[0].as_py() for a in keys) == last_key
            starts = ~same
            idx = np.arange(n)
            last_start = np.maximum.accumulate(np.where(starts, idx, -1))
            carried = last_start < 0
            rn = np.where(carried, idx + 1 + run_len, idx - last_start + 1)
            group = np.where(carried, groups - 1, groups + np.cumsum(starts) - 1)
            if value_name is not None:
                v = batch.column(value_name)
                val_type = v.type
                shifted = pa.concat_arrays([pa.array([last_val], type=v.type), v.slice(0, n - 1)])
                prev = pc.if_else(pa.array(starts), pa.nulls(n, type=v.type), shifted)
                last_val = v[n - 1].as_py()
            last_key = tuple(a[n - 1].as_py() for a in keys)
            run_len = int(rn[n - 1])
            groups += int(starts.sum())
            total += n
            if not summary:
                cols = {name: batch.column(name) for name in batch.schema.names}
                cols[_RANGE] = pa.array(np.full(n, part, dtype=np.int32))
                cols[_HEAD] = pa.array(group == 0)
                cols[_LOCAL_RN] = pa.array(rn.astype(np.int64))
                if value_name is not None:
                    cols[_LOCAL_PREV] = prev
                yield pa.RecordBatch.from_pydict(cols)
        if summary and total:
            cols = {_RANGE: pa.array([part], pa.int32())}
            for i, k in enumerate(key_names):
                cols["first_" + k] = pa.array([first_key[i]], key_types[i])
                cols["last_" + k] = pa.array([last_key[i]], key_types[i])
            cols["last_value"] = pa.array([last_val], val_type or pa.int64())
            cols["last_count"] = pa.array([run_len], pa.int64())
            cols["single_group"] = pa.array([groups == 1])
            cols["rows"] = pa.array([total], pa.int64())
            yield pa.RecordBatch.from_pydict(cols)
    return run


def _sequence_balanced(df: DataFrame, keys: list[str], order: Sequence[Column],
                       value: str | None, previous_name: str | None,
                       number_name: str | None, partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = ([F.col(_KEY_HASH).asc()] + [F.col(k).asc_nulls_first() for k in keys]
            + list(order) + [F.col(_ROW).asc()])
    ranged = (df.withColumns({_ROW: F.monotonically_increasing_id(), _KEY_HASH: _key_hash(keys)})
              .repartitionByRange(n, *sort).sortWithinPartitions(*sort))
    if spark.conf.get("spark.sql.exchange.reuse") != "true":
        ranged = ranged.checkpoint()  # both passes must see the same ranges
    types = {f.name: f.dataType for f in ranged.schema.fields}
    value_type = types[value] if value else T.LongType()
    local_schema = T.StructType(list(ranged.schema.fields) + [
        T.StructField(_RANGE, T.IntegerType()), T.StructField(_HEAD, T.BooleanType()),
        T.StructField(_LOCAL_RN, T.LongType())]
        + ([T.StructField(_LOCAL_PREV, value_type)] if value else []))
    summary_schema = T.StructType(
        [T.StructField(_RANGE, T.IntegerType())]
        + [T.StructField(p + k, types[k]) for k in keys for p in ("first_", "last_")]
        + [T.StructField("last_value", value_type), T.StructField("last_count", T.LongType()),
           T.StructField("single_group", T.BooleanType()), T.StructField("rows", T.LongType())])
    local = ranged.mapInArrow(_range_pass(keys, value, False), local_schema)
    summary = ranged.mapInArrow(_range_pass(keys, value, True), summary_schema)

    # One row per range: does its first group continue the previous range's last group,
    # and if so, how many rows and which last value does it carry in? A run of ranges
    # that each hold only the continuing group adds up; any other range starts a new run.
    by_range = Window.orderBy(_RANGE)
    continues = F.lag(_RANGE).over(by_range).isNotNull()
    for k in keys:
        continues = continues & F.col("first_" + k).eqNullSafe(F.lag("last_" + k).over(by_range))
    s = summary.withColumn("continues", continues)
    s = s.withColumn("run", F.sum((~(F.col("single_group") & F.col("continues"))).cast("int"))
                     .over(by_range.rowsBetween(Window.unboundedPreceding, 0)))
    s = s.withColumn("run_rows", F.sum("last_count").over(
        Window.partitionBy("run").orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, 0)))
    carry = s.select(
        _RANGE, "continues",
        F.when(F.col("continues"), F.lag("run_rows").over(by_range)).otherwise(F.lit(0))
        .alias("carry_rows"),
        F.when(F.col("continues"), F.lag("last_value").over(by_range)).alias("carry_value"))

    out = local.join(F.broadcast(carry), _RANGE, "left")
    extra = []
    if number_name:
        offset = F.when(F.col(_HEAD), F.col("carry_rows")).otherwise(F.lit(0))
        extra.append((F.col(_LOCAL_RN) + offset).cast("int").alias(number_name))
    if previous_name:
        range_start = F.col(_HEAD) & (F.col(_LOCAL_RN) == 1)
        extra.append(F.when(range_start, F.col("carry_value")).otherwise(F.col(_LOCAL_PREV))
                     .alias(previous_name))
    return out.select(*df.columns, *extra)


def previous_value_balanced(df: DataFrame, keys: str | Sequence[str], order_by: Sequence[Column],
                            value: str, name: str, partitions: int | None = None) -> DataFrame:
    """As ``previous_value``, for any key distribution (see the module notes).

    ``order_by`` is a list of sort expressions; ``partitions`` is the number of ranges
    (default ``spark.sql.shuffle.partitions``).
    """
    return _sequence_balanced(df, _keys(keys), order_by, value, name, None, partitions)


def number_rows_balanced(df: DataFrame, keys: str | Sequence[str], order_by: Sequence[Column],
                         name: str, partitions: int | None = None) -> DataFrame:
    """As ``number_rows``, for any key distribution (see the module notes). Rows tied on
    ``order_by`` get consecutive numbers in an unspecified order."""
    return _sequence_balanced(df, _keys(keys), order_by, None, None, name, partitions)
