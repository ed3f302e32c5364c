"""Projections, filters and null handling.

These wrap single DataFrame calls but check their arguments: Spark silently ignores a
rename or drop of an unknown column, which hides typos in job code, so these raise instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _require(df: DataFrame, names: Iterable[str]) -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"unknown column(s) {missing}; have {df.columns}")


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly; NULL never matches."""
    _require(df, [column])
    return df.filter(F.col(column) == F.lit(value))


def filter_at_least(df: DataFrame, column: str, minimum) -> DataFrame:
    """Rows whose ``column`` is at least ``minimum``; a row on the minimum is kept, NULL is not."""
    _require(df, [column])
    return df.filter(F.col(column) >= F.lit(minimum))


def project(df: DataFrame, *columns: str, **aliases: str) -> DataFrame:
    """Select ``columns`` in order, then each ``new_name=old_name`` of ``aliases``."""
    _require(df, list(columns) + list(aliases.values()))
    return df.select(*[F.col(c) for c in columns],
                     *[F.col(old).alias(new) for new, old in aliases.items()])


def derive(df: DataFrame, **expressions: Column) -> DataFrame:
    """Add or replace computed columns, keeping the others."""
    return df.withColumns(expressions)


def rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns in place (``old -> new``); unknown names raise."""
    _require(df, mapping.keys())
    return df.withColumnsRenamed(dict(mapping))


def drop_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Remove columns; unknown names raise."""
    _require(df, columns)
    return df.drop(*columns)


def fill_nulls(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL with a per-column default; NaN is a value and stays."""
    _require(df, defaults.keys())
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def drop_null_rows(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Remove rows that are NULL in any of the ``required`` columns."""
    required = list(required)
    _require(df, required)
    return df.na.drop(how="any", subset=required)


def keep_where(df: DataFrame, condition: Column) -> DataFrame:
    """Keep rows where ``condition`` is true, evaluated after the steps that feed it.

    Catalyst pushes a plain ``filter`` on a computed column below the projection that
    computes it, copying the expression into the filter. For a costly expression - parsing
    a JSON document - the work is then done twice per row, and before any repartition
    meant to spread it. Dropping rows inside a generator (an element-less ``explode``)
    keeps the test where it is written, on values computed once.
    """
    marker = "_tw_keep"
    return (df.select("*", F.explode(F.when(condition, F.array(F.lit(True)))).alias(marker))
            .drop(marker))
