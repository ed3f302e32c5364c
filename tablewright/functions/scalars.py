"""Scalar expressions: value bands and format checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order size bands: each label applies below its strict upper bound; the rest is "large".
ORDER_SIZE_BOUNDS = (("small", 100), ("medium", 300))
ORDER_SIZE_DEFAULT = "large"


def band(column: str | Column, bounds: Sequence[tuple[str, float]], default: str) -> Column:
    """Label of the first ``(label, bound)`` with value < bound, else ``default``.

    Plain conditional semantics: a NULL value meets no bound and gets ``default``.
    """
    col = F.col(column) if isinstance(column, str) else column
    expr = None
    for label, bound in bounds:
        expr = (F.when(col < F.lit(bound), F.lit(label)) if expr is None
                else expr.when(col < F.lit(bound), F.lit(label)))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def is_iso_date(column: str | Column) -> Column:
    """True when the text is a real calendar date written exactly ``YYYY-MM-DD``."""
    col = F.col(column) if isinstance(column, str) else column
    return (col.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
            & F.try_to_date(col, "yyyy-MM-dd").isNotNull())


def is_country_code(column: str | Column) -> Column:
    """True when the text is exactly two upper-case letters A-Z."""
    col = F.col(column) if isinstance(column, str) else column
    return col.rlike(r"\A[A-Z]{2}\z")


def utc_timestamp(column: str | Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SSZ`` text as a timestamp; NULL when it does not parse."""
    col = F.col(column) if isinstance(column, str) else column
    return F.when(col.endswith("Z"), F.try_to_timestamp(col, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")))
