"""Which stored vectors can be compared, and their form as matrices."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def comparable(vector: Column) -> Column:
    """True for an array of finite numbers that are not all zero; never NULL."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length as the rows of a matrix in double precision."""
    return np.stack(vectors.to_numpy()).astype(np.float64)


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """The same, scaled to length one; very large and very small numbers do not overflow."""
    rows = matrix(vectors)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)
