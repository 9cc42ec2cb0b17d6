"""Rows of vectors that can be compared, and their arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_direction(embeddings: DataFrame) -> DataFrame:
    """Rows whose ``embedding`` has a direction: not null or zero, every component finite."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.where(F.coalesce(finite, F.lit(False)) & F.exists("embedding", lambda x: x != 0))


def as_matrix(column: pa.Array | pa.ChunkedArray, kind=np.float64) -> np.ndarray:
    """Equally long vectors as the rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)
