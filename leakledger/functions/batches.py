"""Python functions over columns, applied to a few rows of an Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

#: Rows whose values and results are Python objects at once.
PIECE_ROWS = 128


def in_pieces(batches: Iterator[tuple], compute: Callable, kind: DataType) -> Iterator[pa.Array]:
    """compute's result for each row, so that memory doesn't grow with Spark's batches."""
    arrow_kind = to_arrow_type(kind)
    for columns in batches:
        for at in range(0, len(columns[0]), PIECE_ROWS):
            rows = zip(*(c.slice(at, PIECE_ROWS).to_pylist() for c in columns))
            yield pa.array([compute(*row) for row in rows], arrow_kind)
