"""Shared pieces of the text jobs: tables, Arrow batches and state kept by a worker."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A stored table of the folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def append_columns(df: DataFrame, column: str, compute: Callable[[list], tuple],
                   fields: str) -> DataFrame:
    """df plus columns computed from one of its columns, in Arrow batches.

    compute takes a batch's values (None where null) and returns one list or array per
    field of the DDL string fields. The other columns pass through untouched, so they may
    hold nulls and any type. A column of df named like a new field is replaced.
    """
    extra = _parse_datatype_string(fields)
    df = df.drop(*[c for c in extra.names if c != column])
    out = StructType(df.schema.fields + extra.fields)
    kinds = [f.type for f in to_arrow_schema(extra)]
    at, names = df.columns.index(column), out.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = compute(batch.column(at).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(v, k) for v, k in zip(new, kinds))], names=names)

    return df.mapInArrow(run, out)


def per_worker(purpose: str, key: str, make: Callable[[], object]) -> object:
    """An object that a Python worker makes once and keeps for all its tasks.

    Each purpose keeps the object of its latest key only.

    Functions travel with each task, so their module's globals start anew there; this keeps
    what is slow to make (a tokenizer, a cache of words) in a module of the worker itself.
    """
    kept = sys.modules.setdefault("leakledger_worker_state",
                                  types.ModuleType("leakledger_worker_state"))
    if kept.__dict__.get(purpose, (None,))[0] != key:
        kept.__dict__.pop(purpose, None)
        kept.__dict__[purpose] = (key, make())
    return kept.__dict__[purpose][1]
