"""Running Python over text columns in bounded Arrow slices, and storing results."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ..session import run_dir

SLICE_BYTES = 8 << 20


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps then start from files that outlive any executor.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def kept(name: str, make: Callable[[], object]) -> object:
    """What ``make()`` returned when this Python worker first asked for ``name``.

    Tasks unpickle this package anew, modules included, so the object hangs on the interpreter.
    """
    store = vars(sys).setdefault("_kept_between_tasks", {})
    if name not in store:
        store[name] = make()
    return store[name]


def text_slices(batches: Iterator[pa.RecordBatch], column: str,
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``limit`` bytes of text (or values of a list column), or one row."""
    for batch in batches:
        texts = batch.column(column)
        sizes = pc.list_value_length(texts) if pa.types.is_list(texts.type) else pc.binary_length(texts)
        sizes = pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(batch: pa.RecordBatch, column: str) -> list[bytes | None]:
    """The texts of a batch as UTF-8 bytes; null stays None."""
    return batch.column(column).cast(pa.binary()).to_pylist()


def append_columns(df: DataFrame, column: str, keep: list[str], fields: list[T.StructField],
                   work: Callable[[pa.RecordBatch], list], see: tuple[str, ...] = (),
                   limit: int = SLICE_BYTES) -> DataFrame:
    """Columns ``keep`` of ``df`` followed by ``fields``, which ``work`` makes from slices.

    ``work`` gets a slice with ``column``, the kept columns and those of ``see``,
    and returns one array or list per field. A kept column named like a new field
    is replaced.
    """
    new = {f.name.lower() for f in fields}
    keep = [c for c in dict.fromkeys(keep) if c.lower() not in new]
    inputs = df.select(*dict.fromkeys([*keep, column, *see]))
    schema = T.StructType([*(inputs.schema[c] for c in keep), *fields])

    def run(batches):
        target = to_arrow_schema(schema)
        for part in text_slices(batches, column, limit):
            made = work(part)
            arrays = [part.column(c) for c in keep]
            arrays += [pa.array(x, type=target.field(f.name).type) for f, x in zip(fields, made, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=target.names)

    return inputs.mapInArrow(run, schema)
