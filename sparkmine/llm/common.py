"""Helpers shared by the training-data operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.session import new_run_dir, table_path

SLICE_ROWS = 1024
SLICE_BYTES = 4 << 20
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` (default: the folder in TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_bytes(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def slices(batch: pa.Array | pa.RecordBatch) -> Iterator[pa.Array | pa.RecordBatch]:
    """Parts of a batch with few rows and, unless a single row is larger, few bytes: Python
    values of whole texts take several times their size. An empty batch is its own part."""
    if len(batch) > SLICE_ROWS or (len(batch) > 1 and batch.nbytes > SLICE_BYTES):
        half = len(batch) // 2
        yield from slices(batch.slice(0, half))
        yield from slices(batch.slice(half))
    else:
        yield batch


def batch_udf(make: Callable[[], Callable[[pa.Array], pa.Array]], returns: str) -> Callable[..., Column]:
    """A column function over Arrow batches. ``make`` runs once per task, so what it
    builds (a tokenizer, a cache, a running total) serves all the task's batches; the
    function it returns maps one Arrow array to another of the same length. It gets one of
    the :func:`slices` at a time. Python workers outlive their tasks, so memory that Arrow
    keeps for later is given back after each task."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        apply = make()
        for batch in batches:
            yield from map(apply, slices(batch))
        batch = apply = None
        pa.default_memory_pool().release_unused()

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, returnType=returns)


def id_lists(parts: list[bytes]) -> pa.ListArray:
    """An Arrow array of integer lists, from the 32-bit integers of each row as bytes."""
    ends = np.cumsum([0, *map(len, parts)], dtype=np.int64) // 4
    values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(parts))])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)


def list_slices(batch: pa.ListArray) -> Iterator[np.ndarray | None]:
    """The rows of an Arrow array of integer lists as NumPy arrays; None for null."""
    offsets, values = batch.offsets.to_numpy(), batch.values.to_numpy(zero_copy_only=False)
    for i, known in enumerate(batch.is_valid().to_numpy(zero_copy_only=False)):
        yield values[offsets[i]:offsets[i + 1]] if known else None


def in_fold(key: str, parts: int, remainder: int) -> Column:
    """Whether a row belongs to the fold ``crc32(key as text) mod parts == remainder``."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % parts == remainder, F.lit(False))


def saved(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back:
    later steps start from the files, also after an executor is lost. ``options`` are
    those of the Parquet writer."""
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
