"""An inverted index that grows by segments, so that new lines never rewrite old terms.

Each batch of lines writes one segment: how often each of its terms occurs in each of its
files. Readers add the live segments up. When ``merge_at`` segments of one size class are
live, they are merged into one of the next class, so a count is rewritten about
``log(batches) / log(merge_at)`` times in all, and a reader meets few segments.

A segment is a table of flat counts, sorted by term inside each part file, so a lookup
skips row groups without its terms. A term that every file has is many rows, spread over
the part files. Which segments are live is a small table with one version per batch; a
batch that runs again starts from the version before it and replaces what it wrote.
Merged segments stay on disk for readers that still use them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.operators.text import inverted_index
from sparkmine.streaming import tables

COUNTS = "term string, file_name string, tf bigint"
SEGMENT = "first long, last long, level int"
MERGE_AT = 8


def _folder(path: str, first: int, last: int) -> str:
    return f"{path.rstrip('/')}/counts/{first}-{last}"


def _write(counts: DataFrame, folder: str) -> None:
    """Sum the counts by term and file and write them; the sum's shuffle spreads common terms by file."""
    (counts.groupBy("term", "file_name").agg(F.sum("tf").cast("long").alias("tf"))
     .sortWithinPartitions("term", "file_name").write.mode("overwrite").parquet(folder))


def _read(spark: SparkSession, path: str, segments: Sequence[tuple[int, int, int]]) -> DataFrame:
    return spark.read.schema(COUNTS).parquet(*[_folder(path, first, last) for first, last, _ in segments])


def live_segments(spark: SparkSession, path: str, before_batch: int | None = None) -> list[tuple[int, int, int]]:
    """``(first batch, last batch, size class)`` of the segments that make up the index, oldest first."""
    where = f"{path.rstrip('/')}/segments"
    found = tables.read_version(spark, where) if before_batch is None else tables.previous_version(spark, where, before_batch)
    return [] if found is None else sorted((r["first"], r["last"], r["level"]) for r in found.collect())


def add_segment(counts: DataFrame, path: str, batch_id: int, merge_at: int = MERGE_AT) -> None:
    """Add ``term, file_name, tf`` of lines that the index does not hold yet.

    ``batch_id`` has to rise from batch to batch; the latest batch may be added again and
    then replaces itself. ``counts`` may list a term and file several times.
    """
    if merge_at < 2:
        raise ValueError("merge_at must be at least 2")
    spark = counts.sparkSession
    live = live_segments(spark, path, batch_id)
    _write(counts, _folder(path, batch_id, batch_id))
    live.append((batch_id, batch_id, 0))
    while len(live) >= merge_at and live[-merge_at][2] == live[-1][2]:
        full = live[-merge_at:]
        merged = (full[0][0], full[-1][1], full[0][2] + 1)
        _write(_read(spark, path, full), _folder(path, *merged[:2]))
        live[-merge_at:] = [merged]
    tables.write_version(spark.createDataFrame(live, SEGMENT).coalesce(1), f"{path.rstrip('/')}/segments", batch_id)


def read_counts(spark: SparkSession, path: str, terms: Sequence[str] | None = None) -> DataFrame:
    """``term, file_name, tf`` over all live segments, of all terms or the given ones."""
    live = live_segments(spark, path)
    counts = _read(spark, path, live) if live else spark.createDataFrame([], COUNTS)
    if terms is not None:
        counts = counts.where(F.col("term").isin(list(terms)))
    return counts.groupBy("term", "file_name").agg(F.sum("tf").cast("long").alias("tf"))


def read_index(spark: SparkSession, path: str, terms: Sequence[str] | None = None) -> DataFrame:
    """The posting lists of all terms, or of the given ones, as one index."""
    return inverted_index(read_counts(spark, path, terms))
