"""Line-level preparation of a corpus that arrives as ``file_name, byte_offset, line``.

A line is identified by ``(file_name, byte_offset)``; re-delivered and repeated
copies of it carry the same text, so every text operator starts from one row per
line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LINE_KEY = ["file_name", "byte_offset"]
# Lines are grouped into chunks of this many bytes of their file when a running
# count over a file is needed, so one large file never lands in a single task.
CHUNK_BYTES = 1 << 20


def distinct_lines(corpus: DataFrame, extra: tuple[str, ...] = ("written_at",)) -> DataFrame:
    """One row per ``(file_name, byte_offset)`` with its line and ``extra`` columns.

    A re-delivered copy may have lost its text, so the non-NULL text wins
    (:func:`line_text`); other columns take their largest value. The aggregate runs
    as a hash aggregate that combines copies inside each task before the shuffle,
    and the shuffle is hashed on the whole key, spreading one large file over all
    partitions.
    """
    extras = [c for c in extra if c not in LINE_KEY + ["line"]]
    return corpus.groupBy(*LINE_KEY).agg(line_text("line").alias("line"),
                                         *[F.max(c).alias(c) for c in extras])


def line_text(col: str = "line"):
    """The text of a line over its copies: NULL only when every copy is NULL.

    ``collect_set`` is a typed aggregate, so Spark plans it as a hash aggregate; an
    aggregate such as ``first()`` over strings would force a sort of every row.
    """
    return F.array_max(F.collect_set(col))


def line_arrivals(corpus: DataFrame) -> DataFrame:
    """One row per line with its first arrival and its number of copies.

    Columns: file_name, byte_offset, line, written_at, first_ingested_at, copies.
    """
    return (corpus.groupBy(*LINE_KEY)
            .agg(line_text("line").alias("line"),
                 F.max("written_at").alias("written_at"),
                 F.min("ingested_at").alias("first_ingested_at"),
                 F.count(F.lit(1)).alias("copies")))


def file_names(corpus: DataFrame) -> DataFrame:
    """Every file named in the corpus, including files whose lines hold no tokens."""
    return corpus.select("file_name").distinct()


def running_offsets(lines: DataFrame, weight: str, out: str = "offset",
                    group: str = "file_name", order: str = "byte_offset",
                    chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Add ``out`` = sum of ``weight`` over the earlier rows of the same ``group``.

    A single window over a whole file would put that file in one task. Instead the
    rows are cut into chunks of ``order`` (a byte offset), chunk totals are summed
    per file over the small chunk table, and the running sum inside each chunk adds
    the rest. Both windows are bounded by the chunk size, not by the file size.
    """
    chunk = F.floor(F.col(order) / F.lit(chunk_bytes)).cast("long")
    with_chunk = lines.withColumn("_chunk", chunk)
    totals = (with_chunk.groupBy(group, "_chunk").agg(F.sum(weight).alias("_chunk_total"))
              .withColumn("_chunk_start", F.coalesce(
                  F.sum("_chunk_total").over(
                      Window.partitionBy(group).orderBy("_chunk")
                      .rowsBetween(Window.unboundedPreceding, -1)),
                  F.lit(0)).cast("long"))
              .drop("_chunk_total"))
    inner = (Window.partitionBy(group, "_chunk").orderBy(order)
             .rowsBetween(Window.unboundedPreceding, -1))
    return (with_chunk.join(totals, [group, "_chunk"])
            .withColumn(out, (F.col("_chunk_start")
                              + F.coalesce(F.sum(weight).over(inner), F.lit(0))).cast("long"))
            .drop("_chunk", "_chunk_start"))
