"""Ordering: single-table sort, total-order sort over many partitions, distributed
row numbering, secondary sort and range bucketing.

A sort key is any Spark sort-order column, such as ``F.col("amount").desc_nulls_last()``.
Spark orders NaN above every number and treats -0.0 as equal to 0.0; strings compare
by their UTF-8 bytes.

Positions over a whole table are computed without a single-partition window: the
table is range-partitioned and sorted once, cut from its lineage with a reliable
checkpoint (or by writing it), and each row's position is its partition's offset
plus its index inside the partition. Only one count per partition reaches the
driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmine.session import checkpoint_dir, new_run_dir

# monotonically_increasing_id() keeps the record number within a partition in its
# lower 33 bits.
_ROW_BITS_MASK = (1 << 33) - 1


def _parts(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return int(num_partitions)
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def sort_table(df: DataFrame, keys: Sequence[Column], limit: int | None = None) -> DataFrame:
    """Order one table by ``keys``; with ``limit`` Spark keeps only a top-k per task."""
    out = df.orderBy(*keys)
    return out.limit(limit) if limit is not None else out


def global_sort(df: DataFrame, keys: Sequence[Column], num_partitions: int | None = None) -> DataFrame:
    """Range-partition on ``keys`` and sort each partition: partition i precedes i + 1.

    End the key list with a unique column so that a hot key value can still be split
    across partitions.
    """
    return df.repartitionByRange(_parts(df, num_partitions), *keys).sortWithinPartitions(*keys)


def _offsets_literal(counts: dict, n_parts: int, kind: str = "long") -> Column:
    starts, acc = [], 0
    for pid in range(n_parts):
        starts.append(acc)
        acc += counts.get(pid, 0)
    return F.array(*[F.lit(s).cast(kind) for s in starts]) if starts else F.array().cast(f"array<{kind}>")


def _stable_sorted(df: DataFrame, keys: Sequence[Column], num_partitions: int | None) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return global_sort(df, keys, num_partitions).checkpoint(eager=True)


def global_rank(df: DataFrame, keys: Sequence[Column], num_partitions: int | None = None,
                position: str = "position") -> DataFrame:
    """Add ``position``, the 1-based place of each row in the total order of ``keys``.

    The result stays range-partitioned and sorted by ``keys``.
    """
    ordered = _stable_sorted(df, keys, num_partitions)
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_idx", F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_BITS_MASK)))
    counts = {r["_pid"]: r["n"] for r in tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_parts = ordered.rdd.getNumPartitions()
    offsets = _offsets_literal(counts, n_parts)
    return (tagged.withColumn(position, F.element_at(offsets, F.col("_pid") + 1) + F.col("_idx") + 1)
            .drop("_pid", "_idx"))


def rank_within_groups(df: DataFrame, groups: Sequence[str], keys: Sequence[Column],
                       num_partitions: int | None = None, position: str = "position") -> DataFrame:
    """Secondary sort: add the 1-based ``position`` of each row inside its group.

    Rows are ranked over the whole table ordered by groups then keys, so one large
    group is spread over several range partitions; the start of each group is then
    subtracted. The small per-group start table is joined back.
    """
    group_keys = [F.col(g).asc_nulls_first() for g in groups]
    ranked = global_rank(df, group_keys + list(keys), num_partitions, position="_global")
    renamed = [f"_g{i}" for i in range(len(groups))]
    starts = ranked.groupBy(*[F.col(g).alias(r) for g, r in zip(groups, renamed)]).agg(
        F.min("_global").alias("_start"))
    cond = [ranked[g].eqNullSafe(starts[r]) for g, r in zip(groups, renamed)]
    return (ranked.join(starts, cond)
            .select(*[ranked[c] for c in df.columns],
                    (F.col("_global") - F.col("_start") + 1).alias(position)))


def running_sum(df: DataFrame, keys: Sequence[Column], weight: str, out: str = "running",
                num_partitions: int | None = None, position: str | None = None) -> DataFrame:
    """Add ``out``, the sum of ``weight`` over this row and every row before it in the
    total order of ``keys``, and with ``position`` also the row's 1-based place. Weights are
    integers or decimals, so sums are exact.

    Partition totals give each range partition its starting sum; the running sum
    inside a partition is a window bounded by the partition size. The result stays
    range-partitioned and sorted by ``keys``.
    """
    ordered = _stable_sorted(df, keys, num_partitions)
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_idx", F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_BITS_MASK)))
    totals = tagged.groupBy("_pid").agg(F.sum(weight).alias("w"), F.count(F.lit(1)).alias("n"))
    kind, totals = totals.schema["w"].dataType.simpleString(), totals.collect()
    n_parts = ordered.rdd.getNumPartitions()
    offsets = _offsets_literal({r["_pid"]: r["w"] or 0 for r in totals}, n_parts, kind)
    w = Window.partitionBy("_pid").orderBy("_idx").rowsBetween(Window.unboundedPreceding, 0)
    summed = tagged.withColumn(out, (F.element_at(offsets, F.col("_pid") + 1) + F.sum(weight).over(w)).cast(kind))
    if position is not None:
        rows = _offsets_literal({r["_pid"]: r["n"] for r in totals}, n_parts)
        summed = summed.withColumn(position, F.element_at(rows, F.col("_pid") + 1) + F.col("_idx") + 1)
    return summed.drop("_pid", "_idx")


def bucket_of(key: Column, boundaries: Sequence, nulls_last: bool = True) -> Column:
    """Number of ``boundaries`` (sorted ascending) that sort strictly before ``key``.

    Built as a balanced tree of comparisons, so a row costs log2(#boundaries) compares
    inside generated code. A NULL key goes to the last bucket (or bucket 0).
    """
    bs = list(boundaries)

    def search(lo: int, hi: int) -> Column:
        if lo >= hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(F.lit(bs[mid]) < key, search(mid + 1, hi)).otherwise(search(lo, mid))

    return F.when(key.isNull(), F.lit(len(bs) if nulls_last else 0)).otherwise(search(0, len(bs)))


def range_partition(df: DataFrame, key: str, boundaries: Sequence, bucket: str = "bucket") -> DataFrame:
    """Add ``bucket`` from fixed boundaries; NULL keys go to the last bucket."""
    return df.withColumn(bucket, bucket_of(F.col(key), sorted(boundaries)).cast("int"))


def write_sorted(df: DataFrame, path: str, keys: Sequence[Column], num_partitions: int,
                 position: str | None = None, mode: str = "overwrite") -> str:
    """Write part files that are in total order when read in part-name order.

    Each part holds one key range, sorted. With ``position`` set, every row also
    carries its 1-based place in the total order (see :func:`global_rank`).
    """
    if position is None:
        out = global_sort(df, keys, num_partitions)
    else:
        out = global_rank(df, keys, num_partitions, position)
    out.write.mode(mode).parquet(path)
    return path


def _rows_of_files(position: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Reads the rows of Parquet files given as ``start, content``, each with its ``position``:
    ``start`` plus its 1-based number in the file. They come in batches of about a megabyte,
    as stored."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, content in zip(batch["start"].to_pylist(), batch["content"], strict=True):
                file = pq.ParquetFile(pa.BufferReader(content.as_buffer()))
                size = max(1, sum(file.metadata.row_group(i).total_byte_size for i in range(file.num_row_groups)))
                for rows in file.iter_batches(max(1, min(10_000, (file.metadata.num_rows << 20) // size))):
                    places = pa.array(range(start + 1, start + 1 + len(rows)), pa.int64())
                    start += len(rows)
                    yield pa.RecordBatch.from_arrays([*rows.columns, places], [*rows.schema.names, position])

    return read


def write_sorted_large_rows(df: DataFrame, path: str, keys: Sequence[Column], num_partitions: int,
                            position: str = "position", mode: str = "overwrite") -> str:
    """Like :func:`write_sorted` with a position, for large rows such as posting lists.

    One task writes each part file. If it also sorted the part, it would hold all its rows.
    Here many small key ranges are sorted first, each by its own task, and saved as
    compressed files. The task of a part only puts the files of its ranges in order and
    copies their rows, a few at a time. Columns of numbers, strings, and arrays or structs
    of them are supported.
    """
    spark = df.sparkSession
    ranges = new_run_dir(spark, "sorted-ranges")
    per_part = -(-_parts(df, None) // num_partitions)
    global_sort(df, keys, num_partitions * per_part).write.option("compression", "zstd").parquet(ranges)
    name, saved = F.col("_metadata.file_name"), spark.read.parquet(ranges)
    counts = sorted((r["name"], r["count"]) for r in saved.groupBy(name.alias("name")).count().collect())
    files, start = [F.lit(""), F.struct(F.lit(0).alias("part"), F.lit(0).cast("long").alias("start"))], 0
    for i, (file, n) in enumerate(counts):
        part = i * num_partitions // max(num_partitions, len(counts))
        files += [F.lit(file), F.struct(F.lit(part).alias("part"), F.lit(start).cast("long").alias("start"))]
        start += n
    (spark.read.format("binaryFile").load(ranges).withColumn("at", F.element_at(F.create_map(*files), name))
     .select(F.coalesce("at.part", F.lit(0)).alias("part"), F.coalesce("at.start", F.lit(0)).alias("start"), "content")
     .repartitionById(num_partitions, F.col("part")).sortWithinPartitions("start").select("start", "content")
     .mapInArrow(_rows_of_files(position), saved.schema.add(position, "long")).write.mode(mode).parquet(path))
    return path


def read_sorted(spark: SparkSession, path: str, position: str = "position") -> DataFrame:
    """Read part files written by :func:`write_sorted` and add the 1-based position
    given by part-name order and row order inside each part."""
    raw = (spark.read.parquet(path)
           .withColumn("_file", F.col("_metadata.file_name"))
           .withColumn("_row", F.col("_metadata.row_index")))
    counts = sorted((r["_file"], r["n"]) for r in
                    raw.groupBy("_file").agg(F.count(F.lit(1)).alias("n")).collect())
    starts, acc = {}, 0
    for name, n in counts:
        starts[name] = acc
        acc += n
    if not starts:
        return raw.withColumn(position, F.lit(None).cast("long")).drop("_file", "_row")
    start_map = F.create_map(*[x for name, s in starts.items() for x in (F.lit(name), F.lit(s).cast("long"))])
    return (raw.withColumn(position, F.element_at(start_map, F.col("_file")) + F.col("_row") + 1)
            .drop("_file", "_row"))


def misordered_pairs(spark: SparkSession, path: str, precedes, columns: Sequence[str] = ("*",)) -> DataFrame:
    """Check written part files: one row with total_rows, parts and misordered, where
    misordered counts adjacent rows (in part-name, then row order) whose second row
    precedes the first. ``precedes(a, b)`` builds the strict order between two row
    structs; only the ``columns`` that it needs are read.

    Adjacent pairs inside a part are compared with a window per part; the pairs that
    cross a part boundary are compared on a table of one first and last row per part.
    """
    raw = spark.read.parquet(path).select(*columns, F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    cols = [c for c in raw.columns if c not in ("_file", "_row")]
    row = F.struct(*cols)
    w = Window.partitionBy("_file").orderBy("_row")
    inner = (raw.withColumn("_prev", F.lag(row).over(w))
             .filter(F.col("_prev").isNotNull())
             .agg(F.count(F.when(precedes(row, F.col("_prev")), 1)).alias("bad")))
    ends = raw.groupBy("_file").agg(F.min_by(row, "_row").alias("_first"),
                                    F.max_by(row, "_row").alias("_last"),
                                    F.count(F.lit(1)).alias("_n"))
    wf = Window.orderBy("_file")
    cross = (ends.withColumn("_prev_last", F.lag("_last").over(wf))
             .agg(F.count(F.when(F.col("_prev_last").isNotNull()
                                 & precedes(F.col("_first"), F.col("_prev_last")), 1)).alias("bad"),
                  F.count(F.lit(1)).alias("parts"),
                  F.sum("_n").alias("total_rows")))
    return cross.select(F.col("total_rows").cast("long"), F.col("parts").cast("int"),
                        (F.col("bad") + inner.select("bad").scalar()).cast("long").alias("misordered"))
