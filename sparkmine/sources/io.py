"""Readers and writers.

Readers always pass an explicit schema. Writers return the path they wrote so a job
can read its own output back, which also cuts the lineage of iterative work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmine.session import table_path
from sparkmine.sources import schemas


def read_table(spark: SparkSession, path: str, fmt: str = "parquet",
               schema: T.StructType | str | None = None, sep: str = ",",
               header: bool = False) -> DataFrame:
    """Read Parquet or delimited files into typed rows.

    ``schema`` is a ``StructType`` or a DDL string. Delimited input needs one;
    malformed lines are kept with their raw text in ``_corrupt_record`` instead of
    failing the job.
    """
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    if fmt == "parquet":
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    if fmt == "csv":
        if schema is None:
            raise ValueError("delimited input needs an explicit schema")
        with_corrupt = T.StructType(list(schema.fields) + [
            T.StructField("_corrupt_record", T.StringType())])
        return (spark.read.schema(with_corrupt)
                .option("sep", sep).option("header", header)
                .option("mode", "PERMISSIVE")
                .option("columnNameOfCorruptRecord", "_corrupt_record")
                .csv(path))
    if fmt == "json":
        return spark.read.schema(schema).json(path) if schema else spark.read.json(path)
    raise ValueError(f"unsupported format: {fmt}")


def read_named(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known input tables from a data folder with its declared schema."""
    return read_table(spark, table_path(data_dir, name), schema=schemas.BY_NAME.get(name))


def read_text(spark: SparkSession, path: str, whole_file: bool = True) -> DataFrame:
    """Text files as ``doc_id, text``: one row per file, or one row per line.

    The id is the file path. Per-line rows also carry ``line_no`` (1-based) when the
    whole file is read and split by Spark, which keeps line order exact.
    """
    raw = (spark.read.text(path, wholetext=True)
           .select(F.col("_metadata.file_path").alias("doc_id"), F.col("value").alias("text")))
    if whole_file:
        return raw
    lines = F.split(F.col("text"), "\n", -1)
    # A trailing newline ends the last line; it does not start an empty one.
    lines = F.when(F.col("text").endswith("\n"),
                   F.slice(lines, 1, F.size(lines) - 1)).otherwise(lines)
    return (raw.select("doc_id", F.posexplode(lines).alias("pos", "text"))
            .select("doc_id", (F.col("pos") + 1).cast("long").alias("line_no"), "text"))


def read_lines(spark: SparkSession, path: str, partitions: str = "") -> DataFrame:
    """Text files of any size, one row per line: ``file_path, byte_offset, line``.

    A line ends at a newline and nowhere else, so a carriage return stays in the text; the
    newline that ends a file starts no further line. ``byte_offset`` is the 0-based position
    of a line's first byte. Columns given by folder names (``name=value``) are declared in
    ``partitions``, such as ``"day string"``, and kept.

    Spark reads a large file in splits, each by its own task. A line's position is the
    length of all splits before its own, plus the lines before it in the split. Only one
    number per split is added up by file.
    """
    keep = [f.name for f in T.StructType.fromDDL(partitions).fields] if partitions else []
    raw = spark.read.schema(", ".join(["value string", *filter(None, [partitions])])).option("lineSep", "\n").text(path)
    rows = raw.select(*keep, F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("_split"),
                      F.monotonically_increasing_id().alias("_place"), F.col("value").alias("line"),
                      (F.octet_length("value") + 1).cast("long").alias("_bytes"))
    before = Window.partitionBy("file_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("file_path", "_split").agg(F.sum("_bytes").alias("_total"))
              .select("file_path", "_split", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_start")))
    inside = Window.partitionBy("file_path", "_split").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("_inside", F.coalesce(F.sum("_bytes").over(inside), F.lit(0))).join(starts, ["file_path", "_split"])
            .select(*keep, "file_path", (F.col("_start") + F.col("_inside")).alias("byte_offset"), "line"))


def to_delimited_safe(df: DataFrame) -> DataFrame:
    """Turn nested columns into JSON strings so delimited formats can hold them."""
    cols: list[Column] = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.to_json(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> str:
    """Save a result, index or centre set; returns the path."""
    if fmt in ("csv", "text") or fmt == "delimited":
        df = to_delimited_safe(df)
        fmt = "csv"
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.save(path)
    return path


def read_in_file_order(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read part files back with their read order as columns ``_file`` and ``_row``.

    Spark does not keep file order on read, so ordered outputs are checked through the
    file name and the row index inside each file.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return (reader.parquet(path)
            .withColumn("_file", F.col("_metadata.file_name"))
            .withColumn("_row", F.col("_metadata.row_index")))
