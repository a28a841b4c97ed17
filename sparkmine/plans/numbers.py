"""Number-file jobs: parse lines into 64-bit integers, then sort, rank and
summarise them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.functions.numbers import int64_invalid_reason, parse_int64
from sparkmine.operators import ordering as od
from sparkmine.plans.common import read_back, run_dir
from sparkmine.session import table_path
from sparkmine.sources import schemas
from sparkmine.sources.io import read_named, read_table, write_table

# Percentiles reported by number_percentiles, as exact decimals.
PERCENTILES = ("0", "0.01", "0.25", "0.5", "0.75", "0.99", "1")
SORT_PARTS = 8


def parsed(df: DataFrame) -> DataFrame:
    return df.withColumn("value", parse_int64("raw"))


def valid_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    p = parsed(read_named(spark, data_dir, "number_lines"))
    return p.filter(F.col("value").isNotNull()).select("file_name", "line_no", "value")


def parse_number_lines(spark: SparkSession, input_path: str, output_path: str,
                       quarantine_path: str) -> str:
    """Job: write the parsed numbers and set aside every line that is not a 64-bit
    integer, with its raw text and the reason."""
    p = parsed(read_table(spark, input_path, schema=schemas.NUMBER_LINES))
    (p.filter(F.col("value").isNull())
     .select("file_name", "line_no", "raw", int64_invalid_reason("raw").alias("reason"))
     .write.mode("overwrite").parquet(quarantine_path))
    return write_table(p.filter(F.col("value").isNotNull()).select("file_name", "line_no", "value"),
                       output_path, mode="overwrite")


def sort_numbers(spark: SparkSession, input_path: str, output_path: str,
                 parts: int = SORT_PARTS) -> str:
    """Job: parse number files, quarantine bad lines and write every number with its
    rank, in part files whose name order is rank order."""
    clean = parse_number_lines(spark, input_path, f"{output_path.rstrip('/')}/parsed",
                               f"{output_path.rstrip('/')}/quarantine")
    nums = spark.read.parquet(clean)
    keys = [F.col("value").asc(), F.col("file_name").asc(), F.col("line_no").asc()]
    sorted_path = f"{output_path.rstrip('/')}/sorted"
    od.write_sorted(nums.select("value", "file_name", "line_no"), sorted_path, keys, parts,
                    position="rank")
    return sorted_path


def percentiles(values: DataFrame, ps=PERCENTILES) -> DataFrame:
    """``p, value``: the smallest value with at least ceil(p * n) values at or below it.

    Values are counted per distinct value, the running count is computed over the
    range-partitioned distinct values, and each target rank picks the value whose
    running count first reaches it. Targets use exact decimals so ceil(p * n) is exact.
    """
    counts = values.groupBy("value").agg(F.count(F.lit(1)).alias("occ"))
    n = counts.select(F.sum("occ")).scalar()
    cum = od.running_sum(counts, [F.col("value").asc()], "occ", out="cum").withColumn("_n", n)
    targets = F.array(*[F.struct(F.lit(p).cast("double").alias("p"),
                                 F.greatest(F.lit(1), F.ceil(F.lit(p).cast("decimal(10,4)") * F.col("_n")))
                                 .cast("long").alias("r")) for p in ps])
    cum = cum.withColumn("_targets", targets)
    hits = F.filter("_targets", lambda t: (t["r"] > F.col("cum") - F.col("occ")) & (t["r"] <= F.col("cum")))
    return cum.select(F.explode(hits).alias("t"), "value").select(F.col("t.p").alias("p"), "value")


# ---- named queries -------------------------------------------------------------

def number_lines_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "numbers-parsed")
    return read_back(spark, parse_number_lines(spark, table_path(data_dir, "number_lines"),
                                               f"{out}/parsed", f"{out}/quarantine"))


def sort_number_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "numbers-sorted")
    return read_back(spark, sort_numbers(spark, table_path(data_dir, "number_lines"), out)).select(
        "rank", "value")


def distinct_sorted_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = valid_numbers(spark, data_dir).groupBy("value").agg(F.count(F.lit(1)).alias("occurrences"))
    ranked = od.global_rank(counts, [F.col("value").asc()], position="rank")
    return ranked.select("rank", "value", "occurrences")


def number_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return percentiles(valid_numbers(spark, data_dir))


def sort_numbers_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    ranked = od.rank_within_groups(valid_numbers(spark, data_dir), ["file_name"],
                                   [F.col("value").asc(), F.col("line_no").asc()], position="rank")
    return ranked.select("file_name", "rank", "value")
