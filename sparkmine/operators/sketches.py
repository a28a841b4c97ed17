"""Bounded-memory summaries: distinct counts, heavy hitters and range boundaries."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmine.operators.ordering import running_sum
from sparkmine.session import checkpoint_dir


def approx_distinct(df: DataFrame, col: str, rsd: float = 0.005) -> DataFrame:
    """One row ``estimate``: HyperLogLog++ estimate of the distinct values of ``col``.

    Each task keeps a fixed register array and only those arrays are merged, so
    memory does not grow with the data; repeats never raise the estimate.
    """
    return df.agg(F.approx_count_distinct(col, rsd).cast("double").alias("estimate"))


def _misra_gries(capacity: int, col: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            values = batch[col].dropna()
            total += int(len(values))
            summary = summary.add(values.value_counts(), fill_value=0).astype("int64")
            if len(summary) > capacity:
                # Decrement every counter by the (capacity+1)-th largest and drop
                # those that reach zero: the mergeable Misra-Gries reduction.
                cut = summary.nlargest(capacity + 1).iloc[-1]
                summary = summary - cut
                summary = summary[summary > 0]
        out = pd.DataFrame({"value": summary.index.astype(object), "count": summary.values.astype("int64"),
                            "total": 0})
        yield pd.concat([out, pd.DataFrame({"value": [None], "count": [0], "total": [total]})],
                        ignore_index=True)
    return run


def heavy_hitters(df: DataFrame, col: str, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """Frequent values of ``col`` in one pass with bounded memory: ``<col>, estimate``.

    Every task keeps a Misra-Gries summary of ceil(1/error) counters; the summaries
    are added up per value. Each estimate is at most the true count and at most
    ``error * T`` below it (T = number of values), so reporting estimates of at least
    ``(support - error) * T`` returns every value with count >= ``support * T`` and
    none with count < ``(support - 2 * error) * T``.
    """
    capacity = int(math.ceil(1.0 / error))
    partial = df.select(F.col(col).cast("string").alias("value")).mapInPandas(
        _misra_gries(capacity, "value"), "value string, count long, total long")
    merged = partial.groupBy("value").agg(F.sum("count").alias("estimate"), F.sum("total").alias("_t"))
    checkpoint_dir(df.sparkSession)
    merged = merged.checkpoint()
    total = merged.agg(F.coalesce(F.sum("_t"), F.lit(0))).first()[0]
    return (merged.filter(F.col("value").isNotNull() & (F.col("estimate") >= (support - error) * total))
            .select(F.col("value").alias(col), F.col("estimate").cast("long")))


def range_boundaries(df: DataFrame, key: str, ranges: int) -> DataFrame:
    """``boundary_no, <key>``: the ``ranges - 1`` keys that split the rows into equal ranges.

    Boundary j is the first key up to which at least j / ``ranges`` of the rows lie, so a
    frequent key may serve as several boundaries. Rows are counted per key before the keys
    are sorted. An empty table has no boundaries.
    """
    upto = running_sum(df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")), [F.col(key)], "_n", out="_upto")
    total = upto.agg(F.max("_upto")).scalar()
    first = F.floor((F.col("_upto") - F.col("_n")) * ranges / total) + 1
    last = F.least(F.floor(F.col("_upto") * ranges / total), F.lit(ranges - 1))
    return (upto.withColumns({"_first": first, "_last": last}).where("_first <= _last")
            .select(F.explode(F.sequence(F.col("_first").cast("int"), F.col("_last").cast("int"))).alias("boundary_no"), key))
