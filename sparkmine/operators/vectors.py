"""Building and validating points: ``id, vector array<double>``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmine.functions import vectors as vx


def to_vectors(df: DataFrame, source: str | Sequence[str], dim: int, out: str = "vector",
               sep: str = ",", on_invalid: str = "error") -> DataFrame:
    """Add ``out`` as ``array<double>`` built from numeric columns, an array column or a
    delimited string, and check it has ``dim`` finite elements.

    ``on_invalid="error"`` fails the job on the first bad vector; ``"drop"`` keeps only
    valid rows. Unparseable text becomes NULL and so counts as invalid.
    """
    if isinstance(source, str):
        kind = dict(df.dtypes)[source]
        if kind == "string":
            arr: Column = F.transform(F.split(F.trim(F.col(source)), sep),
                                      lambda x: F.trim(x).try_cast("double"))
        else:
            arr = F.col(source).cast("array<double>")
    else:
        arr = F.array(*[F.col(c).try_cast("double") for c in source])
    with_vec = df.withColumn(out, arr)
    ok = vx.valid_vector(out, dim)
    if on_invalid == "drop":
        return with_vec.filter(ok)
    if on_invalid == "error":
        return with_vec.withColumn(out, F.when(ok, F.col(out)).otherwise(
            F.raise_error(F.concat(F.lit("invalid vector: "), F.coalesce(vx.invalid_reason(out, dim),
                                                                          F.lit("unknown"))))))
    raise ValueError("on_invalid must be 'error' or 'drop'")


def distinct_rows(df: DataFrame, features: str = "features") -> DataFrame:
    """Each different row once. Grouping turns -0.0 into 0.0, so vectors with negative zeros
    are marked first and get them back."""
    def negative_zero(x: Column) -> Column:
        return F.when(x == 0, x.cast("string") == "-0.0").otherwise(False)

    marks = F.when(F.exists(features, negative_zero), F.transform(features, negative_zero))
    restored = F.zip_with(features, "_negative", lambda x, negative: F.when(negative, F.lit(-0.0)).otherwise(x))
    one = df.withColumn("_negative", marks).distinct()
    return one.withColumn(features, F.when(F.col("_negative").isNull(), F.col(features)).otherwise(restored)).drop("_negative")


def split_valid(df: DataFrame, features: str, dim: int) -> tuple[DataFrame, DataFrame]:
    """(valid rows, invalid rows with a ``reason`` column)."""
    ok = vx.valid_vector(features, dim)
    return (df.filter(ok),
            df.filter(~ok).withColumn("reason", vx.invalid_reason(features, dim)))


def vector_distance(pairs: DataFrame, left: str, right: str, dim: int,
                    metrics: Sequence[str] = vx.METRICS) -> DataFrame:
    """Add one distance column per metric to a table of vector pairs."""
    out = pairs
    for m in metrics:
        out = out.withColumn(m, vx.distance(left, right, dim, m))
    return out


def standardizer(df: DataFrame, features: str, dim: int) -> tuple[list[float], list[float]]:
    """Per-dimension mean and population standard deviation, in one aggregation.

    Only 2 x ``dim`` numbers reach the driver.
    """
    aggs = []
    for i in range(dim):
        x = F.col(features).getItem(i)
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    return [row[f"m{i}"] for i in range(dim)], [row[f"s{i}"] for i in range(dim)]


def standardize(features: str | Column, means: Sequence[float], stds: Sequence[float]) -> Column:
    """``(x - mean) / std`` per element; 0.0 where the dimension is constant."""
    v = F.col(features) if isinstance(features, str) else features
    return F.array(*[(v.getItem(i) - F.lit(float(m))) / F.lit(float(s)) if s else F.lit(0.0)
                     for i, (m, s) in enumerate(zip(means, stds))])


def standardize_values(vec: Sequence[float], means: Sequence[float], stds: Sequence[float]) -> list[float]:
    """The same transform for a small vector held on the driver, such as a centre."""
    return [(x - m) / s if s else 0.0 for x, m, s in zip(vec, means, stds)]
