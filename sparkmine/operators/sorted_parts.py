"""Part files in total order by several keys, and merging of new rows into them.

A table is a folder with one sub-folder ``part=i`` per key range, holding one sorted file.
New rows are compared with the first row of each part, so only the parts that they fall
into are read and written again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sparkmine.operators.ordering import global_rank


@dataclass(frozen=True)
class SortKey:
    """A column to sort by. NaN counts as greater than every number, -0.0 equals 0.0."""
    name: str
    descending: bool = False
    nulls_last: bool = True

    def order(self) -> Column:
        c = F.col(self.name)
        if self.descending:
            return c.desc_nulls_last() if self.nulls_last else c.desc_nulls_first()
        return c.asc_nulls_last() if self.nulls_last else c.asc_nulls_first()

    def before(self, value) -> Column:
        """Whether a row sorts before one with ``value``, by this key alone."""
        c = F.col(self.name)
        if value is None:
            return c.isNotNull() if self.nulls_last else F.lit(False)
        return F.coalesce(c > F.lit(value) if self.descending else c < F.lit(value), F.lit(not self.nulls_last))


def precedes(keys: Sequence[SortKey], row: Row) -> Column:
    """Whether a row sorts strictly before ``row``: decided by the first key that differs."""
    result = F.lit(False)
    for key in reversed(keys):
        result = key.before(row[key.name]) | (F.col(key.name).eqNullSafe(F.lit(row[key.name])) & result)
    return result


def range_of(keys: Sequence[SortKey], firsts: Sequence[Row]) -> Column:
    """How many of the ascending rows ``firsts`` do not sort after a row, at least one: a
    balanced tree of comparisons."""
    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high + 1) // 2
        return F.when(precedes(keys, firsts[middle - 1]), search(low, middle - 1)).otherwise(search(middle, high))

    return search(1, max(1, len(firsts)))


def exact_boundaries(df: DataFrame, keys: Sequence[SortKey], ranges: int) -> list[Row]:
    """The first row of each but the first of ``ranges`` equally large key ranges."""
    ranked = global_rank(df.select(*[k.name for k in keys]), [k.order() for k in keys])
    n = ranked.count()
    starts = sorted({i * n // ranges + 1 for i in range(1, ranges)} - {1})
    return ranked.where(F.col("position").isin(starts)).orderBy("position").collect()


def _write(df: DataFrame, path: str, keys: Sequence[SortKey]) -> None:
    (df.repartition(F.col("part")).sortWithinPartitions("part", *[k.order() for k in keys])
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(path))


def write_parts(df: DataFrame, path: str, keys: Sequence[SortKey], parts: int) -> None:
    """Write ``df`` as ``parts`` equally large parts. End ``keys`` with a unique column."""
    ranked = global_rank(df, [k.order() for k in keys], position="_position")
    n = max(1, ranked.count())
    _write(ranked.withColumn("part", (F.floor((F.col("_position") - 1) * parts / n) + 1).cast("int")).drop("_position"), path, keys)


def read_parts(spark: SparkSession, path: str) -> DataFrame:
    """All rows with their ``part`` and ``position``, the 1-based place in the total order."""
    rows = spark.read.parquet(path).withColumn("_row", F.col("_metadata.row_index"))
    starts, total = {}, 0
    for r in sorted(rows.groupBy("part").count().collect()):
        starts[r["part"]], total = total, total + r["count"]
    start = F.element_at(F.create_map(*[F.lit(x) for pair in starts.items() for x in pair]), F.col("part")) if starts else F.lit(0)
    return rows.withColumn("position", start + F.col("_row") + 1).drop("_row")


def merge_into_parts(batch: DataFrame, path: str, keys: Sequence[SortKey], unique: str, parts: int) -> list[int]:
    """Merge rows into the parts at ``path`` and return the parts written.

    Rows whose ``unique`` value is there already are skipped, so a batch may be merged
    again. If a part would hold more than twice its share, all rows are dealt anew over
    ``parts`` equally large ones.
    """
    spark = batch.sparkSession
    old = spark.read.parquet(path)
    firsts = old.where(F.col("_metadata.row_index") == 0).select("part", *[k.name for k in keys]).orderBy("part").collect()
    numbers = F.element_at(F.array(*[F.lit(r["part"]) for r in firsts]), range_of(keys, firsts)) if firsts else F.lit(1)
    new = batch.join(old.select(unique), unique, "left_anti").select(*batch.columns).withColumn("part", numbers)
    added = {r["part"]: r["count"] for r in new.groupBy("part").count().collect()}
    sizes = {r["part"]: r["count"] for r in old.groupBy("part").count().collect()}
    total = sum(added.values()) + sum(sizes.values())
    if any(2 * total < parts * (sizes.get(p, 0) + n) for p, n in added.items()):
        write_parts(old.drop("part").unionByName(new.drop("part")), path, keys, parts)
        return list(range(1, parts + 1))
    if added:
        _write(old.where(F.col("part").isin(list(added))).unionByName(new), path, keys)
    return sorted(added)
