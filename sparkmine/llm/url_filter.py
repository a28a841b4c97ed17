"""URL filtering with explicit rules and a Bloom filter cascade.

The cascade stores which of a known universe of keys are listed. Its first level is a
Bloom filter of the listed keys. The second holds the other keys that the first lets
through by mistake, the third the listed keys that the second lets through, and so on
until a level makes no mistakes. For every key of the universe the first level that
lacks it gives the exact answer, so a page is judged without joining it to the list.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.common import LOWER, UPPER, batch_udf, read_table, saved

HASHES = 7
BITS_PER_KEY = 10
MAX_FILTER_BYTES = 64 << 20  # of one cascade; longer lists are split over several

# Page rules as (allow or block, host, path).
SITE_RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
              ("allow", "com", "/fr/"), ("block", "com", "/de/"))

# Words that name unwanted sites when they stand alone between the dots and hyphens of a host.
UNWANTED_WORDS = ("ads", "adult", "bets", "casino", "escort", "gambling", "jackpot", "pills", "poker", "porn", "sex",
                  "spam", "torrent", "viagra", "warez", "xxx")


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case."""
    return F.coalesce(F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """The part after the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1), F.lit(""))


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url)))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """``struct(verdict, rule)`` of the longest rule that fits, else null. A rule fits its
    host and all subdomains where the page's path starts with the rule's path."""
    longest_first = sorted(rules, key=lambda r: (-len(r[1] + r[2]), r))
    fits = [F.when(((host == h) | host.endswith("." + h)) & path.startswith(p),
                   F.struct(F.lit(verdict).alias("verdict"), F.lit(h + p).alias("rule")))
            for verdict, h, p in longest_first]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<verdict: string, rule: string>")


def _positions(level: int, bits: int) -> Column:
    """The places of a key's bits in a level's filter, by double hashing."""
    return F.transform(F.sequence(F.lit(0), F.lit(HASHES - 1)),
                       lambda i: F.pmod(F.col("h1") + (i + level * HASHES) * F.col("h2"), F.lit(bits)))


def _bloom_filter(keys: DataFrame, count: int, level: int) -> tuple[int, np.ndarray]:
    """The filter of ``keys`` as its number of bits and 32-bit words. Bits are combined
    before they are sent. No two levels have the same size, so keys that share all their
    places in one small level part in another."""
    bits = max(64, count * BITS_PER_KEY) + 2 * level + 1
    words = (keys.select(F.explode(_positions(level, bits)).alias("at"))
             .groupBy(F.expr("at div 32").cast("int").alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(at % 32 as int)))").alias("bits")))
    out = np.zeros(bits // 32 + 1, np.uint32)
    found = words.toArrow()
    out[found["word"].to_numpy()] = found["bits"].to_numpy().astype(np.uint32)
    return bits, out


def _holds(filter_: tuple[int, np.ndarray], level: int, h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
    (bits, words), inside = filter_, np.ones(len(h1), bool)
    for i in range(HASHES):
        at = (h1 + (i + level * HASHES) * h2) % bits
        inside &= (words[at >> 5] >> (at & 31).astype(np.uint32)) & 1 == 1
    return inside


def _judge(levels: list[tuple[int, np.ndarray]]) -> Column:
    """Whether the cascade lists the key with hashes ``h1`` and ``h2``."""

    def make():
        def apply(batch: pa.StructArray) -> pa.Array:
            h1, h2 = (batch.field(i).to_numpy() for i in range(2))
            listed, open_ = np.zeros(len(h1), bool), np.ones(len(h1), bool)
            for level, filter_ in enumerate(levels):
                inside = _holds(filter_, level, h1, h2)
                listed[open_ & ~inside] = level % 2 == 1
                open_ &= inside
            listed[open_] = len(levels) % 2 == 1
            return pa.array(listed)

        return apply

    return batch_udf(make, "boolean")(F.struct("h1", "h2"))


def _hashed(df: DataFrame, key: Column) -> DataFrame:
    # Hashes below 2^55 and 2^40 keep the arithmetic of double hashing inside 64 bits.
    return df.withColumns({"h1": F.shiftrightunsigned(F.xxhash64(F.lit(1), key), 9),
                           "h2": F.shiftrightunsigned(F.xxhash64(F.lit(2), key), 24)})


def build_cascade(universe: DataFrame, max_levels: int = 40) -> list[tuple[int, np.ndarray]]:
    """The levels for ``universe``, which has one row per key: ``h1, h2, listed``."""
    levels: list[tuple[int, np.ndarray]] = []
    inside, other = universe.where("listed"), universe.where("not listed")
    count = inside.count()
    while count and len(levels) < max_levels:
        level = len(levels)
        levels.append(_bloom_filter(inside, count, level))
        passes = batch_udf(lambda f=levels[-1], n=level: lambda b: pa.array(
            _holds(f, n, b.field(0).to_numpy(), b.field(1).to_numpy())), "boolean")
        mistaken = saved(other.where(passes(F.struct("h1", "h2"))), "cascade-level")
        inside, other = mistaken, inside
        count = inside.count()
    if count:
        raise RuntimeError(f"{count} keys still collide after {max_levels} levels; two keys may share their hashes")
    return levels or [(64, np.zeros(3, np.uint32))]


def with_listed(pages: DataFrame, key: str, keys: DataFrame, into: str = "listed") -> DataFrame:
    """Add whether each page's ``key`` is listed. ``keys`` holds every key of the pages
    once, as ``key, listed``. A null key is not listed."""
    universe = saved(_hashed(keys.where("key is not null"), F.col("key")), "cascade-keys")
    size = universe.where("listed").count() * BITS_PER_KEY // 8 * 2
    parts = -(-size // MAX_FILTER_BYTES) or 1
    hashed = _hashed(pages, F.col(key))
    part = F.pmod(F.col("h1"), F.lit(parts))
    judged = [hashed.where(part == i).withColumn(into, F.col(key).isNotNull() & _judge(build_cascade(universe.where(part == i))))
              for i in range(parts)]
    return reduce(DataFrame.unionByName, judged).drop("h1", "h2")


def filter_urls(pages: DataFrame, is_listed: Column, rules: Sequence[tuple[str, str, str]] = SITE_RULES,
                page_id: str = "page_id", url: str = "url") -> DataFrame:
    """Judge every page as ``page_id, host, path, rule, verdict``.

    The longest fitting rule decides. Pages without one are blocked if their host is
    listed; ``is_listed`` says which hosts are, as a condition on a column ``host`` that
    runs once per distinct host. A null url, or one without ``://``, has an empty host
    and path.
    """
    parsed = pages.select(F.col(page_id).alias("page_id"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    hosts = parsed.select("host").distinct().select(F.col("host").alias("key"), F.coalesce(is_listed, F.lit(False)).alias("listed"))
    found = matching_rule(F.col("host"), F.col("path"), rules)
    return (with_listed(parsed, "host", hosts).withColumn("found", found)
            .select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                    F.coalesce("found.verdict", F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict")))


def unwanted_host(host: Column) -> Column:
    return F.arrays_overlap(F.split(host, "[.-]"), F.array(*map(F.lit, UNWANTED_WORDS)))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by the site rules and, beyond them, by whether its host
    names an unwanted site."""
    return filter_urls(read_table(spark, data_dir, "pages"), unwanted_host(F.col("host")))
