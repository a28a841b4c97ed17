"""Remove lines that repeat an earlier line of the corpus, up to one word.

Repeats are found by their hashes. For near repeats, a line is written down once for each
word with that word left out. Two lines are one edit apart if they share such a variant
at the same place (a word was replaced), or if a variant of one is the other (a word was
added). All lines that share a variant at a place are near each other, so each is only
compared with the earliest of them: a group gives one pair per line, never all pairs.

One edit leaves the first or the second half of a line as it was. Only lines that share a
half with another line get variants; all others cannot have a partner.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest, xxh3_128_digest, xxh64_intdigest

from sparkmine.llm.common import batch_udf, read_table, saved

MIN_WORDS = 5  # in shorter lines another word makes another line; only their exact repeats go
MAX_FILTER_BITS = 1 << 28  # of a pre-filter; a fuller filter lets more rows through, no fewer
LAST_ID = (1 << 63) - 1

REPLACED, WHOLE, SHORTENED = range(3)
HASHES = ("h1", "h2", "k1", "k2", "k3", "k4")
SPACES = bytes.maketrans(b"\t\v\f\r", b"    ")  # with the space and the newline, all that parts words
PLAIN = {"parquet.enable.dictionary": "false"}  # hashes hardly repeat, so looking for repeats only costs time


def _lines(texts: pa.Array) -> tuple[list[int], list[bytes], list[int]]:
    """The lines that are not blank, with one space between words: their numbers, the lines,
    and where those of each text end."""
    numbers, lines, ends = [], [], [0]
    for value in texts.to_pylist():
        text = (value or "").encode().translate(SPACES)
        while b"  " in text:
            text = text.replace(b"  ", b" ")
        for no, line in enumerate(text.replace(b" \n", b"\n").replace(b"\n ", b"\n").strip(b" ").split(b"\n")):
            if line:
                numbers.append(no)
                lines.append(line)
        ends.append(len(lines))
    return numbers, lines, ends


def _halves(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Which lines are too short for near repeats, and for each other line four hashes: of its
    halves as a line of its length, and as one with a word more than its partner."""
    data = np.frombuffer(b"\n".join(lines), np.uint8)
    gaps = np.flatnonzero((data == 32) | (data == 10))
    line_gaps = np.concatenate([[-1], np.flatnonzero(data[gaps] == 10), [len(gaps)]])
    n = np.diff(line_gaps)[:len(lines)]
    long = np.flatnonzero(n >= MIN_WORDS)
    starts = np.cumsum([0, *(len(line) + 1 for line in lines)])[long]
    n, before = n[long], line_gaps[long]
    half, less, more = (gaps[before + words] - starts for words in (n // 2, (n - 1) // 2, (n - 1) // 2 + 1))
    hashes = []
    for i, k, a, b, c in zip(*(x.tolist() for x in (long, 2 * n, half, less, more)), strict=True):
        line = lines[i]
        hashes += (xxh3_64_digest(line[:a], k), xxh3_64_digest(line[a + 1:], k + 1),
                   xxh3_64_digest(line[:b], k - 2), xxh3_64_digest(line[c + 1:], k - 1))
    short, table = np.ones(len(lines), bool), np.zeros((len(lines), 4), np.int64)
    short[long], table[long] = False, np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 4)
    return short, table


def _line_hashes(lines: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxh3_128_digest, lines)), np.int64).reshape(-1, 2)


def line_hashes(text: Column) -> Column:
    """For each line that is not blank: its number, two hashes and those of its halves,
    which are null where it has too few words for near repeats."""

    def make():
        def apply(batch: pa.Array) -> pa.Array:
            numbers, lines, ends = _lines(batch)
            short, halves = _halves(lines)
            fields = [pa.array(numbers, pa.int32()), *(pa.array(h.copy()) for h in _line_hashes(lines).T), *(pa.array(h.copy(), mask=short) for h in halves.T)]
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(fields, ["no", *HASHES]))

        return apply

    return batch_udf(make, f"array<struct<no: int, {', '.join(f'{h}: bigint' for h in HASHES)}>>")(text)


def hash_filter(hashes: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """A Bloom filter with two places per hash: it passes all of the given hashes (one
    column) and few others. Its size follows their number, up to a fixed limit."""
    name = hashes.columns[0]
    bits = 1 << min(max(16, (32 * hashes.count()).bit_length()), MAX_FILTER_BITS.bit_length() - 1)
    places = F.array(*[F.pmod(F.shiftrightunsigned(name, s), F.lit(bits)) for s in (0, 32)])
    words = (hashes.select(F.explode(places).alias("at")).groupBy(F.expr("at div 32").alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(at % 32 as int)))").alias("bits")).toArrow())
    table = np.zeros(bits // 32, np.uint32)
    table[words["word"].to_numpy()] = words["bits"].to_numpy().astype(np.uint32)

    def passes(values: np.ndarray) -> np.ndarray:
        both = np.ones(len(values), bool)
        for shift in (0, 32):
            at = (values.view(np.uint64) >> np.uint64(shift)).astype(np.int64) & (bits - 1)
            both &= (table[at >> 5] >> (at & 31).astype(np.uint32)) & 1 == 1
        return both

    return passes


def _passes(test: Callable[[np.ndarray], np.ndarray], hashes: Column) -> Column:
    return batch_udf(lambda: lambda batch: pa.array(test(batch.to_numpy(zero_copy_only=False))), "boolean")(hashes)


def _ends_of_kept(keep: np.ndarray, ends: Sequence[int]) -> np.ndarray:
    """Where the lists that end at ``ends`` end once only the values to keep are left."""
    return np.concatenate([[0], np.cumsum(keep)])[ends].astype(np.int32)


def _lines_in(test: Callable[[np.ndarray], np.ndarray], text: Column) -> Column:
    """Number, hashes and words of the lines whose first hash passes."""

    def make():
        def apply(batch: pa.Array) -> pa.Array:
            numbers, lines, ends = _lines(batch)
            hashes = _line_hashes(lines)
            keep = test(hashes[:, 0].copy())
            for i in np.flatnonzero(keep):
                keep[i] = lines[i].count(b" ") >= MIN_WORDS - 1
            chosen = np.flatnonzero(keep)
            fields = [pa.array(np.array(numbers, np.int32)[chosen]), *(pa.array(hashes[chosen, i]) for i in (0, 1)),
                      pa.array([lines[i].decode() for i in chosen], pa.string())]
            return pa.ListArray.from_arrays(pa.array(_ends_of_kept(keep, ends)), pa.StructArray.from_arrays(fields, ["no", "h1", "h2", "line"]))

        return apply

    return batch_udf(make, "array<struct<no: int, h1: bigint, h2: bigint, line: string>>")(text)


def variants(line: Column, test: Callable[[np.ndarray], np.ndarray] | None = None) -> Column:
    """Hashed variants of a line with one word left out, and the line itself, each as
    ``key, role``; with ``test``, only those whose key passes. A sum of word hashes times
    powers of an odd number gives them all at once."""
    factor = 0x9E3779B97F4A7C15
    inverse = pow(factor, -1, 1 << 64)

    def make():
        def of(text: str) -> tuple[np.ndarray, np.ndarray]:
            words = text.encode().split(b" ")
            n = len(words)
            powers = np.cumprod(np.array([1] + [factor] * (n - 1), np.uint64))
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(np.array([xxh64_intdigest(w, 3) for w in words], np.uint64) * powers)])
            shortened = sums[:-1] + (sums[-1] - sums[1:]) * np.uint64(inverse)
            replaced = (shortened ^ (shortened >> np.uint64(29))) * np.uint64(factor) + np.arange(1, n + 1, dtype=np.uint64) * np.uint64(inverse)
            keys = np.concatenate([replaced, sums[-1:], np.unique(shortened)])
            return keys.view(np.int64), np.repeat([REPLACED, WHOLE, SHORTENED], [n, 1, len(keys) - n - 1]).astype(np.int8)

        def apply(batch: pa.Array) -> pa.Array:
            found = [of(text) for text in batch.to_pylist()]
            ends = np.cumsum([0, *(len(k) for k, _ in found)])
            keys, roles = (np.concatenate(c) for c in zip(*found, strict=True)) if found else (np.empty(0, np.int64), np.empty(0, np.int8))
            if test is not None:
                keep = test(keys)
                keys, roles, ends = keys[keep], roles[keep], _ends_of_kept(keep, ends)
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays([pa.array(keys), pa.array(roles)], ["key", "role"]))

        return apply

    return batch_udf(make, "array<struct<key: bigint, role: tinyint>>")(line)


def one_edit_apart(a: str, b: str) -> bool:
    """Whether one word was replaced, added or removed between two lines."""
    x, y = a.split(" "), b.split(" ")
    if abs(len(x) - len(y)) > 1:
        return False
    same = next((i for i, (p, q) in enumerate(zip(x, y, strict=False)) if p != q), min(len(x), len(y)))
    return x[same + (len(x) >= len(y)):] == y[same + (len(y) >= len(x)):]


def near_pairs(lines: DataFrame) -> DataFrame:
    """``h1, h2, e1, e2``: lines with the earliest ones that share a variant with them and are
    one edit away, from a table of different lines: ``h1, h2, place, line``."""
    def keyed(test: Callable[[np.ndarray], np.ndarray] | None = None) -> DataFrame:
        return lines.select("place", F.explode(variants(F.col("line"), test)).alias("v")).select("place", "v.key", "v.role")

    # Most variants belong to one line only. They are left out before the join.
    earliest = saved(keyed().groupBy("key").agg(F.min(F.when(F.col("role") != SHORTENED, F.col("place"))).alias("whole"),
                                                F.min(F.when(F.col("role") == SHORTENED, F.col("place"))).alias("shortened"),
                                                F.max("place").alias("last")).where("least(whole, shortened) < last").drop("last"), "shared-variants")
    pairs = (keyed(hash_filter(earliest.select("key"))).join(earliest, "key")
             .select("place", F.when(F.col("role") == WHOLE, F.col("shortened")).otherwise(F.col("whole")).alias("earlier"))
             .where("earlier < place").distinct())
    check = batch_udf(lambda: lambda batch: pa.array([one_edit_apart(r["a"], r["b"]) for r in batch.to_pylist()], pa.bool_()), "boolean")
    others = lines.select(F.col("place").alias("earlier"), F.col("line").alias("earlier_line"), F.col("h1").alias("e1"), F.col("h2").alias("e2"))
    return (pairs.join(lines, "place").join(others, "earlier")
            .where(check(F.struct(F.col("line").alias("a"), F.col("earlier_line").alias("b")))).select("h1", "h2", "e1", "e2"))


def near_kept(lines: DataFrame) -> DataFrame:
    """``h1, h2`` of the lines to remove: each is one edit away from an earlier line that
    stays. ``lines`` holds different lines: ``h1, h2, place, line``.

    A line without an earlier near line stays, and what is near it goes. The others had only
    partners that do not stay for certain; they are decided among themselves in the next
    round. A chain of lines that each change another word so keeps every text it holds.
    """
    rest, gone, line = lines, [], ["h1", "h2"]
    while True:
        pairs = saved(near_pairs(rest), "near-lines")
        near = pairs.select(line).distinct()
        gone.append(saved(pairs.join(near.toDF("e1", "e2"), ["e1", "e2"], "left_anti").select(line).distinct(), "lines-near-kept"))
        undecided = saved(near.join(gone[-1], line, "left_anti"), "undecided-lines")
        if undecided.isEmpty():
            return reduce(DataFrame.unionByName, gone)
        rest = saved(lines.join(undecided, line), "undecided-texts")


def line_places(lines: DataFrame) -> Column:
    """A number that orders lines by ``doc``, then ``no``. It is a long if the ids in
    ``lines`` leave room for the line numbers, else a decimal."""
    doc, no = F.col("doc"), F.col("no")
    known = F.when(doc != LAST_ID, doc)
    low, high, last = lines.agg(F.min(known), F.max(known), F.max(no)).first()
    low, high, bits = low or 0, high or 0, (last or 0).bit_length()
    if high + 1 - low < 1 << (63 - bits):
        return F.shiftleft(F.when(doc == LAST_ID, F.lit(high + 1 - low).cast("bigint")).otherwise(doc - F.lit(low).cast("bigint")), bits) + no
    return (doc.cast("decimal(20,0)") * F.lit(1 << 32).cast("decimal(11,0)") + no).cast("decimal(38,0)")


def _without(text: Column, removed: Column) -> Column:
    """The text without the lines of the removed numbers."""

    def make():
        def rest(row):
            gone = set(row["removed"])
            return "\n".join(line for no, line in enumerate(row["text"].split("\n")) if no not in gone)

        return lambda batch: pa.array(map(rest, batch.to_pylist()), pa.string())

    return batch_udf(make, "string")(F.struct(text.alias("text"), removed.alias("removed")))


def dedup_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", removed: str = "removed_lines") -> DataFrame:
    """Documents without the lines that repeat, or nearly repeat, an earlier line.

    All columns stay; ``removed`` is added (and replaced where it exists): how many lines
    went. Lines are ordered by document id, then place in the document. White space
    inside a line does not count. Lines of fewer than ``MIN_WORDS`` words only go if they
    are equal to an earlier one. Blank lines stay, as do empty documents and null texts. A line
    that goes for being near another is one word away from a line that stays. Rows without
    an id come last; rows that share an id share its place, so a line at the same place in
    both stays in both.
    """
    base = docs.drop(removed)
    doc, mark = F.coalesce(F.col(key).cast("bigint"), F.lit(LAST_ID)), F.xxhash64(F.col(text))
    lines = saved(base.select(doc.alias("doc"), mark.alias("mark"), F.explode(line_hashes(F.col(text))).alias("l"))
                  .select("doc", "mark", "l.*"), "line-hashes", **PLAIN)
    place = line_places(lines)
    lines = lines.withColumn("place", place)
    first = saved(lines.groupBy("h1", "h2").agg(F.min("place").alias("first"), F.count("*").alias("n"),
                                                *[F.min(k).alias(k) for k in ("k1", "k2", "k3", "k4")]), "different-lines", **PLAIN)

    long = first.where("k1 is not null")
    halves = long.select(F.explode(F.array_distinct(F.array("k1", "k2", "k3", "k4"))).alias("half"))
    shared = hash_filter(halves.groupBy("half").count().where("count > 1").select("half"))
    any_shared = batch_udf(lambda: lambda batch: pa.array(np.any([shared(k.to_numpy()) for k in batch.flatten()], axis=0)), "boolean")(
        F.struct("k1", "k2", "k3", "k4"))
    wanted = hash_filter(long.where(any_shared).select("h1"))
    texts = (base.select(doc.alias("doc"), F.explode(_lines_in(wanted, F.col(text))).alias("l")).select("doc", "l.*")
             .groupBy("h1", "h2").agg(F.min(place).alias("place"), F.any_value("line").alias("line")))
    near = near_kept(saved(texts, "line-texts")).withColumn("near", F.lit(True))

    decided = first.select("h1", "h2", "first", "n").join(near, ["h1", "h2"], "left").where("near or n > 1")
    gone = saved(lines.join(decided, ["h1", "h2"]).where("near or place > first").groupBy("doc", "mark")
                 .agg(F.collect_list("no").alias("gone")), "removed-lines")

    # Only documents that lose lines are joined; the others pass as they are. Their columns
    # travel in one, so that no name can clash.
    marked = base.select(F.struct(*base.columns).alias("row"), doc.alias("doc"), mark.alias("mark"))
    marked = marked.withColumn("hit", _passes(hash_filter(gone.select("mark")), F.col("mark")))
    hit = marked.where("hit").join(gone, ["doc", "mark"], "left")
    whole = F.col("row")[text]
    changed = F.when(F.col("gone").isNull(), whole).otherwise(_without(F.coalesce(whole, F.lit("")), F.coalesce("gone", F.array().cast("array<int>"))))

    def columns(new: Column) -> list[Column]:
        return [(new if c == text else F.col("row")[c]).alias(c) for c in base.columns]

    return hit.select(*columns(changed), F.coalesce(F.size("gone"), F.lit(0)).alias(removed)).unionByName(
        marked.where("not hit").select(*columns(whole), F.lit(0).alias(removed)))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the lines that are new in it: ``doc_id, removed_lines, text``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return dedup_lines(docs).select("doc_id", "removed_lines", "text")
