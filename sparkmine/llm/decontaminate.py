"""Find benchmark passages in documents.

An item is cut into windows of ten words (a shorter item is one window). A document is
contaminated where it holds all words of a window in order. The search is a prefix-
filtered join: the words of a window are ordered by how rare they are in the corpus, and
since every word must be present, the rarest one alone is a sufficient prefix. Documents
are joined on these few rare words. The place of the rare word fixes where the window
would start and end, which bounds position and length, and the words there are compared.
"""

from __future__ import annotations

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.common import batch_udf, read_table

WINDOW = 10
MAX_WINDOWS = 200_000  # held by a task at once; a longer benchmark is joined in several passes

# Bytes to word characters (digits, letters in lower case, anything beyond ASCII) or spaces.
WORD_BYTES = bytes(b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else b + 32 if 0x41 <= b <= 0x5A else 0x20
                   for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The words of a text, A-Z in lower case; none for null."""
    return text.encode().translate(WORD_BYTES).split() if text else []


def item_windows(items: DataFrame, item_id: str = "item_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """``words, items``: each different window once, with the ids of all items that have it."""

    def make():
        def windows(text):
            words = words_of(text)
            return list({b" ".join(words[i:i + window]).decode() for i in range(max(1, len(words) - window + 1))} if words else ())

        return lambda batch: pa.array(map(windows, batch.to_pylist()), pa.list_(pa.string()))

    return (items.select(F.col(item_id).cast("string").alias("item"), F.explode(batch_udf(make, "array<string>")(text)).alias("words"))
            .groupBy("words").agg(F.collect_set("item").alias("items")))


def word_frequencies(docs: DataFrame, words: list[str], text: str = "text") -> dict[str, int]:
    """In how many documents each of the given words occurs, over all documents."""
    wanted = frozenset(w.encode() for w in words)

    def make():
        return lambda batch: pa.array([[w.decode() for w in wanted.intersection(words_of(t))] for t in batch.to_pylist()], pa.list_(pa.string()))

    found = docs.select(F.explode(batch_udf(make, "array<string>")(text)).alias("word")).groupBy("word").count()
    return {r["word"]: r["count"] for r in found.collect()}  # at most one row for each given word


class _Windows:
    """Windows by their rarest word."""

    def __init__(self, windows: list, frequency: dict[str, int]):
        self.items, self.places = {}, defaultdict(set)
        for row in windows:
            words = row["words"].encode().split()
            at = min(range(len(words)), key=lambda i: (frequency.get(words[i].decode(), 0), words[i], i))
            self.items[tuple(words)] = row["items"]
            self.places[words[at]].add((at, len(words)))
        self.rare = frozenset(self.places)

    def search(self, words: list[bytes]) -> tuple[list[int], list[int], set]:
        """Where windows begin and end in a document, and whose they are."""
        starts, ends, items = [], [], set()
        if not self.rare.isdisjoint(words):
            for i, word in enumerate(words):
                if word in self.rare:
                    for at, length in self.places[word]:
                        if 0 <= i - at <= len(words) - length and (hit := self.items.get(tuple(words[i - at:i - at + length]))) is not None:
                            starts.append(i - at)
                            ends.append(i - at + length)
                            items.update(hit)
        return starts, ends, items


def _search(windows: list, frequency: dict[str, int]):
    def make():
        known = _Windows(windows, frequency)

        def apply(batch: pa.Array) -> pa.Array:
            columns = [], [], [], []
            for text in batch.to_pylist():
                words = words_of(text)
                for column, value in zip(columns, (len(words), *known.search(words)), strict=True):
                    column.append(value if isinstance(value, int) else sorted(value))
            return pa.StructArray.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), *[pa.list_(pa.int32())] * 2, pa.list_(pa.string())), strict=True)],
                ["n_words", "starts", "ends", "items"])

        return apply

    return batch_udf(make, "struct<n_words: bigint, starts: array<int>, ends: array<int>, items: array<string>>")


def _covered():
    """How many words lie inside any of the passages, given their sorted starts and ends."""

    def covered(row):
        total = reach = 0
        for start, end in zip(row["starts"], row["ends"], strict=True):
            total += max(0, end - max(start, reach))
            reach = max(reach, end)
        return total

    return batch_udf(lambda: lambda batch: pa.array(map(covered, batch.to_pylist()), pa.int64()), "bigint")


def find_benchmark(docs: DataFrame, items: DataFrame, window: int = WINDOW, doc_id: str = "doc_id",
                   item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Add ``hits`` (replaced where it exists) to every document: ``n_words``, the sorted ``starts`` and ``ends`` of
    the passages found (in words), and ``items``, the ids of their items.

    Null texts have no words. Items without words match nothing. A window that several
    items share counts for each of them; an item without an id marks passages only.
    """
    windows = item_windows(items, item_id, text, window).cache()
    passes = max(1, -(-windows.count() // MAX_WINDOWS))
    # The documents' columns travel in one, so that no name can clash.
    columns = [c for c in docs.columns if c != "hits"]
    out = docs.select(F.struct(*columns).alias("row"))
    for i in range(passes):
        part = windows.where(F.pmod(F.xxhash64("words"), F.lit(passes)) == i).collect()  # about MAX_WINDOWS rows
        frequency = word_frequencies(docs, sorted({w for r in part for w in r["words"].split()}), text)
        out = out.withColumn(f"hits_{i}", _search(part, frequency)(F.col("row")[text]))
    windows.unpersist()
    found = [F.col(f"hits_{i}") for i in range(passes)]
    kept = [F.col("row")[c].alias(c) for c in columns]
    if passes == 1:
        return out.select(*kept, found[0].alias("hits"))
    merged = {c: F.array_sort(F.flatten(F.array(*[f[c] for f in found]))) for c in ("starts", "ends")}
    items_ = F.array_sort(F.array_distinct(F.flatten(F.array(*[f["items"] for f in found]))))
    return out.select(*kept, F.struct(found[0]["n_words"].alias("n_words"), merged["starts"].alias("starts"),
                                      merged["ends"].alias("ends"), items_.alias("items")).alias("hits"))


def benchmark_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text: ``doc_id, n_words, n_hit, n_items,
    items_sha256, contaminated``."""
    found = find_benchmark(read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "benchmark"))
    n_hit = _covered()(F.struct("hits.starts", "hits.ends"))
    return found.withColumn("n_hit", n_hit).select(
        "doc_id", F.col("hits.n_words").alias("n_words"), "n_hit", F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
