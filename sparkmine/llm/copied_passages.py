"""Remove passages that an earlier document has, by relative Lempel-Ziv factors.

A document is written as factors copied from a reference, and what no factor covers stays.
The reference is the corpus itself, cut into blocks where its own words say so: the
rarest-hashing short sequence inside a window is the window's anchor, and neighbouring
windows with one anchor form a block. Equal passages are cut alike wherever they stand.

The parse is greedy. A block that an earlier document has too is one long factor. Where a
copy starts or ends in the middle of a block, the block differs from the reference blocks
with the same anchor. At these boundaries the factor is prolonged window by window, each
looked up among the windows of those reference blocks. Only boundaries cost rows per word.

Sequences are compared by 128-bit hashes. All lookups are joins on them, so no text and no
group of copies has to fit into one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.common import batch_udf, read_table, saved, slices

WINDOW = 50
ANCHOR = 16  # words of an anchor
LANES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)  # odd multipliers of the two 64-bit hashes
PARTS = "doc_id bigint, version bigint, at int, length int, h1 bigint, h2 bigint"


def words_of(text: str | None) -> list[bytes]:
    """What stands between white space: tab, new lines, form feed and space."""
    return text.encode().split() if text else []


def _powers(n: int) -> np.ndarray:
    return np.array([[pow(lane, n, 1 << 64)] for lane in LANES], np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(words: Iterator[bytes]) -> np.ndarray:
    """Two 64-bit hashes of each word."""
    import xxhash

    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, words)), np.uint64).reshape(-1, 2).T


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hashes of all sequences of so many words, from those of sequences half as long."""
    total, done, part, size = words[:, :0], 0, words, 1
    while True:
        if length & size:
            total = total[:, :words.shape[1] - done - size + 1] * _powers(size) + part[:, done:] if done else part
            done += size
        if done == length:
            return total
        part = part[:, :-size] * _powers(size) + part[:, size:]
        size *= 2


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:])


def cut_blocks(texts: list[str | None], window: int = WINDOW) -> dict[str, np.ndarray]:
    """The blocks of some texts: which text, first word, number of words, two hashes of its
    words and the anchor. Every window of a text lies in exactly one block."""
    words = list(map(words_of, texts))
    lengths = np.array(list(map(len, words)), np.int64)
    hashes = word_hashes(chain.from_iterable(words))
    names = ["text", "at", "length", "h1", "h2", "anchor"]
    if hashes.shape[1] < window:
        return {name: np.zeros(0, np.int64) for name in names}
    whole = sequence_hashes(hashes, window)
    anchor = min(ANCHOR, window)
    short = _mixed(sequence_hashes(hashes, anchor)[0])
    # Half hash, half place: of equal hashes the first counts.
    places = np.arange(len(short), dtype=np.uint64)
    chosen = _lowest(short >> np.uint64(32) << np.uint64(32) | places, window - anchor + 1) & np.uint64(0xFFFFFFFF)
    text_of = np.repeat(np.arange(len(texts)), lengths)
    starts = np.flatnonzero(text_of[:len(chosen)] == text_of[window - 1:])
    chosen = chosen[starts]
    new = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]])) if len(starts) else np.zeros(0, np.int64)
    first, last = starts[new], starts[np.append(new[1:], len(starts)) - 1] if len(starts) else starts
    # A block is shorter than two windows, so its first and last window hold all its words.
    both = _mixed(whole[:, first] * _powers(3) + _mixed(whole[:, last] + (last - first).astype(np.uint64)))
    offset = np.cumsum(lengths) - lengths
    return dict(zip(names, [text_of[first], first - offset[text_of[first]], last - first + window, *both.view(np.int64), short[chosen[new]].view(np.int64)], strict=True))


def _documents(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``version`` tells apart texts that share an id."""
    return docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("version"))


def _blocks(docs: DataFrame, window: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = cut_blocks(part.column("text").to_pylist(), window)
                rows = pa.array(found.pop("text"))
                owner = [part.column(c).take(rows) for c in ("doc_id", "version")]
                yield pa.RecordBatch.from_arrays([*owner, *(pa.array(c.astype(np.int32)) if name in ("at", "length") else pa.array(c) for name, c in found.items())],
                                                 ["doc_id", "version", *found])

    return docs.where("doc_id is not null").mapInArrow(run, PARTS + ", anchor bigint")


def _windows(docs: DataFrame, open_blocks: DataFrame, window: int) -> DataFrame:
    """Every window of the given blocks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                hashes = sequence_hashes(word_hashes(words_of(row["text"])), window)
                at = np.concatenate([np.arange(b["at"], b["at"] + b["length"] - window + 1) for b in row["blocks"]])
                n = len(at)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(n, row["doc_id"])), pa.array(np.full(n, row["version"])), pa.array(at.astype(np.int32)),
                     pa.array(np.full(n, window, np.int32)), *map(pa.array, np.ascontiguousarray(hashes[:, at]).view(np.int64))], ["doc_id", "version", "at", "length", "h1", "h2"])

    wanted = open_blocks.groupBy("doc_id", "version").agg(F.collect_list(F.struct("at", "length")).alias("blocks"))
    return docs.dropDuplicates(["doc_id", "version"]).join(wanted.hint("shuffle_hash"), ["doc_id", "version"]).select("doc_id", "version", "text", "blocks").mapInArrow(run, PARTS)


def copied_parts(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, version, at, length``: factors of at least ``window`` words that an earlier
    document has too. They may overlap."""
    blocks = saved(_blocks(docs, window), "text-blocks")
    known = blocks.groupBy("h1", "h2").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.min("anchor").alias("anchor"))
    # A copy may end inside a block if other blocks have its anchor.
    shared = saved(known.groupBy("anchor").agg(F.count("*").alias("blocks")).where("blocks > 1").select("anchor", F.lit(True).alias("open")), "shared-anchors")
    known = saved(known.join(shared, "anchor", "left").where("open or last > first").select("h1", "h2", "first", "open"), "known-blocks")
    found = saved(blocks.join(known, ["h1", "h2"]).where("doc_id > first or open").select("doc_id", "version", "at", "length", (F.col("doc_id") > F.col("first")).alias("copied")), "factors")

    windows = saved(_windows(docs, found.where("not copied"), window), "boundary-windows")
    first = saved(windows.groupBy("h1", "h2").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("last > first").drop("last"), "known-windows")
    prolonged = windows.join(first, ["h1", "h2"]).where("doc_id > first")
    columns = ["doc_id", "version", "at", "length"]
    return found.where("copied").select(columns).unionByName(prolonged.select(columns))


def remove_copied_passages(docs: DataFrame, window: int = WINDOW, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_words, n_removed, kept``: each document without the words of any
    ``window`` consecutive words that a document with a smaller id has as well.

    ``kept`` is the rest, joined by single spaces. A null text has no words. Rows that share
    an id are one document and take nothing from each other. A row without an id keeps all
    its words and counts as no document's predecessor. ``docs`` has to come from files.
    """
    docs = _documents(docs, key, text)
    parts = copied_parts(docs, window).groupBy("doc_id", "version").agg(F.collect_list(F.struct("at", "length")).alias("parts"))

    def make():
        def apply(batch: pa.Array) -> pa.Array:
            rows = []
            for row in batch.to_pylist():
                words = words_of(row["text"])
                depth = np.zeros(len(words) + 1, np.int64)
                for part in row["parts"] or ():
                    depth[part["at"]] += 1
                    depth[part["at"] + part["length"]] -= 1
                stays = depth.cumsum()[:-1] == 0
                rows.append({"n_words": len(words), "n_removed": int((~stays).sum()), "kept": b" ".join(compress(words, stays.tolist())).decode()})
            return pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())]))

        return apply

    cut = batch_udf(make, "n_words bigint, n_removed bigint, kept string")
    return docs.join(parts.hint("shuffle_hash"), ["doc_id", "version"], "left").select(
        "doc_id", cut(F.struct("text", "parts")).alias("cut")).select("doc_id", "cut.*")


def documents_without_copied_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document keeps when passages of fifty words stay only where they come first."""
    kept = remove_copied_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
