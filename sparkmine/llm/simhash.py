"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A tree over the fingerprints splits them by their Hamming distance to a vantage point, at
the median. Its upper levels, fitted to a sample, deal the fingerprints into shards. By
the triangle inequality a fingerprint can only have a partner within ``radius`` on the
other side of a split if its own distance is within ``radius`` of the boundary, so only
such fingerprints are also sent there. Inside a shard the tree goes on in the same way,
down to blocks that are compared in full. No pair within the radius is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.common import batch_udf, read_table, saved
from sparkmine.llm.components import connected_components

SHINGLE = 3
RADIUS = 2
SHARD_ROWS = 20_000
SAMPLE = 50_000  # fingerprints that place the upper splits
LEAF = 256


def fingerprint(text: Column, shingle: int = SHINGLE) -> Column:
    """The 64-bit SimHash of the word shingles of a text: a bit is set if it is set in more
    than half of their hashes. A text without words has fingerprint zero."""

    def make():
        import xxhash

        def of(value: str | None) -> int:
            words = value.encode().lower().split() if value else []
            if not words:
                return 0
            parts = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) >= shingle else [words]
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, parts), repeat(42)), np.uint64)
            ones = np.zeros(64, np.int64)
            for at in range(0, len(hashes), 1 << 16):
                ones += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
            return int(np.packbits(ones * 2 > len(hashes)).view(np.int64)[0])

        return lambda batch: pa.array(map(of, batch.to_pylist()), pa.int64())

    return batch_udf(make, "bigint")(text)


def distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).astype(np.int16)


class UpperTree:
    """The first levels of the tree, as one vantage point and boundary per node."""

    def __init__(self, sample: np.ndarray, levels: int):
        self.levels, self.points, self.bounds = levels, np.zeros(1 << levels, np.uint64), np.zeros(1 << levels, np.int16)
        parts = {1: sample}
        for node in range(1, 1 << levels):
            part = parts.pop(node)
            if len(part):
                self.points[node] = part[len(part) // 2]
                far = distance(part, self.points[node])
                self.bounds[node] = np.median(far)
            else:
                far = np.zeros(0, np.int16)
            inside = far <= self.bounds[node]
            parts[2 * node], parts[2 * node + 1] = part[inside], part[~inside]

    def shards(self, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``prints`` and the shards where partners within ``radius`` may be;
        with radius 0, the one shard of each."""
        at, node = np.arange(len(prints)), np.ones(len(prints), np.int64)
        for _ in range(self.levels):
            far, bound = distance(prints[at], self.points[node]), self.bounds[node]
            left, right = far - radius <= bound, far + radius > bound
            at, node = np.concatenate([at[left], at[right]]), np.concatenate([2 * node[left], 2 * node[right] + 1])
        return at, node - (1 << self.levels)


def close_pairs(stored: np.ndarray, asked: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a stored and an asked fingerprint within ``radius``, in batches."""
    if len(stored) > LEAF and len(asked):
        point = stored[len(stored) // 2]
        far = distance(stored, point)
        bound = np.median(far)
        inside = far <= bound
        if not inside.all():
            own = distance(asked, point)
            yield from close_pairs(stored[inside], asked[own - radius <= bound], radius)
            yield from close_pairs(stored[~inside], asked[own + radius > bound], radius)
            return
    for i in range(0, len(stored), LEAF):
        for j in range(0, len(asked), 4096):
            s, a = stored[i:i + LEAF], asked[j:j + 4096]
            x, y = np.nonzero(np.bitwise_count(s[:, None] ^ a) <= radius)
            if len(x):
                yield s[x], a[y]


def spanning_links(stored: np.ndarray, asked: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same fingerprints as all close pairs do, at most one for each."""
    prints = np.unique(np.concatenate([stored, asked]))
    parent = np.arange(len(prints))

    def top(x: np.ndarray) -> np.ndarray:
        while (parent[x] != x).any():
            x = parent[x]
        return x

    for a, b in close_pairs(stored, asked, radius):
        a, b = np.searchsorted(prints, a), np.searchsorted(prints, b)
        while True:
            a, b = top(a), top(b)
            apart = a != b
            if not apart.any():
                break
            a, b = a[apart], b[apart]
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
    root = top(np.arange(len(prints)))
    linked = root != np.arange(len(prints))
    return prints[linked], prints[root[linked]]


def link_fingerprints(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a, b`` that connect all different fingerprints (one column, each once)
    within ``radius`` bits of each other."""
    name, count = prints.columns[0], prints.count()
    levels = max(0, int(np.ceil(np.log2(max(count, 1) / SHARD_ROWS))))
    share = min(1.0, SAMPLE / max(count, 1))
    sample = prints.where(F.pmod(F.xxhash64(name), F.lit(1 << 20)) < int(share * (1 << 20))).toArrow()[name]
    tree = UpperTree(np.random.default_rng(0).permutation(np.sort(sample.to_numpy().view(np.uint64))), levels)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for reach in (0, radius):
                at, shard = tree.shards(values, reach)
                yield pa.RecordBatch.from_arrays([pa.array(shard), pa.array(values[at].view(np.int64)), pa.array(np.full(len(at), reach == 0))],
                                                 ["shard", "print", "stored"])

    def search(table: pa.Table) -> pa.Table:
        values, stored = table["print"].to_numpy().view(np.uint64), table["stored"].to_numpy()
        a, b = spanning_links(values[stored], values[~stored], radius)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return (prints.mapInArrow(deal, "shard bigint, print bigint, stored boolean")
            .groupBy("shard").applyInArrow(search, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """``doc_id, print, component_id`` of every document.

    Documents are linked if their fingerprints differ in at most ``radius`` bits; the
    component is the smallest id that links lead to. Null, empty and blank texts share
    fingerprint zero and are linked like others. A null id never names a component that
    has another id. Rows that repeat an id are kept.
    """
    prints = saved(docs.select(F.col(key).cast("bigint").alias("doc_id"), fingerprint(F.col(text), shingle).alias("print")), "fingerprints")
    first = saved(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "different-fingerprints")
    roots = connected_components(link_fingerprints(first.select("print"), radius))
    placed = first.join(roots, F.col("print") == F.col("node"), "left").select("print", "first", F.coalesce("root", "print").alias("root"))
    smallest = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(placed.join(smallest, "root").select("print", "component_id"), "print").select("doc_id", "print", "component_id")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
