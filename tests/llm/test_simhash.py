import os
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from sparkmine.llm import simhash as sh
from sparkmine.llm.components import connected_components

LETTERS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LETTERS))
    parts = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def expected(docs):
    """Every fingerprint compared with every other."""
    prints = [fingerprint(t) for _, t in docs]
    first, todo = {}, set(prints)
    while todo:
        group, front = set(), {todo.pop()}
        while front:
            group |= front
            front = {p for p in todo if any((p ^ q).bit_count() <= 2 for q in front)}
            todo -= front
        smallest = min((i for (i, _), p in zip(docs, prints, strict=True) if p in group and i is not None), default=None)
        first |= dict.fromkeys(group, smallest)
    return sorted(((i, f"{p:016x}", first[p]) for (i, _), p in zip(docs, prints, strict=True)), key=repr)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_given_tables(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    docs = [(r["doc_id"], r["text"]) for r in pq.read_table(f"{path}/documents.parquet").to_pylist()]
    assert sorted(map(tuple, sh.document_components(spark, path).collect()), key=repr) == expected(docs)


def test_odd_rows(spark, tmp_path):
    docs = [(5, None), (4, ""), (9, " \n"), (None, "One two"), (7, "one\ttwo"), (8, "a b c"), (8, "a b c"), (2, "x " * 100_000), (None, "alone")]
    spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, print int").write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(map(tuple, sh.document_components(spark, str(tmp_path)).collect()), key=repr) == expected(docs)
    assert sh.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_sharded_search_finds_every_link(spark, monkeypatch):
    monkeypatch.setattr(sh, "SHARD_ROWS", 300)
    monkeypatch.setattr(sh, "LEAF", 16)
    rng = np.random.default_rng(4)
    prints = rng.integers(0, 2**63, 1500, np.uint64)
    for _ in range(2):  # chains of near fingerprints
        near = prints[:700] ^ (np.uint64(1) << rng.integers(0, 64, 700, np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 700, np.uint64))
        prints = np.unique(np.concatenate([near, prints]))
    df = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "print long")
    got = {r.node: r.root for r in connected_components(sh.link_fingerprints(df)).collect()}
    label = np.arange(len(prints))
    x, y = np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 2)
    while (label[x] != label[y]).any():
        np.minimum.at(label, x, label[y])
    groups = [{int(v) for v in prints[label == i].view(np.int64)} for i in np.unique(label)]
    assert all(len({got.get(v, v) for v in g}) == 1 for g in groups)
    assert len(set(got.values())) == sum(len(g) > 1 for g in groups)
    assert set(got) == set().union(*(g for g in groups if len(g) > 1))
