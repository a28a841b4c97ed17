"""Align the tokens of two tokenizers, and count in how many documents each pair is linked.

Both tokenizers cover the same bytes. A token of one is linked to every token of the other
that shares bytes with it. Where tokens of both end at the same byte, a group ends.

The records of who links which pair are more than fit into memory, so they are counted
outside it. A task aligns documents in blocks and writes each block's records as runs: sorted
by pair, compressed with Zstandard, and dealt over parts by the low digits of the first
side's token. The runs of one part are merged through a heap, some at a time. Sorted by the
first side's token, its most frequent partner is known as soon as the last of its pairs is
counted. The counts then go back to the runs, which add them up by document.

Parts have a fixed number; the runs of a part are merged and read in bundles of a fixed
number of blocks, so no task holds more than that, however frequent a token is.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.common import read_bytes, read_table, saved, slices, tokenizer_file
from sparkmine.llm.token_files import byte_level_encoding

PARTS = 32
FAN_IN = 64  # runs that are merged at once
BLOCK_CHARS = 8 << 20
BLOCK_DOCS = 1 << 16
SPACE = "▁"
# Neither tokenizer has tokens across a space that follows another character.
UNITS = re.compile(r"(?<=\S)(?= )")
RUN = "part int, pairs binary, uses binary, docs binary, times binary"
DOCUMENT = "place int, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string"
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def _packed(values: np.ndarray) -> bytes:
    import zstandard

    return zstandard.compress(np.ascontiguousarray(values), 1)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    import zstandard

    return np.frombuffer(zstandard.decompress(data), kind)


class Aligner:
    """Aligns stretches of text that no token of either side crosses."""

    def __init__(self, byte_level_json: bytes, piece_model: bytes):
        import sentencepiece

        self.a = byte_level_encoding(byte_level_json)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.space, self.width = self.b.piece_to_id(SPACE), self.b.get_piece_size()
        self.b_bytes = [bytes([int(self.b.id_to_piece(i)[3:5], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace(SPACE, " ").encode()
                        for i in range(self.width)]
        self.a_bytes = list(map(self.a.decode_single_token_bytes, range(self.a.n_vocab)))
        self.a_sizes, self.b_sizes = (np.array(list(map(len, parts))) for parts in (self.a_bytes, self.b_bytes))
        # Each id as text, with what follows it inside a group and at its side's end.
        self.a_words, self.b_words = (np.array([[f"{i}{mark}" for i in range(len(parts))] for mark in marks], object)
                                      for parts, marks in ((self.a_bytes, ",|"), (self.b_bytes, ",;")))

    def _same_bytes(self, unit: str, a: list[int], b: list[int]) -> bool:
        return b"".join(map(self.a_bytes.__getitem__, a)) == b"".join(map(self.b_bytes.__getitem__, b)) == unit.encode()

    def align(self, units: list[str]) -> tuple[np.ndarray, list[str], np.ndarray]:
        """For units that each start with a space: tokens of both sides, groups and links;
        the groups as text; and the linked pairs of all units in turn. A unit has nothing
        if one side does not give back its bytes."""
        # The piece model adds the first space itself.
        sides = [(a, b or [self.space]) for a, b in zip(map(self.a.encode_ordinary, units), self.b.encode([u[1:] for u in units], num_threads=1), strict=True)]
        sides = [ids if self._same_bytes(unit, *ids) else ([], []) for unit, ids in zip(units, sides, strict=True)]
        n_a, n_b = np.array([(len(a), len(b)) for a, b in sides], np.int64).reshape(-1, 2).T
        a, b = (np.fromiter(chain.from_iterable(ids[side] for ids in sides), np.int64) for side in (0, 1))
        # Both sides cover the same bytes, so places in the units' joined bytes compare.
        a_end, b_end = self.a_sizes[a].cumsum(), self.b_sizes[b].cumsum()
        first, last = np.searchsorted(b_end, a_end - self.a_sizes[a], "right"), np.searchsorted(b_end, a_end)
        links = last - first + 1
        linked = np.repeat(a * self.width, links) + b[np.repeat(first - (links.cumsum() - links), links) + np.arange(links.sum())]
        a_closes, b_closes = np.isin(a_end, b_end), np.isin(b_end, a_end)
        unit_of = np.repeat(np.arange(len(units)), n_a)
        sizes = np.stack([n_a, n_b, *(np.bincount(unit_of, w, len(units)).astype(np.int64) for w in (a_closes, links))], axis=1)

        group = np.concatenate([2 * (a_closes.cumsum() - a_closes), 2 * (b_closes.cumsum() - b_closes) + 1])
        words = np.concatenate([self.a_words[a_closes.astype(int), a], self.b_words[b_closes.astype(int), b]])[group.argsort(kind="stable")].tolist()
        return sizes, ["".join(words[i:j])[:-1] for i, j in pairwise([0, *(n_a + n_b).cumsum().tolist()])], linked


def aligned_block(aligner: Aligner, units: dict[str, int], ids: list[int | None], texts: list[np.ndarray], parts: int) -> tuple[dict, list[tuple]]:
    """The documents of a block, given as the numbers of their units, and its runs: pairs in
    ascending order, how many documents link each, which ones, and how often."""
    sizes, forms, linked = aligner.align(list(units))
    texts = [codes if sizes[codes, 0].all() else codes[:0] for codes in texts]
    documents = {"doc_id": ids, **{name: [int(column[codes].sum()) for codes in texts] for name, column in zip(COUNTS, sizes.T, strict=True)},
                 "groups": [sha256(";".join(map(forms.__getitem__, codes.tolist())).encode()).hexdigest() if len(codes) else "" for codes in texts]}

    # Each document's different units and their number, then the links in these.
    doc_of = np.repeat(np.arange(len(texts)), list(map(len, texts)))
    uses, times = np.unique(doc_of * max(1, len(units)) + np.concatenate([*texts, np.zeros(0, np.int64)]).astype(np.int64), return_counts=True)
    doc, unit = np.divmod(uses, max(1, len(units)))
    links = sizes[unit, 3]
    starts = np.cumsum(sizes[:, 3]) - sizes[:, 3]
    at = np.repeat(starts[unit] - (np.cumsum(links) - links), links) + np.arange(links.sum())
    used = np.zeros(len(linked), bool)
    used[at] = True
    pairs, which = np.unique(linked[used], return_inverse=True)
    part = pairs // aligner.width % parts
    order = np.argsort(part, kind="stable")  # ascending within a part
    number = np.zeros(len(linked), np.int64)
    number[used] = np.argsort(order)[which]
    record = number[at] * len(texts) + np.repeat(doc, links)
    records, which = np.unique(record, return_inverse=True)
    times = np.bincount(which, np.repeat(times, links), len(records)).astype(np.uint32)
    of_pair, of_doc = np.divmod(records, max(1, len(texts)))
    per_pair = np.bincount(of_pair, minlength=len(pairs)).astype(np.uint32)
    pair_cuts = np.searchsorted(part[order], np.arange(parts + 1))
    record_cuts = np.searchsorted(of_pair, pair_cuts)
    runs = []
    for p in range(parts):
        mine, theirs = slice(*pair_cuts[p:p + 2]), slice(*record_cuts[p:p + 2])
        if mine.start < mine.stop:
            runs.append((p, *map(_packed, (pairs[order][mine], per_pair[mine], of_doc[theirs].astype(np.uint16), times[theirs]))))
    return documents, runs


def _align_blocks(docs: DataFrame, byte_level_json: bytes, piece_model: bytes, block_chars: int) -> DataFrame:
    """One row per document and one per run, with the number of their block."""
    run_names, doc_names = ([f.split()[0] for f in s.split(", ")] for s in (RUN, DOCUMENT))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block = Aligner(byte_level_json, piece_model), TaskContext.get().partitionId() << 32
        units: dict[str, int] = {}
        ids, texts, size = [], [], 0

        def taken() -> Iterator[pa.RecordBatch]:
            documents, runs = aligned_block(aligner, units, ids, texts, PARTS)
            n = len(ids)
            columns = [pa.array(np.arange(n, dtype=np.int32)), *(pa.array(documents[c], pa.string() if c == "groups" else pa.int64()) for c in doc_names[1:])]
            none = [pa.nulls(n, pa.int32() if c == "part" else pa.binary()) for c in run_names]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(n, block)), *none, *columns], ["block", *run_names, *doc_names])
            for row in runs:
                none = [pa.nulls(1, c.type) for c in columns]
                yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([row[0]], pa.int32()), *(pa.array([b]) for b in row[1:]), *none], ["block", *run_names, *doc_names])

        for batch in batches:
            for part in slices(batch):
                for doc_id, text in zip(*(c.to_pylist() for c in part.columns), strict=True):
                    cut = UNITS.split(" " + text) if text else []
                    ids.append(doc_id)
                    texts.append(np.fromiter((units.setdefault(u, len(units)) for u in cut), np.int32, len(cut)))
                    size += len(text or "")
                    if size >= block_chars or len(ids) == BLOCK_DOCS:
                        yield from taken()
                        units, ids, texts, size, block = {}, [], [], 0, block + 1
        if ids:
            yield from taken()

    return docs.mapInArrow(run, f"block bigint, {RUN}, {DOCUMENT}")


def _merge(table: pa.Table) -> pa.Table:
    """Add up the counts of equal pairs over several sorted runs."""
    runs = [zip(_unpacked(r["pairs"], np.int64).tolist(), _unpacked(r["uses"], r["kind"]).tolist()) for r in table.to_pylist()]
    pairs, uses = [], []
    for pair, n in heapq.merge(*runs):
        if pairs and pairs[-1] == pair:
            uses[-1] += n
        else:
            pairs.append(pair)
            uses.append(n)
    return pa.table([table["part"][:1], pa.array([_packed(np.array(pairs, np.int64))]), pa.array([_packed(np.array(uses, np.int64))]), pa.array(["int64"])],
                    ["part", "pairs", "uses", "kind"])


def merged_counts(runs: DataFrame, blocks: int) -> DataFrame:
    """``part, pairs, uses``: in how many documents each pair is linked, one row per part."""
    rows = runs.select("block", "part", "pairs", "uses", F.lit("uint32").alias("kind"))
    while True:
        blocks = -(-blocks // FAN_IN)
        bundle = F.pmod(F.xxhash64("block"), F.lit(blocks)).alias("bundle")
        rows = rows.groupBy("part", bundle).applyInArrow(_merge, "part int, pairs binary, uses binary, kind string")
        if blocks <= 1:
            return rows.select("part", "pairs", "uses")
        rows = rows.withColumn("block", F.xxhash64("pairs", "uses"))


def _returned(width: int):
    """Adds up, for each document of some runs, what its links are worth."""

    def run(runs: pa.Table, totals: pa.Table) -> pa.Table:
        out = {"block": [], "best": [], "sums": []}
        if len(runs):
            pairs, uses = (_unpacked(totals[c][0].as_py(), np.int64) for c in ("pairs", "uses"))
            side = pairs // width
            first = np.flatnonzero(np.concatenate([[True], side[1:] != side[:-1]]))
            best = uses == np.repeat(np.maximum.reduceat(uses, first), np.diff([*first, len(uses)]))
            for at in range(len(runs)):
                row = runs.slice(at, 1).to_pylist()[0]
                places = np.repeat(np.searchsorted(pairs, _unpacked(row["pairs"], np.int64)), _unpacked(row["uses"], np.uint32))
                docs, times = _unpacked(row["docs"], np.uint16), _unpacked(row["times"], np.uint32).astype(np.int64)
                total = np.zeros((2, int(docs.max()) + 1), np.int64)
                np.add.at(total[0], docs, times * best[places])
                np.add.at(total[1], docs, times * uses[places])
                out["block"].append(row["block"])
                out["best"].append(_packed(total[0]))
                out["sums"].append(_packed(total[1]))
        return pa.table([pa.array(out["block"], pa.int64()), pa.array(out["best"], pa.binary()), pa.array(out["sums"], pa.binary())], list(out))

    return run


def _finish(documents: pa.Table, sums: pa.Table) -> pa.Table:
    total = np.zeros((2, len(documents)), np.int64)
    for row in sums.to_pylist():
        for into, name in zip(total, ("best", "sums"), strict=True):
            part = _unpacked(row[name], np.int64)
            into[:len(part)] += part
    documents = documents.sort_by("place").select(["doc_id", *COUNTS, "groups"])
    return documents.append_column("n_best", pa.array(total[0])).append_column("count_sum", pa.array(total[1]))


def align_documents(docs: DataFrame, byte_level_json: str, piece_model: str, key: str = "doc_id", text: str = "text",
                    block_chars: int = BLOCK_CHARS) -> tuple[DataFrame, DataFrame]:
    """Two tables. ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups``: each
    document's tokens by the byte-level vocabulary and by the piece model, their groups and
    links, how many links are the most frequent one of their first token, and the sum of the
    links' counts. ``groups`` is the SHA-256 of the groups, written as
    ``a1,a2|b1;a3|b2``. And ``a_id, b_id, documents``: how many documents link each pair.

    Both see the text after one space; strings of special tokens are plain text. A text that
    is null or empty, or that one side does not give back byte by byte, has no tokens, and
    its ``groups`` are empty. Ids may be null or repeat: each row is a document.
    """
    a, b = read_bytes(byte_level_json), read_bytes(piece_model)
    width = len(Aligner(a, b).b_bytes)
    rows = saved(_align_blocks(docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).alias("text")), a, b, block_chars), "aligned-blocks")
    documents, runs = rows.where("place is not null"), rows.where("part is not null")
    blocks = documents.where("place = 0").count()
    totals = saved(merged_counts(runs, blocks), "pair-counts")

    bundles = -(-blocks // FAN_IN) or 1
    bundled = runs.select("block", "part", "pairs", "uses", "docs", "times", F.pmod(F.xxhash64("block"), F.lit(bundles)).cast("int").alias("bundle"))
    wanted = totals.withColumn("bundle", F.explode(F.sequence(F.lit(0), F.lit(bundles - 1))))
    sums = bundled.groupBy("part", "bundle").cogroup(wanted.groupBy("part", "bundle")).applyInArrow(_returned(width), "block bigint, best binary, sums binary")
    columns = ["doc_id", *COUNTS, "groups", "n_best", "count_sum"]
    scored = (documents.select("block", "place", "doc_id", *COUNTS, "groups").groupBy("block").cogroup(sums.groupBy("block"))
              .applyInArrow(_finish, ", ".join(f"{c} {'string' if c == 'groups' else 'bigint'}" for c in columns)))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                side, other = np.divmod(_unpacked(row["pairs"], np.int64), width)
                yield pa.RecordBatch.from_arrays([pa.array(side), pa.array(other), pa.array(_unpacked(row["uses"], np.int64))], ["a_id", "b_id", "documents"])

    return scored, totals.select("pairs", "uses").mapInArrow(unpack, "a_id bigint, b_id bigint, documents bigint")


def aligned_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents, aligned between the byte-level and the piece vocabulary."""
    scored, _ = align_documents(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizer_dir), tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
    return scored.select("doc_id", *COUNTS, "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
