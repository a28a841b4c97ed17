"""Sums over the words of each document, where a word's value is only known globally.

Documents are taken in blocks. A block gives one row for each of its different words,
with the places of the documents that use it, once per use. These rows meet a word's
value by a shuffle on the word. The values are then added up per document: first inside
each task, then over the partial sums of a block. No list of all words of a document
is ever shuffled, and a frequent word costs one row per block, not one per document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_DOCS = 8192
BLOCK_CHARS = 32 << 20
OPEN_BLOCKS = 512  # blocks that a task keeps sums of at once


class _Codes(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word) -> int:
        self[word] = code = len(self)
        return code


def _about(ids: list, extra: list) -> bytes:
    """Ids and numbers of a block's documents in one value. List columns, null in all other
    rows, would make each row dear to pass on."""
    batch = pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(extra, pa.float64())], ["ids", "extra"])
    with (sink := pa.BufferOutputStream()), pa.ipc.new_stream(sink, batch.schema) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def word_blocks(docs: DataFrame, make_split: Callable[[], Callable[[str | None], tuple[list, float]]],
                key: str = "doc_id", text: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``word, block, docs`` and, in one more row per block, ``about``.

    ``make_split`` runs once per task. The function it returns gives a text's words and
    one number, which ``about`` keeps with the ids of the block's documents. Keys are
    whole numbers; they may be null or repeat.

    A lost task must find its rows in the same order when it runs again, so ``docs``
    has to come from files (save the result of a shuffle first).
    """

    def emit(block: int, rows: list[tuple], split) -> Iterator[pa.RecordBatch]:
        codes, found, lengths, extra = _Codes(), [], [], []
        for _, text_ in rows:
            words, number = split(text_)
            found.append(np.fromiter(map(codes.__getitem__, words), np.int32, len(words)))
            lengths.append(len(words))
            extra.append(number)
        uses = np.concatenate(found)
        by_word = np.argsort(uses, kind="stable")
        places = np.repeat(np.arange(len(rows), dtype=np.uint16), lengths)
        ends = np.concatenate([[0], np.cumsum(np.bincount(uses, minlength=len(codes)))])
        n = len(codes)
        if n:
            docs_ = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer((ends * 2).astype(np.int32)), pa.py_buffer(places[by_word])])
            words = pa.array(list(codes)).cast(pa.binary())
            for at in range(0, n, 50_000):
                k = min(50_000, n - at)
                yield pa.RecordBatch.from_arrays(
                    [words[at:at + k], pa.array(np.full(k, block)), docs_.slice(at, k), pa.nulls(k, pa.binary())], NAMES)
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(1, pa.binary()), pa.array([block], pa.int64()), pa.nulls(1, pa.binary()),
             pa.array([_about([i for i, _ in rows], extra)])], NAMES)

    NAMES = ["word", "block", "docs", "about"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, block = make_split(), TaskContext.get().partitionId() << 32
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                rows.append(row)
                size += len(row[1] or "")
                if len(rows) == BLOCK_DOCS or size >= block_chars:
                    yield from emit(block, rows, split)
                    rows, size, block = [], 0, block + 1
        if rows:
            yield from emit(block, rows, split)

    return docs.select(F.col(key).cast("bigint"), F.col(text)).toDF("id", "text").mapInArrow(
        run, "word binary, block bigint, docs binary, about binary")


def by_word(blocks: DataFrame) -> DataFrame:
    """Bring the rows of a word together. The rows about a block's documents are spread."""
    parts = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return blocks.repartition(parts, F.coalesce("word", F.col("block").cast("string").cast("binary")))


class _Sums:
    """Running sums of several values for the documents of some blocks."""

    def __init__(self, values: int):
        self.slots, self.sums = {}, np.zeros((values, 8 * BLOCK_DOCS))

    def add(self, blocks: np.ndarray, lengths: np.ndarray, docs: np.ndarray, values: list[np.ndarray]) -> None:
        slots = np.array([self.slots.setdefault(b, len(self.slots)) for b in blocks.tolist()], np.int64)
        while len(self.slots) * BLOCK_DOCS > self.sums.shape[1]:
            self.sums = np.concatenate([self.sums, np.zeros_like(self.sums)], axis=1)
        at = np.repeat(slots * BLOCK_DOCS, lengths) + docs
        for total, value in zip(self.sums, values, strict=True):
            np.add.at(total, at, np.repeat(value, lengths))

    def take(self) -> Iterator[tuple[int, bytes, bytes]]:
        """The documents of each block that have sums, and these sums; then all is forgotten."""
        for block, slot in self.slots.items():
            part = self.sums[:, slot * BLOCK_DOCS:(slot + 1) * BLOCK_DOCS]
            docs = np.flatnonzero(part.any(axis=0))
            yield block, docs.astype(np.uint16).tobytes(), np.ascontiguousarray(part[:, docs]).tobytes()
        self.slots, self.sums = {}, np.zeros((len(self.sums), 8 * BLOCK_DOCS))


def sum_by_document(rows: DataFrame, values: Sequence[str]) -> DataFrame:
    """``doc_id, extra`` and the sum of each of ``values`` over all words of a document,
    repeats included, from rows of :func:`word_blocks` that have these columns."""
    names = ["block", "docs", "sums", "about"]
    k = len(values)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = _Sums(k)

        def taken() -> pa.RecordBatch:
            columns = list(zip(*sums.take(), strict=True)) or [[], [], []]
            n = len(columns[0])
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.binary()), pa.array(columns[2], pa.binary()),
                 pa.nulls(n, pa.binary())], names)

        for batch in batches:
            about = batch.filter(batch.column("about").is_valid())
            if about.num_rows:
                n = about.num_rows
                yield pa.RecordBatch.from_arrays([about.column("block"), pa.nulls(n, pa.binary()), pa.nulls(n, pa.binary()),
                                                  about.column("about")], names)
            words = batch.filter(batch.column("docs").is_valid())
            for at in range(0, words.num_rows, OPEN_BLOCKS):
                part = words.slice(at, OPEN_BLOCKS)
                places = part.column("docs")
                ends = np.frombuffer(places.buffers()[1], np.int32)[places.offset:places.offset + len(places) + 1]
                if len(sums.slots) + len(part) > 2 * OPEN_BLOCKS:
                    yield taken()
                sums.add(part.column("block").to_numpy(), np.diff(ends) // 2,
                         np.frombuffer(places.buffers()[2], np.uint16, (ends[-1] - ends[0]) // 2, ends[0]),
                         [part.column(v).to_numpy() for v in values])
        yield taken()

    def finish(table: pa.Table) -> pa.Table:
        ids, extra = [], []
        total = np.zeros((k, BLOCK_DOCS))
        for row in table.select(names[1:]).to_pylist():
            if row["about"] is not None:
                ids, extra = (c.to_pylist() for c in pa.ipc.open_stream(row["about"]).read_next_batch().columns)
            else:
                docs = np.frombuffer(row["docs"], np.uint16)
                total[:, docs] += np.frombuffer(row["sums"]).reshape(k, len(docs))
        return pa.table([pa.array(ids, pa.int64()), pa.array(extra, pa.float64()), *(pa.array(t[:len(ids)]) for t in total)],
                        ["doc_id", "extra", *values])

    return (rows.select("block", "docs", "about", *[F.col(v).cast("double").alias(v) for v in values])
            .mapInArrow(partial, "block bigint, docs binary, sums binary, about binary")
            .groupBy("block").applyInArrow(finish, "doc_id bigint, extra double, " + ", ".join(f"`{v}` double" for v in values)))
