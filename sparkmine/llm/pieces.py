"""SentencePiece encoding with seeded merge-dropout, and lossless decoding.

Byte-pair merges are taken from an agenda, best score first. Each candidate merge is
skipped with probability ``dropout``, decided by a hash of the seed, the document, the
place in its text and the number of candidates before it. The same seed always gives the
same segmentation; other seeds give others. Whatever the merges, the pieces decode to the
original text.

Pre-tokens are the stretches of text that no vocabulary piece crosses, so each can be
segmented alone. Every occurrence draws its own skips. Occurrences of a pre-token with equal
skips are segmented once for a batch of texts; nothing is kept from one batch to the next.
"""

from __future__ import annotations

import heapq
import math
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.common import batch_udf, list_slices, read_bytes, read_table, tokenizer_file

SPACE = "▁"  # how the vocabulary writes a space
# A space mark in the text itself is not a space. It stands in as a lone surrogate,
# which no valid text holds, and is spelled with byte pieces.
LITERAL_MARK = "\udc81"
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
# Spaces before a word or before other characters; spaces at the end.
FINE_UNITS = f" *[{LATIN}]+| *[^ {LATIN}]+| +"
COARSE_UNITS = " *[^ ]+| +"
NO_RANK = np.iinfo(np.int32).max
SHORT = 64  # characters up to which pre-tokens are merged side by side
SIDE_BY_SIDE = 16_384
MOST_CANDIDATES = 3  # for each character: a merge leaves at most two new ones
NO_SKIP = 1 << 40


class Vocabulary:
    """Pieces, scores and byte pieces of a SentencePiece BPE model."""

    def __init__(self, model: bytes):
        import sentencepiece

        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.merges, self.bytes_of, self.byte_ids = {}, [], [0] * 256
        for i in range(sp.get_piece_size()):
            piece = sp.id_to_piece(i)
            if sp.is_byte(i):
                value = int(piece[3:5], 16)
                self.byte_ids[value] = i
                self.bytes_of.append(bytes([value]))
            elif sp.is_control(i) or sp.is_unknown(i):
                self.bytes_of.append(b"")
            else:
                self.merges[piece] = (-sp.get_score(i), i)
                self.bytes_of.append(piece.replace(SPACE, " ").encode())
        whole = re.compile(FINE_UNITS).fullmatch
        fine = all(whole(p.replace(SPACE, " ")) for p in self.merges)
        if not fine and any(SPACE in p.lstrip(SPACE) for p in self.merges):
            raise ValueError("pieces that cross a space are not supported")
        self.units = re.compile(FINE_UNITS if fine else COARSE_UNITS)
        self.char_ids = np.full(0x110000, -1, np.int32)
        for piece, (_, i) in self.merges.items():
            if len(piece) == 1:
                self.char_ids[ord(piece)] = i
        # Every way to form a piece from two others, as one number, in ascending order.
        ranked = sorted(self.merges, key=self.merges.__getitem__)
        self.ranked = np.array([self.merges[p][1] for p in ranked], np.int64)
        formed = sorted((self.merges[p[:cut]][1] * len(self.bytes_of) + self.merges[p[cut:]][1], rank)
                        for rank, p in enumerate(ranked) for cut in range(1, len(p)) if p[:cut] in self.merges and p[cut:] in self.merges)
        self.pairs = np.array([pair for pair, _ in formed] + [np.iinfo(np.int64).max])
        self.pair_ranks = np.array([rank for _, rank in formed] + [NO_RANK], np.int32)

    def segment(self, unit: str, skips: Iterable[int] = ()) -> tuple[bytes, int]:
        """Ids of one pre-token, as 32-bit integers, and how many candidates came up.
        ``skips`` are the numbers of those that are skipped, in ascending order."""
        ids = array("i")
        parts, turns = self._merge_heap(_marked(unit), iter(skips))
        for part in parts:
            if part in self.merges:
                ids.append(self.merges[part][1])
            else:
                spelled = SPACE if part == LITERAL_MARK else part
                ids.extend(self.byte_ids[b] for b in spelled.encode())
        return ids.tobytes(), turns

    def segment_all(self, wanted: Iterable[tuple]) -> Iterator[tuple[tuple, tuple[bytes, int]]]:
        """The result of :meth:`segment` for each pre-token and its skips, given as
        ``(unit, *skips)``."""
        keys = list(wanted)
        depth = max(map(len, keys), default=1) - 1
        skips = np.full((len(keys), depth), NO_SKIP)
        if depth:
            for row, key in enumerate(keys):
                skips[row, :len(key) - 1] = key[1:]
        found = _Units(self, [key[0] for key in keys]).segment(np.arange(len(keys)), skips)
        ids, starts, ends = found.ids.tobytes(), (4 * found.starts).tolist(), (4 * (found.starts + found.counts)).tolist()
        return zip(keys, zip((ids[a:b] for a, b in zip(starts, ends, strict=True)), found.turns.tolist(), strict=True), strict=True)

    def merge_rows(self, pieces: np.ndarray, skips: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The merges of many pre-tokens, given as the ids of their characters, with -1 after
        the last: all their ids, how many each has, and how many candidates came up. Each
        round takes the best candidate from the agenda of every row."""
        n, length = pieces.shape
        # One more column on each side stands for "no neighbour".
        held = np.full((n, length + 2), -1, np.int64)
        held[:, 1:-1] = pieces
        after, before = (np.tile(np.arange(length + 2) + step, (n, 1)) for step in (1, -1))
        agenda = np.full((n, length + 2), NO_RANK, np.int32)
        agenda[:, 1:-1] = self._rank(held[:, 1:-1], held[:, 2:])
        skipped = np.zeros((n, MOST_CANDIDATES * length + 1), bool)
        skipped[np.arange(n)[:, None], np.minimum(skips, MOST_CANDIDATES * length)] = True
        rows, turns, turn = np.arange(n), np.zeros(n, np.int64), 0
        while len(rows):
            left = agenda[rows].argmin(axis=1)
            rank = agenda[rows, left]
            going = rank < NO_RANK
            rows, left, rank = rows[going], left[going], rank[going]
            piece = self.ranked[rank]
            agenda[rows, left] = NO_RANK
            taken = ~skipped[rows, turn]
            turn += 1
            turns[rows] = turn
            r, i, piece = rows[taken], left[taken], piece[taken]
            right = after[r, i]
            following, previous = after[r, right], before[r, i]
            held[r, i], held[r, right], agenda[r, right] = piece, -1, NO_RANK
            after[r, i], before[r, following] = following, i
            agenda[r, i] = self._rank(piece, held[r, following])
            agenda[r, previous] = self._rank(held[r, previous], piece)
        kept = held >= 0
        return held[kept].astype(np.int32), kept.sum(axis=1), turns

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Place of the piece that two neighbours form, best score first."""
        pair = left * len(self.bytes_of) + right
        at = np.searchsorted(self.pairs, pair)
        return np.where((self.pairs[at] == pair) & (left >= 0) & (right >= 0), self.pair_ranks[at], NO_RANK)

    def _merge_heap(self, text: str, skips: Iterator[int]) -> tuple[list[str], int]:
        """The parts of one pre-token and the number of candidates, with the agenda as a heap."""
        merges, parts, agenda = self.merges, list(text), []
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))

        def candidate(left: int, right: int) -> None:
            joined = parts[left] + parts[right]
            if joined in merges:
                heapq.heappush(agenda, (merges[joined], left, right, joined))

        for i in range(len(parts) - 1):
            candidate(i, i + 1)
        turns, skip = 0, next(skips, -1)
        while agenda:
            _, left, right, joined = heapq.heappop(agenda)
            if not parts[left] or not parts[right] or after[left] != right or parts[left] + parts[right] != joined:
                continue  # one of the two has merged with something else
            turns += 1
            if turns - 1 == skip:
                skip = next(skips, -1)
                continue
            parts[left], parts[right] = joined, ""
            after[left] = after[right]
            if after[left] < len(parts):
                before[after[left]] = left
                candidate(left, after[left])
            if before[left] >= 0:
                candidate(before[left], left)
        return [part for part in parts if part], turns


def _marked(unit: str) -> str:
    """A pre-token as the vocabulary writes it."""
    return unit.replace(SPACE, LITERAL_MARK).replace(" ", SPACE)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of whole numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _taken_between(states: np.ndarray, nth: np.ndarray, dropout: float) -> np.ndarray:
    """How many candidates are taken before the ``nth`` skip, counted from the skip before
    it, if each is skipped with probability ``dropout``."""
    drawn = (_mixed(states + nth.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(11)) * 2.0 ** -53
    rate = math.log1p(-dropout) if dropout < 1 else -math.inf
    return np.minimum(np.log1p(-drawn) / rate, 1 << 40).astype(np.int64)


def _skips(state: np.ndarray, dropout: float) -> Iterator[int]:
    """The numbers of all candidates to skip, without end."""
    last, nth = -1, np.arange(256)
    while True:
        numbers = last + np.cumsum(_taken_between(state, nth, dropout) + 1)
        yield from numbers.tolist()
        last, nth = int(numbers[-1]), nth + len(nth)


class _Segments(NamedTuple):
    """Segmentations in one array of ids: where each starts, how many ids it has, and how
    many candidates came up."""
    ids: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    turns: np.ndarray


def _joined(parts: list[_Segments]) -> _Segments:
    before = np.cumsum([0, *(len(p.ids) for p in parts)]).tolist()
    moved = [p._replace(starts=p.starts + n) for p, n in zip(parts, before, strict=False)]
    return _Segments(*map(np.concatenate, zip(*moved, strict=True)))


class _Units:
    """Different pre-tokens, to be segmented many at a time."""

    def __init__(self, vocabulary: Vocabulary, units: list[str]):
        self.vocabulary, self.units = vocabulary, units
        self.lengths = np.fromiter(map(len, units), np.int64, len(units))
        self.firsts = np.cumsum(self.lengths) - self.lengths
        chars = np.frombuffer(_marked("".join(units)).encode("utf-32-le", "surrogatepass"), np.uint32)
        self.pieces = np.append(vocabulary.char_ids[chars], np.full(SHORT, -1, np.int32))
        self.plain = (self.lengths <= SHORT) & (np.minimum.reduceat(self.pieces, self.firsts) >= 0)

    def segment(self, at: np.ndarray, skips: np.ndarray) -> _Segments:
        """Segments the pre-tokens numbered ``at``, each with its row of ``skips``. Short ones
        are merged side by side with others of about their length."""
        starts, counts, turns = np.zeros((3, len(at)), np.int64)
        found, used, plain = [np.empty(0, np.int32)], 0, self.plain[at]
        short = np.flatnonzero(plain)
        short = short[np.argsort(self.lengths[at[short]], kind="stable")]
        for begin in range(0, len(short), SIDE_BY_SIDE):
            rows = short[begin:begin + SIDE_BY_SIDE]
            lengths = self.lengths[at[rows], None]
            column = np.arange(lengths[-1, 0])
            pieces = np.where(column < lengths, self.pieces[self.firsts[at[rows], None] + column], -1)
            ids, counts[rows], turns[rows] = self.vocabulary.merge_rows(pieces, skips[rows])
            starts[rows] = used + np.cumsum(counts[rows]) - counts[rows]
            found.append(ids)
            used += len(ids)
        for row in np.flatnonzero(~plain).tolist():
            ids, turns[row] = self.vocabulary.segment(self.units[at[row]], skips[row].tolist())
            found.append(np.frombuffer(ids, np.int32))
            starts[row], counts[row] = used, len(found[-1])
            used += len(found[-1])
        return _Segments(np.concatenate(found), starts, counts, turns)


def _segmented(units: _Units, codes: np.ndarray, states: np.ndarray, dropout: float) -> tuple[_Segments, np.ndarray]:
    """Segmentations, and which of them each occurrence has. Occurrences are given by the
    numbers of their pre-tokens and the states that their skips are drawn from.

    First all are segmented without skips. Those with a skip among their candidates are
    segmented again with it, and so on until no further skip falls among the candidates.
    Long pre-tokens draw all their skips at once.
    """
    of = np.arange(len(units.units))
    if not dropout:
        return units.segment(of, np.empty((len(of), 0), np.int64)), codes
    of = np.flatnonzero(units.lengths <= SHORT)
    number = np.zeros(len(units.units), np.int64)
    number[of] = np.arange(len(of))
    skips = np.empty((len(of), 0), np.int64)
    parts, n_parts, chosen = [units.segment(of, skips)], len(of), number[codes]
    long = np.flatnonzero(units.lengths[codes] > SHORT)
    at = np.flatnonzero(units.lengths[codes] <= SHORT)
    key, nth = chosen[at], np.zeros(1, np.int64)
    skip = _taken_between(states[at], nth, dropout)
    while len(again := np.flatnonzero(skip < parts[-1].turns[key])):
        at, skip = at[again], skip[again]
        drawn, key = np.unique(key[again] * (MOST_CANDIDATES * SHORT) + skip, return_inverse=True)
        earlier, last = np.divmod(drawn, MOST_CANDIDATES * SHORT)
        of, skips = of[earlier], np.column_stack([skips[earlier], last])
        parts.append(units.segment(of, skips))
        chosen[at] = n_parts + key
        n_parts += len(of)
        nth = nth + 1
        skip = skip + 1 + _taken_between(states[at], nth, dropout)
    for i in long.tolist():
        ids, turns = units.vocabulary.segment(units.units[codes[i]], _skips(states[i:i + 1], dropout))
        ids = np.frombuffer(ids, np.int32)
        parts.append(_Segments(ids, np.zeros(1, np.int64), np.array([len(ids)]), np.array([turns])))
        chosen[i] = n_parts
        n_parts += 1
    return _joined(parts), chosen


class _Encoder:
    """Encodes whole texts, each with its own start for the hashes that choose the skips."""

    def __init__(self, model: bytes, dropout: float):
        self.vocabulary, self.dropout = Vocabulary(model), dropout

    def encode(self, texts: list[str | None], starts: np.ndarray) -> pa.ListArray:
        """The ids of each text."""
        units = [self.vocabulary.units.findall(" " + text) if text else [] for text in texts]
        lengths = np.fromiter(map(len, units), np.int64, len(units))
        ends = np.concatenate([np.zeros(1, np.int64), np.cumsum(lengths)])
        places = np.arange(ends[-1]) - np.repeat(ends[:-1], lengths)
        states = _mixed(np.repeat(starts.view(np.uint64), lengths) + places.view(np.uint64))
        different = pa.array(list(chain.from_iterable(units)), pa.large_string()).dictionary_encode()
        del units
        found, chosen = _segmented(_Units(self.vocabulary, different.dictionary.to_pylist()), different.indices.to_numpy(), states, self.dropout)
        counts = found.counts[chosen]
        until = np.concatenate([np.zeros(1, np.int64), np.cumsum(counts)])
        ids = found.ids[np.repeat(found.starts[chosen] - until[:-1], counts) + np.arange(until[-1])]
        return pa.ListArray.from_arrays(pa.array(until[ends], pa.int32()), pa.array(ids))

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.vocabulary.bytes_of.__getitem__, ids.tolist()))[1:]


def _start(seed: int, key: str, text: str) -> Column:
    return F.struct(F.col(text).alias("text"), F.xxhash64(F.lit(seed), F.col(key), F.col(text)).alias("start"))


def encode(docs: DataFrame, model: str, text: str = "text", key: str = "doc_id", into: str = "ids",
           dropout: float = 0.1, seed: int = 0) -> DataFrame:
    """Add ``into``, the piece ids of each whole text.

    Null and empty texts give no ids. ``key`` and the text only choose which merges are
    skipped, so a key may be null or repeat. With ``dropout=0`` the ids are those of
    the SentencePiece library. An existing column named ``into`` is replaced.
    """
    proto = read_bytes(model)

    def make():
        encoder = _Encoder(proto, dropout)
        return lambda batch: encoder.encode(batch.field("text").to_pylist(), batch.field("start").to_numpy())

    return docs.withColumn(into, batch_udf(make, "array<int>")(_start(seed, key, text)))


def decode(encoded: DataFrame, model: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Add ``into``, the text that the ids stand for. A null list gives null."""
    proto = read_bytes(model)

    def make():
        encoder = _Encoder(proto, 0.0)
        return lambda batch: pa.array([None if row is None else encoder.decode(row).decode(errors="replace") for row in list_slices(batch)], pa.string())

    return encoded.withColumn(into, batch_udf(make, "string")(ids))


def encode_checked(docs: DataFrame, model: str, key: str = "doc_id", text: str = "text", dropout: float = 0.1, seed: int = 0) -> DataFrame:
    """``doc_id, n_tokens, lossless, ids``: every whole text under merge-dropout, with the
    proof that its ids decode to it. A null text counts as empty."""
    proto = read_bytes(model)

    def make():
        encoder = _Encoder(proto, dropout)

        def apply(batch: pa.Array) -> pa.Array:
            texts = batch.field("text").to_pylist()
            ids = encoder.encode(texts, batch.field("start").to_numpy())
            same = [encoder.decode(row) == (text or "").encode() for row, text in zip(list_slices(ids), texts, strict=True)]
            return pa.StructArray.from_arrays([ids, pa.array(same, pa.bool_())], ["ids", "lossless"])

        return apply

    checked = batch_udf(make, "ids array<int>, lossless boolean")(_start(seed, key, text))
    return docs.select(F.col(key).alias("doc_id"), checked.alias("checked")).select(
        "doc_id", F.size("checked.ids").cast("long").alias("n_tokens"), "checked.lossless", "checked.ids")


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document as piece ids."""
    return encode_checked(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
