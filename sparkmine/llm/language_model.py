"""Score documents with a word trigram model by deleted interpolation.

The share of a word after the two words before it is mixed with its probability after
one word, and that in turn is the mix of its share after one word and its probability
alone. The weights depend on how often the context was seen. They are learned by
expectation-maximisation on counts from documents that the shares were not taken from.
Words that were never seen count as one event, as likely as words seen once together.

Probabilities of all known words and the unseen word add up to one after any context.

All word triples are counted. Documents are taken in blocks. A block sends the 64-bit key of
each of its different words, pairs and triples once, and those of a range of keys meet in one
group, as packed numbers. Most triples are in no other block; only the counts of the others go back.
Keys take several times the room of the texts, so each of two passes over the texts sends half of them.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.common import in_fold, read_table, saved
from sparkmine.session import shuffles_freed

END_WORD = b" "  # no word holds a space
BLOCK_CHARS = 4 << 20  # on average; a block has the arrays of all its words in memory
PASSES = 2
LEAST_RANGES = 32  # of keys in a pass
SCORED, MAIN, TUNING = range(3)  # what the documents of a block are for: all are scored, the last two also counted
TUNING_PARTS = 10  # one training document in ten is kept for the mixture weights
BUCKETS = 64  # of contexts, by the logarithm of their frequency
RATIO_STEPS = 8  # per doubling, to which ratios are rounded for learning the weights
# Odd factors that tell the places of a word in a sequence apart.
ONE_BEFORE, TWO_BEFORE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def tokens_of(text: str | None) -> list[bytes]:
    """Words between white space, A-Z in lower case, then the end of the text."""
    return [*(text.encode().lower().split() if text else ()), END_WORD]


def triples_of(text: str | None) -> list[bytes]:
    """Each token after its two predecessors, as hashes. A text starts after an end."""
    import xxhash

    hashes = list(map(xxhash.xxh64_digest, [END_WORD, END_WORD, *tokens_of(text)]))
    return list(map(b"".join, zip(hashes, hashes[1:], hashes[2:])))


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers with their bytes ordered by significance, so that the zeros of small
    ones lie together and take no space once compressed."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()


class Sequences:
    """The different words, pairs and triples of some texts, sorted by key, and the places
    among them of what ends at each token. Keys of words are odd, the others even."""

    def __init__(self, texts: Sequence[str | None]):
        import xxhash

        words = [np.fromiter(map(xxhash.xxh64_intdigest, t), np.uint64, len(t)) for t in map(tokens_of, texts)]
        self.starts = np.cumsum([0, *map(len, words[:-1])])
        self.last = np.concatenate(words)
        # Every text ends with the same token, which also stands before the next text and the first.
        self.middle = np.roll(self.last, 1)
        self.first = np.roll(self.middle, 1)
        self.first[self.starts] = self.last[-1]
        pairs, odd = self.middle * ONE_BEFORE + self.last, np.uint64(1)
        self.every = np.concatenate([self.last | odd, pairs & ~odd, (self.first * TWO_BEFORE + pairs) & ~odd])

    def find(self) -> None:
        self.keys, places = np.unique(self.every, return_inverse=True)
        self.words, self.pairs, self.triples = places.reshape(3, -1)
        self.uses = np.bincount(places)

    def counts(self, uses: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """For each token its uses, and for the pair and the triple that it ends their uses
        and those of the words before the token, from the uses of all keys."""
        word, pair = uses[self.words], uses[self.pairs]
        context = np.roll(pair, 1)
        context[self.starts] = word[-1]  # as many texts start as end
        return word, [(pair, np.roll(word, 1)), (uses[self.triples], context)]


def learn_weights(bucket: np.ndarray, ratio: np.ndarray, times: np.ndarray, steps: int = 50) -> np.ndarray:
    """The weight of the longer context per bucket that makes the tuning counts most likely.
    ``ratio`` is the share after the longer context by the probability after the shorter."""
    weights = np.full(BUCKETS, 0.5)
    for _ in range(steps):
        longer = weights[bucket] * ratio
        # One pseudo-count on each side keeps both possible.
        gained = np.bincount(bucket, times * longer / (longer + 1 - weights[bucket]), BUCKETS) + 1
        weights = gained / (np.bincount(bucket, times, BUCKETS) + 2)
    return weights


def _bucket(count: np.ndarray) -> np.ndarray:
    return np.frexp(np.maximum(count, 1))[1] - 1


def interpolate(p: np.ndarray, longer: Sequence[tuple[np.ndarray, np.ndarray]], weights: Sequence[np.ndarray]) -> np.ndarray:
    """Mix the probabilities of words alone with their shares after one word, then after
    two, as far as there are weights."""
    for (uses, context), table in zip(longer, weights):
        weight = np.where(context > 0, table[_bucket(context)], 0)
        p = weight * uses / np.maximum(context, 1) + (1 - weight) * p
    return p


def alone(uses: np.ndarray, total: int, once: int) -> np.ndarray:
    """Probabilities of words by their uses. ``once`` words were used a single time."""
    unseen = min(max(once, 1) / total, 0.5) if total else 1.0
    return np.where(uses > 0, uses * ((1 - unseen) / max(total, 1)), unseen)


@dataclass
class Counted:
    """Documents in blocks, with the counts that other blocks add to theirs."""
    docs: DataFrame
    shared: DataFrame
    n_main: int
    once_main: int
    total: int
    once: int
    distinct: int

    def map_blocks(self, make: Callable[[pa.Table, Sequences, np.ndarray, np.ndarray], pa.Table], schema: str, only: int | None = None) -> DataFrame:
        """``make(documents, sequences, main, tune)`` for each block, with the uses of every
        key in the training documents outside and inside the tuning set."""

        def run(docs: pa.Table, shared: pa.Table) -> pa.Table:
            found = Sequences(docs["text"].to_pylist())
            found.find()
            kind = docs["block"][0].as_py() % 3
            main, tune = (found.uses * (kind == k) for k in (MAIN, TUNING))
            for row in shared.select(["start", "places", "main", "tune"]).to_pylist():
                at = np.searchsorted(found.keys, np.uint64(int(row["start"]))) + np.cumsum(unpack(row["places"])).astype(np.int64)
                main[at], tune[at] = unpack(row["main"]), unpack(row["tune"])
            return make(docs, found, main, tune)

        docs, shared = (df if only is None else df.where(F.col("block") % 3 == only) for df in (self.docs, self.shared))
        return docs.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(run, schema)


def count_sequences(docs: DataFrame, training: Column, tuning: Column, key: str = "doc_id", text: str = "text") -> Counted:
    """Count all words, pairs and triples of the training documents."""
    blocks = int(docs.agg(F.sum(F.length(text))).first()[0] or 0) // BLOCK_CHARS + 1
    ranges = max(LEAST_RANGES, blocks // PASSES)
    width = (1 << 64) // (PASSES * ranges) + 1
    kind = F.when(training & tuning, TUNING).when(training, MAIN).otherwise(SCORED)
    dealt = docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col(text).alias("text"),
                        (F.pmod(F.xxhash64(key, text), F.lit(blocks)) * 3 + kind).alias("block"))

    def sender(turn: int) -> Callable[[pa.Table], pa.Table]:
        def send(table: pa.Table) -> pa.Table:
            every = Sequences(table["text"].to_pylist()).every
            starts = np.array([(turn * ranges + r) * width for r in range(ranges)], np.uint64)
            last = np.uint64(min((turn + 1) * ranges * width, 1 << 64) - 1)
            keys, uses = np.unique(every[(every >= starts[0]) & (every <= last)], return_counts=True)
            ends = [*np.searchsorted(keys, starts).tolist(), len(keys)]
            rows = [(turn * ranges + r, pack(np.diff(keys[a:b], prepend=np.uint64(0))), pack(uses[a:b]))
                    for r, (a, b) in enumerate(zip(ends, ends[1:])) if a < b]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True) if rows else [[]] * 3, [pa.int64(), pa.binary(), pa.binary()], strict=True)]
            return pa.table([*columns, pa.repeat(table["block"][0], len(rows))], ["range", "keys", "uses", "block"])
        return send

    def add_up(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(unpack(k)) for k in table["keys"].to_pylist()]
        uses = np.concatenate([unpack(u) for u in table["uses"].to_pylist()]).astype(np.int64)
        kinds = np.repeat(table["block"].to_numpy() % 3, list(map(len, keys)))
        known, at = np.unique(np.concatenate(keys), return_inverse=True)
        main, tune = (np.bincount(at, uses * (kinds == k), len(known)).astype(np.int64) for k in (MAIN, TUNING))
        several = np.bincount(at) > 1
        rows, done = [], 0
        start = str(table["range"][0].as_py() * width)  # does not fit a signed number
        for block, mine in zip(table["block"].to_pylist(), map(len, keys)):
            at_ = at[done:done + mine]
            places = np.flatnonzero(several[at_])
            if len(places):
                rows.append((block, start, pack(np.diff(places, prepend=0)), pack(main[at_[places]]), pack(tune[at_[places]]), *[None] * 5))
            done += mine
        words = known % 2 == 1
        main, every = main[words], (main + tune)[words]
        rows.append((*[None] * 5, *(int(n) for n in (main.sum(), (main == 1).sum(), every.sum(), (every == 1).sum(), (every > 0).sum()))))
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int64(), pa.string(), *[pa.binary()] * 3, *[pa.int64()] * 5], strict=True)], names)

    totals = ["n_main", "once_main", "total", "once", "distinct"]
    names = ["block", "start", "places", "main", "tune", *totals]
    schema = "block bigint, start string, places binary, main binary, tune binary, " + ", ".join(f"{t} bigint" for t in totals)
    turns = []
    with shuffles_freed(docs.sparkSession):
        for turn in range(PASSES):
            sent = dealt.groupBy("block").applyInArrow(sender(turn), "range bigint, keys binary, uses binary, block bigint")
            turns.append(saved(sent.groupBy("range").applyInArrow(add_up, schema), "counts"))
    shared = functools.reduce(DataFrame.unionByName, turns)
    sums = shared.agg(*map(F.sum, totals)).first()
    return Counted(dealt, shared.where("block is not null").select(*names[:5]), *(int(n or 0) for n in sums))


def tune_weights(counted: Counted) -> list[np.ndarray]:
    """Weights of the share after one word, then of that after two, from the tuning documents."""
    weights: list[np.ndarray] = []
    for level in range(2):
        def tried(_: pa.Table, found: Sequences, main: np.ndarray, __: np.ndarray, known=tuple(weights), level=level) -> pa.Table:
            word, longer = found.counts(main)
            p = interpolate(alone(word, counted_main, once_main), longer, known)
            uses, context = longer[level]
            seen = context > 0
            with np.errstate(divide="ignore"):
                steps = np.round(RATIO_STEPS * np.log2(uses[seen] / context[seen] / p[seen]))
            cases, times = np.unique(np.stack([_bucket(context[seen]), steps]), axis=1, return_counts=True)
            return pa.table([cases[0].astype(np.int32), cases[1], times], ["bucket", "steps", "times"])

        counted_main, once_main = counted.n_main, counted.once_main
        cases = counted.map_blocks(tried, "bucket int, steps double, times bigint", TUNING).groupBy("bucket", "steps").agg(F.sum("times").alias("times"))
        with shuffles_freed(counted.docs.sparkSession):
            seen = cases.collect()  # some hundred rows per bucket
        weights.append(learn_weights(np.array([r.bucket for r in seen], np.int64), 2.0 ** (np.array([r.steps for r in seen], np.float64) / RATIO_STEPS),
                                     np.array([r.times for r in seen], np.float64)))
    return weights


def triple_likelihoods(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text") -> tuple[DataFrame, int, int]:
    """``gram, uses, p`` of every triple of all documents; the number of training tokens
    and that of different ones."""
    counted = count_sequences(docs, training, _tuning(key), key, text)
    weights, total, once = tune_weights(counted), counted.total, counted.once

    def likelihoods(_: pa.Table, found: Sequences, main: np.ndarray, tune: np.ndarray) -> pa.Table:
        word, longer = found.counts(main + tune)
        one = np.unique(found.triples, return_index=True)[1]
        grams = np.stack([found.first, found.middle, found.last], axis=1)[one].astype(">u8")
        return pa.table([pa.array([g.tobytes() for g in grams], pa.binary()), longer[1][0][one], interpolate(alone(word, total, once), longer, weights)[one]],
                        ["gram", "uses", "p"])

    return counted.map_blocks(likelihoods, "gram binary, uses bigint, p double").distinct(), total, counted.distinct


def _tuning(key: str) -> Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(TUNING_PARTS)) == 0


def score_documents(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` of every document.

    Scores are log10 probabilities of the whole text; ``base_score`` is that of single
    words with one added to each count. The model learns from the rows where ``training``
    holds. A null or empty text is its end alone. With no training rows every word is the
    unseen one.
    """
    counted = count_sequences(docs, training, _tuning(key), key, text)
    weights, total, once, distinct = tune_weights(counted), counted.total, counted.once, counted.distinct

    def score(texts: pa.Table, found: Sequences, main: np.ndarray, tune: np.ndarray) -> pa.Table:
        word, longer = found.counts(main + tune)
        values = [np.ones(len(word), np.int64), (word > 0).astype(np.int64), np.log10((word + 1) / (total + distinct + 1)),
                  np.log10(interpolate(alone(word, total, once), longer, weights))]
        n_tokens, n_known, base, scores = (np.add.reduceat(v, found.starts) for v in values)
        return pa.table([texts["doc_id"], n_tokens, n_known, np.full(len(texts), total), base, scores],
                        ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return counted.map_blocks(score, "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model of six sevenths of them, chosen by id."""
    held_out = in_fold("doc_id", 7, 2)
    scores = score_documents(read_table(spark, data_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
