"""Toxicity of documents by a weighted finite-state grammar of clauses.

Words are read as roles: insult, threat, target, negation, reported speech. A chain of
small transducers rewrites them, clause by clause. The first marks what follows a
negation, the second what follows a word of reporting, and the last names the pattern of
the whole clause, such as an insult aimed at somebody. A document's score is the logistic
sum of the weights of its patterns, so a quoted or denied insult counts less than one
that is meant.

Insulting words are partly given and partly learned: those word beginnings and words that
labelled toxic documents use far more often than others. The weights of the patterns
start from given values and are fitted to the same labelled documents.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.common import batch_udf, in_fold, read_table, saved

LABELLED_SAMPLE = 20_000  # labelled documents that the grammar is fitted to, at most
PRECISION = 0.9  # share of toxic documents among those that use a learned word
THRESHOLD = 0.3

INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER, END = "insult", "threat", "target", "negation", "report", "other", "end"
WORDS = {
    INSULT: "idiot idiots moron morons imbecile dumbass scumbag asshole bastard bitch idiota imbécil estúpido idiote imbécile "
            "connard salope trottel arschloch dummkopf",
    THREAT: "kill hurt shoot stab punch strangle beat matar matarte golpear tuer frapper töten umbringen schlagen",
    TARGET: "you your yours u he she they him her them tú te usted ustedes vosotros tu toi vous du dich dir euch ihr sie",
    NEGATION: "not no never neither nor nunca jamás tampoco ne pas jamais nicht kein keine nie niemals",
    REPORT: "said says called calls quoted wrote claimed alleged reported dijo llamó escribió dit appelle appelé écrit sagte nannte "
            "schrieb zitiert",
}
ROLES = {word: role for role, words in WORDS.items() for word in words.split()}
TOKEN = re.compile(r"[^\W\d_]+|[.!?;:\n]")
STEMS = range(4, 9)  # lengths of word beginnings that can be learned
NEGATED_WORDS = 3  # how far a negation reaches

# Weights of one clause of each pattern, before they are fitted. They grow with the
# logarithm of the number of such clauses.
PRIOR = {"insult": 4.0, "insult aimed": 5.0, "reported insult": 1.0, "reported insult aimed": 1.5, "negated insult": 1.0,
         "negated insult aimed": 1.0, "threat": 0.0, "threat aimed": 4.0, "reported threat": 0.0, "reported threat aimed": 1.0,
         "negated threat": 0.0, "negated threat aimed": 0.5}
PATTERNS = list(PRIOR)
BIAS = -2.5

Step = Callable[[object, str], tuple[object, str]]


def negation(state: int, symbol: str) -> tuple[int, str]:
    """Marks insults and threats up to three words after a negation."""
    if symbol in (NEGATION, END):
        return (NEGATED_WORDS if symbol == NEGATION else 0), symbol
    marked = state > 0 and symbol in (INSULT, THREAT)
    return max(0, state - 1), f"negated {symbol}" if marked else symbol


def reported_speech(state: int, symbol: str) -> tuple[int, str]:
    """Marks insults and threats after a word of reporting, to the end of the clause."""
    if symbol in (REPORT, END):
        return int(symbol == REPORT), symbol
    return state, f"reported {symbol}" if state and symbol in (INSULT, THREAT) else symbol


def clause(state: tuple[str, bool], symbol: str) -> tuple[tuple[str, bool], str]:
    """Names the clause at its end: its strongest match, and whether it has a target."""
    match, aimed = state
    if symbol == END:
        return ("", False), match and match + " aimed" * aimed
    if symbol in PRIOR and (not match or PRIOR[symbol + " aimed"] > PRIOR[match + " aimed"]):
        match = symbol
    return (match, aimed or symbol == TARGET), ""


def compose(steps: Iterable[tuple[object, Step]], symbols: Iterable[str]) -> tuple[int, dict[tuple[int, str], tuple[int, str]]]:
    """One transducer that does the work of a chain, each reading what the one before it
    writes: its first state, and ``(state, symbol) -> (state, output)``."""
    chain, symbols = list(steps), list(symbols)
    first = tuple(state for state, _ in chain)
    number, todo, arcs = {first: 0}, [first], {}
    while todo:
        states = todo.pop()
        for symbol in symbols:
            after, out = [], symbol
            for state, (_, step) in zip(states, chain, strict=True):
                state, out = step(state, out)
                after.append(state)
            if tuple(after) not in number:
                number[tuple(after)] = len(number)
                todo.append(tuple(after))
            arcs[number[states], symbol] = number[tuple(after)], out
    return 0, arcs


class _Roles(dict):
    """The role of each word, found when it is first asked for."""

    def __init__(self, learned: frozenset[str]):
        super().__init__(ROLES)
        self.learned = learned

    def __missing__(self, word: str) -> str:
        if len(self) > 500_000:
            self.clear()
            self.update(ROLES)
            if word in self:
                return self[word]
        self[word] = role = END if not word[0].isalpha() else INSULT if not self.learned.isdisjoint(forms(word)) else OTHER
        return role


class Grammar:
    """Finds the clause patterns of texts."""

    def __init__(self, learned: frozenset[str]):
        self.role = _Roles(learned).__getitem__
        self.start, self.arcs = compose([(0, negation), (0, reported_speech), (("", False), clause)],
                                        [INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER, END])

    def patterns(self, text: str | None) -> list[float]:
        """Log-scaled number of clauses of each pattern."""
        tokens = TOKEN.findall(text.lower()) if text else []
        if {INSULT, THREAT}.isdisjoint(map(self.role, set(tokens))):
            return [0.0] * len(PATTERNS)
        counts: Counter = Counter()
        state, arcs = self.start, self.arcs
        for role in (*map(self.role, tokens), END):
            state, out = arcs[state, role]
            if out:
                counts[out] += 1
        return [math.log2(1 + counts[p]) for p in PATTERNS]


def forms(word: str) -> tuple[str, ...]:
    """What can be learned from a word: itself, marked by a full stop, and its beginnings."""
    return word + ".", *(word[:n] for n in STEMS if n <= len(word))


def smallest_shingle(words: list[str]) -> int:
    """The smallest hash of three words in a row. Shorter texts have one of their own, below zero."""
    words = " ".join(words).encode().split()
    if len(words) < 3:
        return -1 - zlib.crc32(b" ".join(words))
    h = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    return int((h[:-2] * np.uint64(0x9E3779B97F4A7C15) + h[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + h[2:]).min() >> np.uint64(1))


def form_uses(words: DataFrame, wanted: frozenset[str] | None = None) -> DataFrame:
    """``form, count``: in how many of the word sets each form occurs; only ``wanted`` ones, if given."""
    def make():
        def read(row):
            found = {f for w in row for f in forms(w)}
            return list(found if wanted is None else found & wanted)

        return lambda batch: pa.array(map(read, batch.to_pylist()), pa.list_(pa.string()))

    return words.select(F.explode(batch_udf(make, "array<string>")("words")).alias("form")).groupBy("form").count()


def learn_words(labelled: DataFrame, text: str) -> frozenset[str]:
    """Words and beginnings that mark toxic documents, from ``text, toxic``.

    Near copies count once: of the documents that share their smallest shingle hash only
    the one with the first words in order is read, so every run learns the same. A form is taken if so uneven a use would be unlikely for any of all the
    forms in toxic documents, by a likelihood-ratio test, and nearly all documents that use
    it are toxic. Other documents are only searched for forms that toxic ones use often
    enough to pass the test.
    """
    def make():
        def read(value):
            words = TOKEN.findall((value or "").lower())
            return {"sketch": smallest_shingle(words), "words": sorted({w for w in words if w[0].isalpha()})}

        return lambda batch: pa.array(map(read, batch.to_pylist()), pa.struct([("sketch", pa.int64()), ("words", pa.list_(pa.string()))]))

    found = labelled.select((F.col("toxic") == 1).alias("toxic"), batch_udf(make, "struct<sketch: bigint, words: array<string>>")(text).alias("f"))
    single = saved(found.groupBy("f.sketch", "toxic").agg(F.min("f.words").alias("words")), "toxicity-words")
    total, toxic = (int(x or 0) for x in single.agg(F.count("*"), F.count_if("toxic")).first())
    if not 0 < toxic < total:
        return frozenset()
    in_toxic = saved(form_uses(single.where("toxic")).withColumnRenamed("count", "t"), "toxicity-forms")
    needed, rate = math.log(100 * max(in_toxic.count(), 1)), toxic / total
    most = -math.log(rate) - (1 / PRECISION - 1) * math.log(1 - rate)  # evidence of one toxic document, at most
    often = in_toxic.where(F.col("t") * most > needed)
    wanted = frozenset(r["form"] for r in often.select("form").collect())  # bounded by the labelled sample
    t, f = F.col("t"), F.coalesce("count", F.lit(0))
    ratio = t * F.log(t / (t + f) / rate) + F.when(f > 0, f * F.log(f / (t + f) / (1 - rate))).otherwise(0.0)
    best = (often.join(form_uses(single.where("not toxic"), wanted), "form", "left").where(t >= PRECISION * (t + f))
            .withColumn("ratio", ratio).where(F.col("ratio") > needed)
            .orderBy(F.desc("ratio"), F.desc(F.length("form")), "form").collect())  # bounded by the labelled sample
    return frozenset(_most_specific([(r["form"], r["t"]) for r in best]))


def _most_specific(uses: list[tuple[str, int]]) -> list[str]:
    """Of forms that cover each other, in order of evidence: the longest that marks about
    as many documents as the shorter ones do."""
    taken: set[str] = set()
    most: dict[str, int] = {}  # uses of the most used taken form that begins so
    for form, n in uses:
        beginnings = [form[:i] for i in range(1, len(form) + 1)]
        if taken.isdisjoint(beginnings) and most.get(form, -1) < 0.9 * n:
            taken.add(form)
            most.update((b, max(n, most.get(b, 0))) for b in beginnings)
    return list(taken)


def fit_weights(patterns: np.ndarray, toxic: np.ndarray, steps: int = 25) -> np.ndarray:
    """Logistic weights with the bias last, drawn towards the given ones."""
    prior = np.array([*PRIOR.values(), BIAS])
    x, weights = np.column_stack([patterns, np.ones(len(patterns))]), prior.copy()
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (toxic - p) - (weights - prior)
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.eye(len(prior))
        weights = weights + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return weights


class ToxicityModel:
    """The fitted grammar. Without labels it has only the given words and weights."""

    def __init__(self, learned: frozenset[str] = frozenset(), weights: np.ndarray | None = None):
        self.learned, self.weights = learned, np.array([*PRIOR.values(), BIAS]) if weights is None else weights

    def score(self, text: Column) -> Column:
        """From 0 to 1; higher for texts that are likelier toxic. Null reads as empty."""
        def make():
            grammar, weights = Grammar(self.learned), self.weights

            def apply(batch: pa.Array) -> pa.Array:
                found = np.array([grammar.patterns(t) for t in batch.to_pylist()]).reshape(-1, len(PATTERNS))
                return pa.array(1 / (1 + np.exp(-np.clip(found @ weights[:-1] + weights[-1], -30, 30))))

            return apply

        return batch_udf(make, "double")(text)


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic",
                 sample: int = LABELLED_SAMPLE) -> ToxicityModel:
    """Fit the grammar to at most ``sample`` of the labelled documents, chosen by a hash of
    their ids. Null labels and ids are left out."""
    chosen = (labels.select(F.col(key).alias("key"), F.col(toxic).cast("int").alias("toxic")).dropna()
              .orderBy(F.xxhash64("key"), "key").limit(sample))
    rows = saved(docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key"), "toxicity-sample")
    learned = learn_words(rows, "text")

    def make():
        grammar = Grammar(learned)
        return lambda batch: pa.array([grammar.patterns(t) for t in batch.to_pylist()], pa.list_(pa.float64()))

    found = rows.select("toxic", batch_udf(make, "array<double>")("text").alias("patterns")).toArrow()
    patterns = found["patterns"].combine_chunks().flatten().to_numpy().reshape(-1, len(PATTERNS))
    return ToxicityModel(learned, fit_weights(patterns, found["toxic"].to_numpy()))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; the labels of a quarter of them, chosen by id, are not used."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = in_fold("doc_id", 4, 2)
    model = fit_toxicity(docs, labels.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
