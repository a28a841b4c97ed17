"""Text operators: tokenization, term counts, inverted indexes, keyword
deduplication and search.

Inputs are one row per line (see :mod:`sparkmine.operators.lines`). Documents are
files: ``doc`` names the column that identifies one (``file_name`` by default).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmine.functions import text as tx
from sparkmine.operators.lines import LINE_KEY, running_offsets

POSTING = "struct<file_name:string,tf:bigint>"


def tokenize(lines: DataFrame, keys: Sequence[str] = tuple(LINE_KEY), text: str = "line",
             pattern: str = tx.TOKEN_PATTERN, lowercase: bool = True,
             stopwords: Sequence[str] = (), carry: Sequence[str] = ()) -> DataFrame:
    """One row per token occurrence: ``keys``, ``pos`` (0-based within the text), ``term``.

    Positions are assigned before stop words are removed. NULL, empty and blank
    texts give no rows. ``carry`` columns are copied onto every token row.
    """
    out = lines.select(*keys, *carry, F.posexplode(tx.tokens(text, pattern, lowercase))
                       .alias("pos", "term"))
    if stopwords:
        out = out.filter(~F.col("term").isin(list(stopwords)))
    return out


def drop_stopwords(tokens: DataFrame, stop_words: DataFrame, word: str = "word") -> DataFrame:
    """Remove tokens equal to any stop word; the word list is joined, not collected."""
    words = stop_words.select(F.col(word).alias("term")).distinct()
    return tokens.join(words, "term", "left_anti")


def term_frequency(tokens: DataFrame, doc: str = "file_name") -> DataFrame:
    """Flat postings ``term, doc, tf``: partial counts are combined before the shuffle."""
    return tokens.groupBy("term", doc).agg(F.count(F.lit(1)).alias("tf"))


def inverted_index(tf: DataFrame, doc: str = "file_name") -> DataFrame:
    """``term, doc_freq, total_tf, postings`` with postings sorted by document.

    A posting list holds one small struct per document containing the term, so its
    size is bounded by the number of documents, not by the number of lines.
    """
    return (tf.groupBy("term")
            .agg(F.count(F.lit(1)).alias("doc_freq"),
                 F.sum("tf").cast("long").alias("total_tf"),
                 F.sort_array(F.collect_list(
                     F.struct(F.col(doc).alias("file_name"), F.col("tf").cast("long").alias("tf"))))
                 .alias("postings")))


def word_count(tokens: DataFrame) -> DataFrame:
    return tokens.groupBy("term").agg(F.count(F.lit(1)).alias("count"))


def keyword_dedup(tokens: DataFrame) -> DataFrame:
    """Each distinct term once."""
    return tokens.select("term").distinct()


def keyword_dedup_per_line(lines: DataFrame, keys: Sequence[str] = tuple(LINE_KEY),
                           text: str = "line", stopwords: Sequence[str] = ()) -> DataFrame:
    """Distinct keywords of each line in first-seen order; no shuffle."""
    return lines.select(*keys, tx.distinct_keywords(text, stopwords=tuple(stopwords)).alias("terms"))


def keyword_dedup_per_file(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Distinct keywords of each file in order of first appearance.

    The first appearance of a term is the smallest ``(byte_offset, pos)`` at which
    it occurs, so no running count over the file is needed. Files without tokens
    get an empty array.
    """
    toks = tokenize(lines)
    # Offset and position as one number: a minimum over a struct would sort every token.
    place = F.col("byte_offset").cast("decimal(20,0)") * F.lit(1 << 31).cast("decimal(10,0)") + F.col("pos")
    first = toks.groupBy("file_name", "term").agg(F.min(place).alias("first"))
    per_file = first.groupBy("file_name").agg(
        F.array_sort(F.collect_list(F.struct("first", "term"))).alias("_ordered"))
    return (files.join(per_file, "file_name", "left")
            .select("file_name", F.coalesce(F.transform("_ordered", lambda s: s["term"]),
                                            F.array().cast("array<string>")).alias("terms")))


def file_positions(lines: DataFrame) -> DataFrame:
    """Tokens with their 0-based position among all tokens of their file.

    Columns: file_name, byte_offset, pos, term, file_pos.
    """
    # Tokenize once; the token array travels through the offset join in place of
    # the line text. A filter on it here would tokenize again.
    toks = lines.select(*LINE_KEY, tx.tokens("line").alias("_t"))
    counted = toks.withColumn("_n", F.coalesce(F.size("_t"), F.lit(0)).cast("long"))
    starts = running_offsets(counted, "_n", out="_start")
    return (starts.select(*LINE_KEY, "_start", F.posexplode("_t").alias("pos", "term"))
            .select(*LINE_KEY, "pos", "term", (F.col("_start") + F.col("pos")).alias("file_pos")))


def positional_index(lines: DataFrame) -> DataFrame:
    """``term, file_name, positions``: every file-level position of the term, ascending."""
    return (file_positions(lines).groupBy("term", "file_name")
            .agg(F.sort_array(F.collect_list("file_pos")).alias("positions")))


def dedup_lines(lines: DataFrame) -> DataFrame:
    """Each distinct trimmed non-empty line once, with its number of lines."""
    trimmed = lines.select(tx.trim_blanks("line").alias("line"))
    return (trimmed.filter(F.col("line").isNotNull() & (F.col("line") != ""))
            .groupBy("line").agg(F.count(F.lit(1)).alias("occurrences")))


def dedup_by_keyword_set(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Keep the lowest-named file of each distinct non-empty keyword set, and every
    file without keywords.

    Sets are compared by their size and two sums of term hashes, which do not depend on
    order. A file goes only if all its terms are found in the file that stands for it, so
    no row holds a file's whole vocabulary and colliding hashes cannot drop a file.
    """
    terms = tokenize(lines).select("file_name", "term").distinct()
    prints = terms.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("_n"), F.bit_xor(F.xxhash64("term")).alias("_h1"),
        F.bit_xor(F.xxhash64(F.lit(1), "term")).alias("_h2"))
    alike = ["_n", "_h1", "_h2"]
    repeats = (prints.join(prints.groupBy(*alike).agg(F.min("file_name").alias("_first")), alike)
               .where("file_name != _first").select("file_name", "_first", "_n"))
    shared = (terms.join(repeats, "file_name")
              .join(terms.withColumnRenamed("file_name", "_first"), ["_first", "term"])
              .groupBy("file_name", "_n").agg(F.count(F.lit(1)).alias("_shared")))
    return files.join(shared.where("_shared = _n"), "file_name", "left_anti")


def with_doc_freq(tf: DataFrame, into: str) -> DataFrame:
    """Add the number of files that hold each term. The counts are joined back, so the
    rows of a common term need not meet in one task."""
    return tf.join(tf.groupBy("term").agg(F.count(F.lit(1)).alias(into)), "term")


def han_character_index(lines: DataFrame) -> DataFrame:
    """``term, file_name, tf, doc_freq`` with each Han character as one term."""
    chars = lines.select("file_name", F.explode(
        tx.tokens("line", tx.HAN_CHAR_PATTERN, lowercase=False)).alias("term"))
    tf = chars.groupBy("term", "file_name").agg(F.count(F.lit(1)).alias("tf"))
    return with_doc_freq(tf, "doc_freq")


def tf_idf(tf: DataFrame, n_docs: Column) -> DataFrame:
    """``term, file_name, tf, idf, tf_idf`` with idf = ln(N / df).

    ``n_docs`` is a scalar column, such as a scalar subquery over the file list.
    """
    return (with_doc_freq(tf, "_df")
            .withColumn("idf", F.ln(n_docs.cast("double") / F.col("_df")))
            .withColumn("tf_idf", F.col("tf") * F.col("idf"))
            .select("term", "file_name", "tf", "idf", "tf_idf"))


def query_terms(query: str) -> Column:
    """Distinct tokens of a free-text query, tokenized by Spark like the corpus."""
    return F.array_distinct(tx.tokens_or_empty(F.lit(query)))


def rank_files(weights: DataFrame, query: str, top: int = 10) -> DataFrame:
    """Top ``top`` files by summed tf-idf of the query terms: ``rank, file_name, score``."""
    terms = query_terms(query)
    scored = (weights.filter(F.array_contains(terms, F.col("term")))
              .groupBy("file_name").agg(F.sum("tf_idf").alias("score"))
              .filter(F.col("score") > 0))
    top_rows = scored.orderBy(F.col("score").desc(), F.col("file_name").asc()).limit(top)
    w = Window.orderBy(F.col("score").desc(), F.col("file_name").asc())
    return top_rows.select(F.row_number().over(w).alias("rank"), "file_name", "score")


def top_terms_per_file(tf: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most frequent terms of each file, ties by term."""
    w = Window.partitionBy("file_name").orderBy(F.col("tf").desc(), F.col("term").asc())
    return (tf.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
            .select("file_name", "rank", "term", "tf"))


def boolean_search(tf: DataFrame, all_of: Sequence[str], none_of: Sequence[str] = ()) -> DataFrame:
    """Files holding every ``all_of`` term and no ``none_of`` term: ``file_name, hits``.

    Parameters are lower-cased by Spark; one that is not a single token equals no
    term, so it matches nothing.
    """
    want = list(dict.fromkeys(all_of))
    if not want:
        raise ValueError("all_of must name at least one term")
    want_arr = F.array_distinct(F.array(*[F.lower(F.lit(t)) for t in want]))
    avoid_arr = F.array(*[F.lower(F.lit(t)) for t in none_of]) if none_of else None
    cond = F.array_contains(want_arr, F.col("term"))
    if avoid_arr is not None:
        cond = cond | F.array_contains(avoid_arr, F.col("term"))
    hits = tf.filter(cond).withColumn("_want", F.array_contains(want_arr, F.col("term")))
    agg = hits.groupBy("file_name").agg(
        F.count_distinct(F.when(F.col("_want"), F.col("term"))).alias("_found"),
        F.sum(F.when(F.col("_want"), F.col("tf")).otherwise(0)).cast("long").alias("hits"),
        F.max(F.lit(False) if avoid_arr is None else F.array_contains(avoid_arr, F.col("term"))).alias("_excluded"))
    return (agg.filter((F.col("_found") == F.size(want_arr)) & ~F.col("_excluded"))
            .select("file_name", "hits"))


def phrase_search(lines: DataFrame, phrase: str) -> DataFrame:
    """Every ``(file_name, byte_offset, pos)`` where the phrase's tokens occur in a row.

    Matching is per line on the token array, so it needs no join; overlapping
    matches are all reported.
    """
    words = tx.tokens_or_empty(F.lit(phrase))
    p = F.size(words)
    # Tokenize once into a column; the regex is not repeated per reference.
    toks = lines.select(*LINE_KEY, tx.tokens("line").alias("_t"))
    t = F.col("_t")
    starts = F.filter(F.sequence(F.lit(0), F.size(t) - p),
                      lambda i: F.slice(t, i + 1, p) == words)
    return (toks.filter((p >= 1) & F.array_contains(t, words.getItem(0)) & (F.size(t) >= p))
            .select(*LINE_KEY, F.explode(starts).alias("pos")))


def keyword_first_occurrence(lines: DataFrame) -> DataFrame:
    """For each term, the earliest written line holding it (ties by file, then offset)."""
    per_line = lines.select(*LINE_KEY, "written_at",
                            F.explode(F.array_distinct(tx.tokens("line"))).alias("term"))
    first = per_line.groupBy("term").agg(
        F.min(F.struct("written_at", "file_name", "byte_offset")).alias("f"))
    return first.select("term", F.col("f.written_at").alias("first_written_at"),
                        F.col("f.file_name").alias("file_name"),
                        F.col("f.byte_offset").alias("byte_offset"))


def file_stats(lines: DataFrame) -> DataFrame:
    """Per-file profile of lines, blanks, bytes, tokens and written-time range."""
    toks = F.coalesce(F.size(tx.tokens("line")), F.lit(0))
    base = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("line").isNull(), 1)).alias("null_lines"),
        F.count(F.when(F.col("line").isNotNull() & (tx.trim_blanks("line") == ""), 1)).alias("blank_lines"),
        F.sum(F.coalesce(tx.utf8_length("line") + 1, F.lit(1))).cast("long").alias("bytes"),
        F.sum(toks).cast("long").alias("tokens"),
        F.min("written_at").alias("first_written_at"),
        F.max("written_at").alias("last_written_at"))
    terms = (tokenize(lines).select("file_name", "term").distinct()
             .groupBy("file_name").agg(F.count(F.lit(1)).alias("distinct_terms")))
    return (base.join(terms, "file_name", "left")
            .select("file_name", "lines", "null_lines", "blank_lines", "bytes", "tokens",
                    F.coalesce("distinct_terms", F.lit(0)).cast("long").alias("distinct_terms"),
                    "first_written_at", "last_written_at"))


def late_lines(arrivals: DataFrame, late_after_seconds: int = 24 * 3600) -> DataFrame:
    """Per file: lines, late lines, re-delivered lines and the largest delay.

    A line is late when its first arrival is more than ``late_after_seconds`` after it
    was written; it is re-delivered when it arrived two or more times.
    """
    delay_us = F.unix_micros("first_ingested_at") - F.unix_micros("written_at")
    return arrivals.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(delay_us > F.lit(late_after_seconds * 1_000_000), 1)).alias("late_lines"),
        F.count(F.when(F.col("copies") >= 2, 1)).alias("redelivered_lines"),
        F.max(F.floor(delay_us / F.lit(1_000_000))).cast("long").alias("max_delay_seconds"))


def assemble_files(lines: DataFrame) -> DataFrame:
    """Each file's content rebuilt from its lines in offset order: ``file_name, lines, content``.

    A NULL line is rebuilt as an empty line, so line numbers stay aligned.
    """
    per_file = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sort_array(F.collect_list(F.struct("byte_offset", F.coalesce("line", F.lit(""))
                                             .alias("line")))).alias("_ordered"))
    return per_file.select("file_name", "lines",
                           F.concat_ws("\n", F.transform("_ordered", lambda s: s["line"])).alias("content"))


def duplicate_files(lines: DataFrame) -> DataFrame:
    """Files whose whole line sequence equals another file's: ``file_name, canonical``.

    Each file gets an order-sensitive fingerprint (line count and XORs of two hashes
    of ``(line number, line)``), computed with partial aggregation. Files sharing a
    fingerprint are then compared line by line against the lowest-named one, so a hash
    collision can never report a false duplicate.
    """
    numbered = running_offsets(lines.withColumn("_one", F.lit(1)), "_one", out="idx").drop("_one")
    numbered = numbered.select("file_name", "idx", "line")
    h_in = [F.col("idx"), F.col("line"), F.col("line").isNull()]
    prints = numbered.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("_n"),
        F.bit_xor(F.xxhash64(*h_in)).alias("_h1"),
        F.bit_xor(F.hash(*h_in).cast("long")).alias("_h2"))
    groups = prints.groupBy("_n", "_h1", "_h2").agg(
        F.min("file_name").alias("canonical"), F.count(F.lit(1)).alias("_members"))
    candidates = (prints.join(groups.filter(F.col("_members") >= 2), ["_n", "_h1", "_h2"])
                  .select("file_name", "canonical"))
    members = candidates.filter(F.col("file_name") != F.col("canonical"))
    canon_lines = numbered.select(F.col("file_name").alias("canonical"), "idx",
                                  F.col("line").alias("_canon_line"))
    checked = (numbered.join(members, "file_name")
               .join(canon_lines, ["canonical", "idx"])
               .groupBy("file_name", "canonical")
               .agg(F.min(F.col("line").eqNullSafe(F.col("_canon_line"))).alias("_same")))
    verified = checked.filter("_same").select("file_name", "canonical")
    canon_rows = verified.select(F.col("canonical").alias("file_name"), "canonical").distinct()
    return verified.unionByName(canon_rows)
