"""Corpus jobs: inverted indexes, keyword lists, line deduplication and search.

The corpus is ``corpus_lines``: lines of text files as they arrive, possibly
re-delivered or repeated. Every job first reduces it to one row per
``(file_name, byte_offset)``, then tokenizes: lower-cased runs of Unicode letters,
marks and numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.functions.text import tokens_or_empty
from sparkmine.operators import lines as ln
from sparkmine.operators import sketches
from sparkmine.operators import text as tx
from sparkmine.operators.index_segments import add_segment, read_index
from sparkmine.operators.ordering import write_sorted_large_rows
from sparkmine.operators.set_similarity import similar_sets
from sparkmine.operators.similarity import similar_documents
from sparkmine.plans.common import read_back, run_dir
from sparkmine.session import shuffles_freed, table_path
from sparkmine.sources import schemas
from sparkmine.sources.io import read_lines, read_named, read_table, write_table
from sparkmine.streaming import tables

# Parameters of the example searches run by the named queries.
BOOLEAN_ALL_OF = ("taethpasel", "saeth")
BOOLEAN_NONE_OF = ("hilostjoix",)
PHRASE = "taethpasel tumka"
SEARCH_QUERY = "rosvin tumka pavoros"
INDEX_PARTS = 8
SIMILAR_FILES = 5
LINE_SIMILARITY = 0.8


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "corpus_lines")


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ln.distinct_lines(corpus(spark, data_dir))


def tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.tokenize(lines(spark, data_dir))


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.term_frequency(tokens(spark, data_dir))


def build_inverted_index(spark: SparkSession, input_path: str, output_path: str) -> str:
    """Job: read corpus line files, build the inverted index and write it.

    Re-delivered and repeated lines are collapsed first; any earlier output at
    ``output_path`` is replaced.
    """
    src = read_table(spark, input_path, schema=schemas.CORPUS_LINES)
    index = tx.inverted_index(tx.term_frequency(tx.tokenize(ln.distinct_lines(src))))
    return write_table(index, output_path, mode="overwrite")


def build_keyword_list(spark: SparkSession, input_path: str, output_path: str) -> str:
    """Job: write every keyword of the corpus once."""
    src = read_table(spark, input_path, schema=schemas.CORPUS_LINES)
    return write_table(tx.keyword_dedup(tx.tokenize(ln.distinct_lines(src))), output_path,
                       mode="overwrite")


def write_distinct_lines(spark: SparkSession, input_path: str, output_path: str) -> str:
    """Job: write each distinct trimmed line once with its number of occurrences."""
    src = read_table(spark, input_path, schema=schemas.CORPUS_LINES)
    return write_table(tx.dedup_lines(ln.distinct_lines(src)), output_path, mode="overwrite")


def ingest_corpus_lines(spark: SparkSession, input_path: str, output_path: str,
                        quarantine_path: str) -> str:
    """Job: collapse re-deliveries into one row per line and set aside unusable rows.

    Rows whose line is NULL go to ``quarantine_path`` with the reason; every other
    line is written once with its first arrival time and number of copies.
    """
    src = read_table(spark, input_path, schema=schemas.CORPUS_LINES)
    (src.filter(F.col("line").isNull()).withColumn("reason", F.lit("null line"))
     .write.mode("overwrite").parquet(quarantine_path))
    clean = ln.line_arrivals(src.filter(F.col("line").isNotNull()))
    return write_table(clean.select("file_name", "byte_offset", "line", "written_at",
                                    "first_ingested_at", "copies"), output_path, mode="overwrite")


def export_sorted_index(spark: SparkSession, input_path: str, output_path: str,
                        parts: int = INDEX_PARTS) -> str:
    """Job: write the inverted index as ``parts`` term-ordered, range-partitioned files.

    Each file is sorted and every term of file i sorts before every term of file
    i + 1, so lookups and merges can stream the files in name order.
    """
    src = read_table(spark, input_path, schema=schemas.CORPUS_LINES)
    index = tx.inverted_index(tx.term_frequency(tx.tokenize(ln.distinct_lines(src))))
    return write_sorted_large_rows(index, output_path, [F.col("term").asc()], parts)


def find_similar_files(spark: SparkSession, input_path: str, output_path: str, k: int = SIMILAR_FILES) -> str:
    """Job: write, for each file, the ``k`` files most like it by tf-idf cosine similarity."""
    src = read_table(spark, input_path, schema=schemas.CORPUS_LINES)
    n_files = ln.file_names(src).select(F.count(F.lit(1))).scalar()
    weights = tx.tf_idf(tx.term_frequency(tx.tokenize(ln.distinct_lines(src))), n_files)
    found = similar_documents(weights, k)
    return write_table(found.select(F.col("doc").alias("file_name"), "rank", F.col("other").alias("similar_file"), "similarity"), output_path, mode="overwrite")


def ingest_text_files(spark: SparkSession, input_path: str, output_path: str) -> str:
    """Job: read text files of any size, in folders named ``file_name=...``, into a table of
    lines with their byte positions."""
    found = read_lines(spark, input_path, "file_name string")
    return write_table(found.select("file_name", "byte_offset", "line"), output_path, mode="overwrite")


def find_similar_lines(spark: SparkSession, input_path: str, output_path: str, threshold: float = LINE_SIMILARITY) -> str:
    """Job: write the pairs of lines that share most of their words.

    Of the lines with the same set of words, the first by file and offset stands for all:
    the others are paired with it, with similarity 1, and only first lines are compared with
    each other. So copies add one pair each, and every similar pair can be read off.
    """
    words = F.array_sort(F.array_distinct(tokens_or_empty("line")))
    same = ["h1", "h2"]  # together they tell word sets apart
    with shuffles_freed(spark):
        (ln.distinct_lines(read_table(spark, input_path, schema=schemas.CORPUS_LINES), extra=()).select(F.struct(*ln.LINE_KEY).alias("at"), words.alias("words"))
         .where(F.size("words") > 0).withColumns({"h1": F.xxhash64("words"), "h2": F.xxhash64(F.lit(1), "words")}).write.parquet(f"{output_path}/lines"))
        src = spark.read.parquet(f"{output_path}/lines")
        (src.groupBy(*same).agg(F.min(F.struct("at", "words")).alias("first"), F.count("*").alias("lines"))
         .select(*same, "lines", F.col("first.at").alias("first"), F.col("first.words").alias("words"), F.monotonically_increasing_id().alias("id"))
         .write.parquet(f"{output_path}/sets"))
    sets = spark.read.parquet(f"{output_path}/sets")
    copies = (src.select("at", *same).join(sets.where("lines > 1").select(*same, "first"), same)
              .where("at != first").select("first", F.col("at").alias("second"), F.lit(1.0).alias("similarity")))
    firsts = sets.select("id", "first")
    pairs = (similar_sets(sets.select("id", "words"), threshold).join(firsts, "id")
             .join(firsts.toDF("other", "second"), "other")
             .select(F.least("first", "second").alias("first"), F.greatest("first", "second").alias("second"), "similarity"))
    found = copies.unionByName(pairs).select("first.file_name", "first.byte_offset", F.col("second.file_name").alias("other_file_name"),
                                             F.col("second.byte_offset").alias("other_byte_offset"), "similarity")
    return write_table(found, f"{output_path}/pairs", mode="overwrite")


# ---- named queries -------------------------------------------------------------

def tokenize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token of every distinct line with its position in the line."""
    return tokens(spark, data_dir).select("file_name", "byte_offset", "pos", "term")


def term_frequency_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return term_frequency(spark, data_dir).select("term", "file_name", "tf")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.word_count(tokens(spark, data_dir))


def inverted_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the inverted index, then read the written index back."""
    out = run_dir(spark, "inverted-index")
    return read_back(spark, build_inverted_index(spark, table_path(data_dir, "corpus_lines"), out))


def keyword_dedup_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "keywords")
    return read_back(spark, build_keyword_list(spark, table_path(data_dir, "corpus_lines"), out))


def dedup_data_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "distinct-lines")
    return read_back(spark, write_distinct_lines(spark, table_path(data_dir, "corpus_lines"), out))


def corpus_lines_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "corpus-clean")
    path = ingest_corpus_lines(spark, table_path(data_dir, "corpus_lines"), f"{out}/lines",
                               f"{out}/quarantine")
    return read_back(spark, path)


def sorted_index_export(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_dir(spark, "sorted-index")
    path = export_sorted_index(spark, table_path(data_dir, "corpus_lines"), out)
    return read_back(spark, path).select("position", "term", "doc_freq", "total_tf")


def positional_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.positional_index(lines(spark, data_dir))


def keyword_dedup_per_line(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.keyword_dedup_per_line(lines(spark, data_dir))


def keyword_dedup_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    c = corpus(spark, data_dir)
    return tx.keyword_dedup_per_file(ln.distinct_lines(c), ln.file_names(c))


def dedup_files_by_keyword_set(spark: SparkSession, data_dir: str) -> DataFrame:
    c = corpus(spark, data_dir)
    return tx.dedup_by_keyword_set(ln.distinct_lines(c), ln.file_names(c))


def stopword_filtered_index(spark: SparkSession, data_dir: str) -> DataFrame:
    stop = read_named(spark, data_dir, "stop_words")
    return tx.inverted_index(tx.term_frequency(tx.drop_stopwords(tokens(spark, data_dir), stop)))


def tf_idf_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    c = corpus(spark, data_dir)
    n_files = ln.file_names(c).select(F.count(F.lit(1))).scalar()
    return tx.tf_idf(tx.term_frequency(tx.tokenize(ln.distinct_lines(c))), n_files)


def ranked_search_tfidf(spark: SparkSession, data_dir: str, query: str = SEARCH_QUERY) -> DataFrame:
    return tx.rank_files(tf_idf_per_file(spark, data_dir), query)


def similar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five files most like each file in wording."""
    return read_back(spark, find_similar_files(spark, table_path(data_dir, "corpus_lines"), run_dir(spark, "similar-files")))


def near_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of lines that share most of their words."""
    return read_back(spark, find_similar_lines(spark, table_path(data_dir, "corpus_lines"), run_dir(spark, "similar-lines")))


def top_terms_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.top_terms_per_file(term_frequency(spark, data_dir))


def term_doc_freq_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many terms occur in exactly d files, for every d."""
    df = term_frequency(spark, data_dir).groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq"))
    return df.groupBy("doc_freq").agg(F.count(F.lit(1)).alias("terms"))


def boolean_index_search(spark: SparkSession, data_dir: str,
                         all_of=BOOLEAN_ALL_OF, none_of=BOOLEAN_NONE_OF) -> DataFrame:
    return tx.boolean_search(term_frequency(spark, data_dir), all_of, none_of)


def phrase_search(spark: SparkSession, data_dir: str, phrase: str = PHRASE) -> DataFrame:
    return tx.phrase_search(lines(spark, data_dir), phrase)


def han_character_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.han_character_index(lines(spark, data_dir))


def keyword_first_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.keyword_first_occurrence(lines(spark, data_dir))


def duplicate_files_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.duplicate_files(lines(spark, data_dir))


def assemble_files_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.assemble_files(lines(spark, data_dir))


def corpus_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.file_stats(lines(spark, data_dir))


def late_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.late_lines(ln.line_arrivals(corpus(spark, data_dir)))


def approx_distinct_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct keywords in one pass without a shuffle of terms.

    HyperLogLog ignores repeats, so re-delivered lines need not be removed first.
    """
    toks = tx.tokenize(corpus(spark, data_dir))
    return sketches.approx_distinct(toks, "term").select("estimate")


def approx_heavy_hitter_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.heavy_hitters(tokens(spark, data_dir), "term", support=0.01, error=0.001)


# ---- incremental index maintenance ---------------------------------------------

MERGE_CUTOFF = "2026-04-01T00:00:00Z"


def index_new_lines(spark: SparkSession, index_path: str, arrived: DataFrame, batch_id: int) -> None:
    """Job: add a batch of arriving lines to the segmented index at ``index_path``.

    Lines that an earlier batch indexed are skipped, however often they are re-delivered.
    A line that came without its text is indexed once a copy with the text arrives. Only
    the counts and keys of new lines are written. Running a batch again replaces what it
    wrote; the same lines under a later ``batch_id`` change nothing.
    """
    arrived = arrived.where(F.col("line").isNotNull())
    keys = f"{index_path}/lines"
    seen = tables.read_appended(spark, keys, before_batch=batch_id)

    def unseen(rows: DataFrame) -> DataFrame:
        return rows if seen is None else rows.join(seen.select(*ln.LINE_KEY), ln.LINE_KEY, "left_anti")

    add_segment(tx.term_frequency(tx.tokenize(unseen(ln.distinct_lines(arrived)))), index_path, batch_id)
    tables.append_batch(unseen(arrived.select(*ln.LINE_KEY).distinct()), keys, batch_id)


def inverted_index_merge_new_lines(spark: SparkSession, data_dir: str, cutoff: str = MERGE_CUTOFF) -> DataFrame:
    """Index the lines that arrived before ``cutoff``, add the later ones, then deliver
    those once more; the index equals a full rebuild."""
    index = run_dir(spark, "index-merge")
    c = corpus(spark, data_dir)
    early = F.col("ingested_at") < F.lit(cutoff).cast("timestamp")
    for batch_id, arrived in enumerate((c.where(early), c.where(~early), c.where(~early))):
        index_new_lines(spark, index, arrived, batch_id)
    return read_index(spark, index)


# ---- lookups against the sorted export ------------------------------------------

LOOKUP_TERMS = ("taethpasel", "saeth", "hilostjoix", "vinostrosren", "no-such-term")


def lookup_terms(spark: SparkSession, index_path: str, terms) -> DataFrame:
    """Posting lists of ``terms`` read from a term-sorted index export.

    The equality filter on ``term`` is pushed into the Parquet scan; because each
    part file holds one sorted term range, row-group statistics let the reader skip
    every part whose range cannot contain a wanted term.
    """
    wanted = sorted({t.lower() for t in terms})
    return (spark.read.parquet(index_path).filter(F.col("term").isin(wanted))
            .select("term", "doc_freq", "total_tf", "postings"))


def index_term_lookup(spark: SparkSession, data_dir: str, terms=LOOKUP_TERMS) -> DataFrame:
    """Export the index in term order, then look a few terms up in it."""
    out = run_dir(spark, "sorted-index")
    return lookup_terms(spark, export_sorted_index(spark, table_path(data_dir, "corpus_lines"), out), terms)
