"""Prepare the documents of a data folder for training a language model.

Each stage works on all documents that the one before it kept, and is written as Parquet
before the next one starts. A run that stops can go on from the last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.common import in_fold, read_table, saved, tokenizer_file
from sparkmine.llm.decontaminate import find_benchmark
from sparkmine.llm.line_dedup import dedup_lines
from sparkmine.llm.pieces import encode_checked
from sparkmine.llm.simhash import near_duplicates
from sparkmine.llm.toxicity import THRESHOLD, fit_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity grammar does not reject. It is fitted to the labels of
    three quarters of the documents."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels").where(~in_fold("doc_id", 4, 2)))
    return docs.where(model.score(F.col("text")) < THRESHOLD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that an earlier document has. A document that loses lines and
    has no text left goes; others stay, also if they were empty before."""
    removed = "removed_lines"
    while removed in docs.columns:
        removed += "_"
    cleaned = dedup_lines(docs, removed=removed)
    changed = F.col(removed) > 0
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return cleaned.where(~(changed & ~F.col("text").rlike(r"\S"))).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group. Rows without an id stay."""
    first = near_duplicates(docs).select(F.col("component_id").alias("doc_id")).distinct()
    return docs.join(first, "doc_id", "left_semi").select(docs.columns).unionByName(docs.where("doc_id is null"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    found = find_benchmark(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where(F.size("hits.starts") == 0).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as piece ids, checked to decode to their texts."""
    return encode_checked(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), "pipeline-" + name.replace(" ", "-"))
    return docs
