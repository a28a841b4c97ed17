"""Exact token counts of documents without encoding every document.

A document is a sequence of pre-tokens that no vocabulary piece crosses, so its count is
the sum of theirs. The pieces of each different pre-token are counted once in the whole
corpus. The counts are joined to how often each document uses the pre-token, and summed.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.llm.common import batch_udf, read_bytes, read_table, tokenizer_file
from sparkmine.llm.pieces import SPACE, Vocabulary
from sparkmine.llm.word_sums import by_word, sum_by_document, word_blocks

CONTEXT_LIMIT = 4096


def piece_counts(model: bytes):
    """Pieces of each pre-token, for rows sorted by pre-token: each is counted once."""

    def make():
        import sentencepiece

        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        # A line feed never joins its neighbours, so what follows it is encoded as inside a text.
        before = len(sp.encode("\n"))
        last: tuple = (None, 0)

        def apply(batch: pa.Array) -> pa.Array:
            nonlocal last
            words = batch.to_pylist()
            new = [w for w in dict.fromkeys(words) if w is not None and w != last[0]]
            count = dict(zip(new, (len(ids) - before for ids in sp.encode([f"\n{w.decode()}" for w in new], num_threads=1)), strict=True))
            count[last[0]] = last[1]
            last = words[-1], count.get(words[-1], 0)
            return pa.array([None if w is None else count[w] for w in words], pa.int64())

        return apply

    return batch_udf(make, "bigint")


def count_tokens(docs: DataFrame, model: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every document, as the SentencePiece library counts
    them, without begin and end tokens. Null texts count as empty. ``docs`` has to come
    from files (see :func:`~sparkmine.llm.word_sums.word_blocks`)."""
    proto = read_bytes(model)

    def make_split():
        find = Vocabulary(proto).units.findall

        def split(text):
            if not text:
                return [], 0
            return find(" " + text.replace(SPACE, " ")), len(text.encode())  # the library reads the mark as a space

        return split

    counted = by_word(word_blocks(docs, make_split, key, text)).sortWithinPartitions("word").withColumn("n_tokens", piece_counts(proto)("word"))
    return sum_by_document(counted, ["n_tokens"]).select(
        "doc_id", F.col("extra").cast("long").alias("n_bytes"), F.col("n_tokens").cast("long"))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document and whether they exceed a context of 4096."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model", tokenizer_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_LIMIT)
