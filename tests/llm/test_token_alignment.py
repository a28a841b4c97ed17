import os
import random
from collections import Counter
from hashlib import sha256

import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkmine.llm import token_alignment as ta
from sparkmine.llm.common import tokenizer_file

A, B = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")


def plain(docs):
    """Whole texts through both libraries, and every link in one dictionary."""
    a_side, b_side = Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B)
    a_side.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    rows, pairs = [], Counter()
    for doc_id, text in docs:
        a = a_side.encode(" " + text, add_special_tokens=False) if text else None
        a_ids, b_ids = (a.ids, b_side.encode(text)) if text else ([], [])
        a_bytes = [bytes(map(byte_of.__getitem__, t)) for t in a.tokens] if text else []
        b_bytes = [bytes([int(p[3:5], 16)]) if b_side.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b_ids, map(b_side.id_to_piece, b_ids), strict=True)]
        if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + (text or "")).encode():
            a_ids, b_ids, a_bytes, b_bytes = [], [], [], []
        owner = [[n for n, part in enumerate(parts) for _ in part] for parts in (a_bytes, b_bytes)]
        links = sorted(set(zip(*owner, strict=True)))
        ends = [set(sum(map(len, parts[:n + 1])) for n in range(len(parts))) if len(parts) < 3000 else None for parts in (a_bytes, b_bytes)]
        groups, seen, a_group, b_group = [], 0, [], []
        b_left = list(zip(b_ids, b_bytes, strict=True))
        b_seen = 0
        for i, part in zip(a_ids, a_bytes, strict=True):
            seen += len(part)
            a_group.append(str(i))
            while b_left and b_seen + len(b_left[0][1]) <= seen:
                b_seen += len(b_left[0][1])
                b_group.append(str(b_left.pop(0)[0]))
            if seen == b_seen:
                groups.append(f"{','.join(a_group)}|{','.join(b_group)}")
                a_group, b_group = [], []
        assert ends[0] is None or ends[1] is None or len(groups) == len(ends[0] & ends[1])
        linked = [(a_ids[i], b_ids[j]) for i, j in links]
        pairs.update(set(linked))
        rows.append((doc_id, a_ids, b_ids, groups, linked))
    best = {}
    for (a, _), n in pairs.items():
        best[a] = max(n, best.get(a, 0))
    return [(i, len(a), len(b), len(groups), len(linked), sum(pairs[p] == best[p[0]] for p in linked), sum(pairs[p] for p in linked),
             sha256(";".join(groups).encode()).hexdigest() if groups else "") for i, a, b, groups, linked in rows], pairs


COLUMNS = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def agree(scored, digest, want):
    assert sorted(map(tuple, scored.select(*COLUMNS, digest).collect()), key=repr) == sorted(want, key=repr)


def test_given_table(spark, sf001):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    agree(ta.aligned_documents(spark, sf001), "groups_sha256", plain(docs)[0])


def test_odd_texts_in_many_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(ta, "FAN_IN", 2)
    rnd = random.Random(3)
    some = ["a", "Hello", "naïve", "日本語", " ", "  ", "\n", "\t", "\r\n", "\x1c", "\x00", "\xa0", "it's", "1234", "...", "</s>", "<|endoftext|>", "🙂", "ﬁ", "supercalifragilistic"]
    docs = [(i, rnd.choice(["", " "]).join(rnd.choices(some, k=rnd.randrange(12)))) for i in range(400)]
    docs += [(1, None), (1, ""), (None, " "), (2, "a ▁ b"), (2, "same text"), (2, "same text"), (-1, "x" * 30_000), (-2, "no end " * 5000)]
    want, pairs = plain(docs)
    df = spark.createDataFrame(docs, "doc_id long, text string").withColumns({c: F.lit("clash") for c in ("block", "part", "place")})
    scored, counts = ta.align_documents(df.repartition(3), A, B, block_chars=200)
    agree(scored, "groups", want)
    assert {(r.a_id, r.b_id): r.documents for r in counts.collect()} == pairs
    scored, counts = ta.align_documents(df.where("false"), A, B)
    assert scored.count() == counts.count() == 0
