import os
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sparkmine.llm import line_dedup as ld


def edits(x, y):
    """Levenshtein distance of two word lists, by the full table."""
    row = list(range(len(y) + 1))
    for i, a in enumerate(x, 1):
        row, last = [i], row
        for j, b in enumerate(y, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
    return row[-1]


def check(docs, got):
    """Compare every line with all others: equal ones stay once, and a line that went
    although it came first is one edit away from an earlier line that stays."""
    order, kept = {}, set()
    for doc, text in docs:
        for no, line in enumerate((text or "").split("\n")):
            words = tuple(line.split())
            if words:
                place = (doc is None, doc or 0, no)
                order[words] = min(order.get(words, place), place)
    for _, _, text in got:
        kept.update(tuple(line.split()) for line in (text or "").split("\n") if line.split())

    def near(w):
        return (v for v in kept if order[v] < order[w] and min(len(v), len(w)) >= ld.MIN_WORDS and abs(len(w) - len(v)) < 2 and edits(w, v) == 1)

    assert all(any(near(w)) for w in order.keys() - kept)
    # Nearly all near lines go; a few stay if their earliest partner went in a later round.
    assert sum(any(near(w)) for w in kept) <= len(kept) // 20
    out = []
    for doc, text in docs:
        left = [line for no, line in enumerate((text or "").split("\n"))
                if not (w := tuple(line.split())) or w in kept and order[w] == (doc is None, doc or 0, no)]
        n = len((text or "").split("\n")) - len(left)
        out.append((doc, n, "\n".join(left) if n else text))
    assert sorted(got, key=repr) == sorted(out, key=repr)


def test_one_edit_apart_matches_the_full_table():
    rng = np.random.default_rng(1)
    lines = ["".join(rng.choice(list("ab"), rng.integers(1, 6))) for _ in range(60)]
    for a, b in combinations(set(lines), 2):
        assert ld.one_edit_apart(" ".join(a), " ".join(b)) == (edits(a, b) == 1)


@pytest.mark.parametrize("bits", [1 << 28, 1 << 16])
def test_random_lines(spark, monkeypatch, bits):
    monkeypatch.setattr(ld, "MAX_FILTER_BITS", bits)
    rng = np.random.default_rng(2)
    lines = [" ".join(rng.choice(list("abc"), rng.integers(3, 9))) for _ in range(500)]
    docs = [(int(i), "\n".join(lines[5 * i:5 * i + 5])) for i in rng.permutation(100)]
    docs += [(7, docs[0][1]), (None, lines[3] + "\n" + lines[4]), (None, "only here and nowhere else"), (500, None), (501, ""), (502, "\n \n"),
             (503, "once " * 40_000), (504, "once " * 40_001), (505, "  spaced   out \t words in\ta line\nspaced out words in a line")]
    df = spark.createDataFrame(docs, "doc_id long, text string").withColumns({c: F.lit("clash") for c in ("removed_lines", "doc", "mark", "gone", "_doc", "row", "hit")}).repartition(5)
    long = {503, 504}
    got = [(r.doc_id, r.removed_lines, r.text) for r in ld.dedup_lines(df).collect()]
    check([d for d in docs if d[0] not in long], [g for g in got if g[0] not in long])
    assert sorted((d, n) for d, n, _ in got if d in long) == [(503, 0), (504, 1)]
    assert ld.dedup_lines(df.where("false")).count() == 0


def test_given_table(spark, data_root):
    path = os.path.join(data_root, "odd")
    texts = {r["doc_id"]: r["text"] for r in pq.read_table(f"{path}/documents.parquet").to_pylist()}
    seen = set()
    for row in sorted(ld.documents_without_repeated_lines(spark, path).collect()):
        whole, left = (texts[row.doc_id] or "").split("\n"), (row.text or "").split("\n")
        lost = len(whole) - (len(left) if row.text or not row.removed_lines else min(len(left), len(whole) - row.removed_lines))
        assert lost == row.removed_lines
        for line in (" ".join(x.split()) for x in left if x.split()):
            assert line not in seen
            seen.add(line)


def test_short_lines_go_only_if_equal(spark):
    docs = [(1, "All rights reserved.\n\n漢字かな交じりの長い行"), (2, "All  rights reserved.\n\nAll rights waived."), (3, "漢字かな交じりの長い行\nnew")]
    got = ld.dedup_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.removed_lines, r.text) for r in got) == [(1, 0, docs[0][1]), (2, 1, "\nAll rights waived."), (3, 1, "new")]


def test_a_chain_of_changes_keeps_its_texts(spark):
    lines = [" ".join([*"vwxyz"[:n], *"abcde"[n:]]) for n in range(6)]  # made-up lines; the last shares no word with the first
    got = ld.dedup_lines(spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "doc_id long, text string")).collect()
    assert [r.doc_id for r in sorted(got) if r.text] == [0, 2, 4]


@pytest.mark.parametrize("ids,kind", [([-5, 0, 7, None], "bigint"), ([-(1 << 63), 0, (1 << 62), None], "decimal(38,0)")])
def test_places_are_small_numbers_if_the_ids_allow_it(spark, ids, kind):
    rows = [(ld.LAST_ID if i is None else i, no) for i in ids for no in (0, 3, 1000)]
    lines = spark.createDataFrame(rows, "doc long, no int")
    placed = lines.withColumn("place", ld.line_places(lines))
    assert dict(placed.dtypes)["place"] == kind
    assert [(r.doc, r.no) for r in placed.orderBy("place").collect()] == rows
    assert placed.select("place").distinct().count() == len(rows)


def test_variants_of_one_line_only_are_left_out(spark, monkeypatch):
    passed, make = [], ld.hash_filter
    monkeypatch.setattr(ld, "hash_filter", lambda keys: passed.append(keys.count()) or make(keys))
    lines = ["one two three four five six", "one two three four five 6", "seven eight nine ten eleven twelve"]
    df = spark.createDataFrame([("a", i, i, line) for i, line in enumerate(lines)], "h1 string, h2 long, place long, line string")
    assert [(r.h2, r.e2) for r in ld.near_pairs(df).collect()] == [(1, 0)]
    assert passed and passed[0] <= 2
