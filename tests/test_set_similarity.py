import random

import pyarrow.parquet as pq
import pytest
from sparkmine.plans import text


@pytest.mark.parametrize("folder", ["odd"])
def test_lines_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sets = {}
    for r in text.tokens(spark, data_dir).collect():
        sets.setdefault((r.file_name, r.byte_offset), set()).add(r.term)
    first = {}
    for at in sorted(sets):
        first.setdefault(frozenset(sets[at]), at)
    want = {(first[frozenset(s)], at): 1.0 for at, s in sets.items() if first[frozenset(s)] != at}
    by_size = sorted(first.items(), key=lambda item: len(item[0]))
    for i, (a, at) in enumerate(by_size):
        for b, other in by_size[i + 1:]:
            if len(a) < 0.8 * len(b):
                break
            shared = len(a & b)
            if shared / (len(a) + len(b) - shared) >= 0.8:
                want[min(at, other), max(at, other)] = shared / (len(a) + len(b) - shared)
    rows = text.near_duplicate_lines(spark, data_dir).collect()
    assert len(rows) == len(want)
    assert {((r.file_name, r.byte_offset), (r.other_file_name, r.other_byte_offset)): r.similarity for r in rows} == want
