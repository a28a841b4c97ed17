import pytest

from sparkmine.sources.io import read_lines

TEXTS = {"plain.txt": "one\ntwo\r\n\n  three \n", "open end.txt": "é漢\n\nlast", "lines.txt": "\n\n", "empty.txt": "", "a=b%2Fc.txt": "x" * 5000 + "\n" + "y\n" * 3000}


@pytest.mark.parametrize("split", ["64", "1000", "128m"])
def test_lines_do_not_depend_on_splits(spark, tmp_path, split):
    want = set()
    for name, text in TEXTS.items():
        (tmp_path / "day=1").mkdir(exist_ok=True)
        (tmp_path / "day=1" / name).write_bytes(text.encode())
        at = 0
        for line in text.removesuffix("\n").split("\n") if text else []:
            want.add((at, line))
            at += len(line.encode()) + 1
    keys = {"spark.sql.files.maxPartitionBytes": split, "spark.sql.files.openCostInBytes": "0"}
    before = {k: spark.conf.get(k) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    try:
        got = read_lines(spark, str(tmp_path), "day string").collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert {r.day for r in got} == {"1"}
    assert len(got) == sum(len(t.removesuffix("\n").split("\n")) for t in TEXTS.values() if t)
    assert {(r.byte_offset, r.line) for r in got} == want
