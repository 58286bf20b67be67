from __future__ import annotations

import pytest

from affinity import jobs


def test_friend_job_files(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    (src / "a.txt").write_text("1\t2,3\n2\t1,4,9\n3\t1,4,10\n")
    (src / "b.txt").write_text("4\t2,3\n9\t2\n10\t3\n20\t21\n21\t20\n\nbroken\n")
    jobs.friend_job(spark, str(src), str(tmp_path / "out"))
    lines = sorted(r.value for r in spark.read.text(str(tmp_path / "out")).collect())
    assert "1\t\t4 9 10 " in lines and len(lines) == 6
    jobs.friend_job(spark, str(src), str(tmp_path / "heap"), "known")
    heap = {r.value.split("\t")[0]: r.value for r in spark.read.text(str(tmp_path / "heap")).collect()}
    assert heap["1"] == "1\t4 9 10 3 2 " and heap["20"] == "20\t21 "
    with pytest.raises(Exception):
        jobs.friend_job(spark, str(src), str(tmp_path / "out"))


def test_basket_job_files(spark, tmp_path):
    src = tmp_path / "baskets.txt"
    src.write_text("a b c\na b c d\nb a\na c\nb d\ne\n")
    out = [str(tmp_path / n) for n in ("counts", "pairs", "triples")]
    jobs.basket_job(spark, str(src), *out, min_support=2)
    assert [r.value for r in spark.read.text(out[0]).collect()][0] == "a\t4"
    assert [r.value for r in spark.read.text(out[2]).collect()][:1] == ["(b,c)->a\t1.0"]
    pairs = [r.value for r in spark.read.text(out[1]).collect()]
    assert pairs[:2] == ["c -> a\t1.0", "d -> b\t1.0"] and len(pairs) == 8
