from __future__ import annotations

from conftest import rows

from affinity.sources import adjacency, baskets


def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "line string")


def test_adjacency_dirty_lines(spark):
    raw = ["7", "7\t", "1,2,3", "", " ", "x\t1", "5  6,x,7,", "8\t9 10"]
    got = rows(adjacency.parse_adjacency(lines(spark, raw)))
    assert got == [(5, (6, 7)), (8, (9,))]


def test_adjacency_ids(spark):
    raw = ["+4\t-3,+2,007,1.5e3,12a,,n/a,99999999999999999999,9223372036854775807\r"]
    got = rows(adjacency.parse_adjacency(lines(spark, raw)))
    assert got == [(4, (-3, 2, 7, 9223372036854775807))]


def test_adjacency_keeps_repeats_and_lines(spark):
    raw = ["1\t2,2,3", "1\t2,2,3", "1\t4 extra"]
    got = rows(adjacency.parse_adjacency(lines(spark, raw)))
    assert got == [(1, (2, 2, 3)), (1, (2, 2, 3)), (1, (4,))]


def test_non_ascii_space_is_part_of_a_field(spark):
    raw = ["1 \t2,3", "4\t5, 6"]
    got = rows(adjacency.parse_adjacency(lines(spark, raw)))
    assert got == [(4, (5,))]


def test_adjacency_quarantine_reasons(spark):
    raw = ["", "  ", "123", "123\t", "1,2,3", "x\t1", "5\tx,y", "5\t6,x,7,", "5\t6,7,", "5\t6,7"]
    got = rows(adjacency.adjacency_quarantine(lines(spark, raw)))
    assert got == sorted([("", "blank"), ("  ", "blank"), ("123", "one_field"), ("123\t", "one_field"),
                          ("1,2,3", "one_field"), ("x\t1", "bad_owner"), ("5\tx,y", "no_friends"),
                          ("5\t6,x,7,", "bad_id")], key=repr)


def test_baskets_dirty_lines(spark):
    raw = ["a\tb", " a  b ", "", "x,y z", "Milk milk\r", "\U0001F600 café"]
    got = rows(baskets.parse_baskets(lines(spark, raw)))
    assert got == sorted([(("a", "b"),), (("a", "b"),), (("x,y", "z"),), (("Milk", "milk"),),
                          (("\U0001F600", "café"),)], key=repr)


def test_text_files_round_trip(spark, tmp_path):
    path = tmp_path / "lists"
    path.mkdir()
    (path / "part-a.txt").write_text("1\t2,3\n2\t1\n")
    (path / "part-b.txt").write_text("\n3\t1,x\n")
    got = rows(adjacency.read_adjacency(spark, str(path)))
    assert got == [(1, (2, 3)), (2, (1,)), (3, (1,))]
    bpath = tmp_path / "baskets.txt"
    bpath.write_text("a b\n\nb c c\n")
    assert rows(baskets.read_baskets(spark, str(bpath))) == [(("a", "b"),), (("b", "c", "c"),)]
