"""Readers and writers of the delimited-text layouts, on small files built here."""

import os
from tessera.sources import files


def _write(path, text, encoding="utf-8"):
    with open(path, "w", encoding=encoding) as f:
        f.write(text)
    return str(path)


def test_read_ratings_separators_and_timestamps(spark, tmp_path):
    p = _write(tmp_path / "r.dat", "1::10::4::978300760\n2::10::3.5::978300761\n3::11::x::1\n4::12::::1\n")
    rows = sorted(tuple(r) for r in files.read_ratings(spark, p, "user item rating timestamp", "::").collect())
    assert [r[:3] for r in rows] == [("1", "10", 4.0), ("2", "10", 3.5)]
    assert rows[0][3].timestamp() == 978300760
    t = _write(tmp_path / "r.tsv", "u1\ti1\t5\nu2\ti1\t1\n")
    assert files.read_ratings(spark, t, sep="\t").count() == 2


def test_read_folds_tags_every_pair(spark, tmp_path):
    a = _write(tmp_path / "a.base", "1,1,5\n1,2,3\n")
    b = _write(tmp_path / "a.test", "2,1,4\n")
    got = sorted((r["fold"], r["role"], r["user_id"]) for r in files.read_folds(spark, [(a, b), (b, a)]).collect())
    assert got == [(0, "test", "2"), (0, "train", "1"), (0, "train", "1"), (1, "test", "1"), (1, "test", "1"),
                   (1, "train", "2")]


def test_read_names_exact_and_first_two(spark, tmp_path):
    # made-up names; the second line holds the separator inside the name
    p = _write(tmp_path / "names.txt", "1,Ann\n2,Smith, Jr\n  3,Bo  \nbad\n")
    got = sorted(tuple(r) for r in files.read_names(spark, p).collect())
    assert got == [("1", "Ann"), ("3", "Bo")]
    q = _write(tmp_path / "items.txt", "1|Café (1995)|01-Jan-1995||x\n2|Toy|y\n", encoding="iso-8859-1")
    got = sorted(tuple(r) for r in files.read_names(spark, q, sep="|", encoding="ISO-8859-1", exact=False).collect())
    assert got == [("1", "Café (1995)"), ("2", "Toy")]


def test_labeled_text_keeps_line_order_across_splits(spark, tmp_path):
    lines = [f"lab{i % 3}\ttitle number {i}" for i in range(3000)] + ["only_label", "\tno label"]
    p = _write(tmp_path / "t.tsv", "\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        assert spark.read.text(p).rdd.getNumPartitions() > 1
        df = files.read_labeled_text(spark, p)
        got = {r["line_no"]: (r["label"], r["title"]) for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(got) == 3002
    assert got[1] == ("lab0", "title number 0")
    assert got[2500] == ("lab0", "title number 2499")
    assert got[3001] == ("only_label", "")
    assert got[3002] == ("", "no label")


def test_write_delimited_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(1, "a,b", 2.5), (2, None, None)], "id int, name string, score double")
    out = str(tmp_path / "out")
    files.write_delimited(df, out, sep="\t")
    back = files.read_csv_table(spark, out, schema="id int, name string, score double", sep="\t")
    assert sorted(tuple(r) for r in back.collect()) == [(1, "a,b", 2.5), (2, None, None)]
    assert any(n.endswith(".csv") for n in os.listdir(out))
