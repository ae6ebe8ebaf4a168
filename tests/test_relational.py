"""Generic operators: three-way join, occurrence numbers, first row per key."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.codes import canonical_key
from ledgerflow.operators.analysis import top_k_per_group
from ledgerflow.operators.relational import (
    first_row_per_key,
    join_null_safe,
    null_safe_split,
    occurrence_number,
    three_way_join,
)


def test_three_way_join_on_canonical_keys(spark):
    left = spark.createDataFrame([(1, 1), (2, 1), (3, 2), (4, None)], "l long, k long")
    right = spark.createDataFrame([(1, 1.0), (2, 1.0), (3, 3.0), (4, None)], "r long, k double")
    left = left.withColumn("k", canonical_key("k", T.LongType()))
    right = right.withColumn("k", canonical_key("k", T.DoubleType()))
    j = three_way_join(left, right, ["k"], ["k"])
    assert (j.left_only.count(), j.matched.count(), j.right_only.count()) == (2, 4, 2)
    assert "k_R" in j.matched.columns and j.right_only.columns == ["r", "k"]
    n = three_way_join(left, right, ["k"], ["k"], nulls_match=True)
    assert (n.left_only.count(), n.matched.count(), n.right_only.count()) == (1, 5, 1)


def test_three_way_join_rejects_unequal_keys(spark):
    df = spark.createDataFrame([(1,)], "k long")
    try:
        three_way_join(df, df, ["k"], [])
    except ValueError:
        return
    raise AssertionError("unequal key lists must fail")


def test_null_safe_split_partitions_rows(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, "b")], "i int, s string")
    yes, no = null_safe_split(df, F.col("s") == "a")
    assert sorted(r.i for r in yes.collect()) == [1] and sorted(r.i for r in no.collect()) == [2, 3]


def brute_force_occurrence(rows):
    """Reference numbering in plain Python: sort each group, count from zero."""
    groups = {}
    for r in rows:
        groups.setdefault((r["p"], r["e"]), []).append(r)
    out = {}
    for (p, e), rs in groups.items():
        rs.sort(key=lambda r: (r["rank"], r["row"], r["d"] is not None, r["d"] or ""))
        for i, r in enumerate(rs):
            out[r["id"]] = None if e is None else i
    return out


def test_occurrence_number_matches_brute_force_with_hot_group(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        hot = i % 3 == 0
        rows.append({
            "id": i,
            "p": None if i % 97 == 0 else rnd.choice(["2026-01", "2026-02"]),
            "e": None if i % 89 == 0 else (42 if hot else rnd.randint(1, 300)),
            "rank": rnd.randint(1, 6),
            "row": rnd.randint(0, 5000),
            "d": None if i % 5 == 0 else rnd.choice(["A", "B", "C"]),
        })
    schema = "id int, p string, e long, rank int, row long, d string"
    df = spark.createDataFrame([tuple(r.values()) for r in rows], schema)
    got = occurrence_number(df, ["p", "e"], "rank", "row", tie_break="d", null_gives_null=("e",), chunk_width=64)
    by_id = {r.id: r.occurrence for r in got.collect()}
    want = brute_force_occurrence(rows)
    ties = {}
    for r in rows:
        ties.setdefault((r["p"], r["e"], r["rank"], r["row"], r["d"]), []).append(r["id"])
    for ids in ties.values():
        assert sorted(by_id[i] for i in ids if by_id[i] is not None) == sorted(
            want[i] for i in ids if want[i] is not None)
    assert sum(v is None for v in by_id.values()) == sum(v is None for v in want.values())


def test_occurrence_numbers_are_a_permutation_per_group(spark):
    df = spark.range(0, 2000).select(
        (F.col("id") % 3).alias("e"), F.lit("p").alias("p"), (F.col("id") % 6).cast("int").alias("rank"),
        F.col("id").alias("row"), F.lit(None).cast("string").alias("d"),
    )
    got = occurrence_number(df, ["p", "e"], "rank", "row", tie_break="d", chunk_width=10)
    check = got.groupBy("e").agg(F.count("*").alias("n"), F.min("occurrence").alias("lo"),
                                 F.max("occurrence").alias("hi"), F.count_distinct("occurrence").alias("u"))
    for r in check.collect():
        assert (r.lo, r.hi, r.u) == (0, r.n - 1, r.n)
    w = Window.partitionBy("p", "e").orderBy("rank", "row")
    plain = df.withColumn("o2", F.row_number().over(w) - 1)
    joined = got.join(plain, ["e", "p", "rank", "row"]).where(F.col("occurrence") != F.col("o2"))
    assert joined.count() == 0


def test_first_row_per_key_keeps_null_values(spark):
    df = spark.createDataFrame([("a", 2, "P2"), ("a", 1, None), ("b", 5, "P5"), (None, 0, "PX")],
                               "account string, row_no long, package string")
    got = {r.account: (r.row_no, r.package) for r in first_row_per_key(df, "account", "row_no", ["package"]).collect()}
    assert got == {"a": (1, None), "b": (5, "P5")}


def test_top_k_per_group_matches_a_full_sort(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["p1", "p2", "p3"]), f"s{i}", rnd.randint(-50, 50)) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, key string, v int")
    got = top_k_per_group(df, "g", [F.desc("v"), F.asc("key")], 10)
    got = sorted((r.g, r.rank, r.key, r.v) for r in got.collect())
    want = []
    for g in ("p1", "p2", "p3"):
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:10]
        want += [(g, i + 1, r[1], r[2]) for i, r in enumerate(ordered)]
    assert got == sorted(want)


def test_join_null_safe_pairs_null_keys(spark):
    a = spark.createDataFrame([(None, 1), ("x", 2)], "p string, a int")
    b = spark.createDataFrame([(None, 10), ("y", 20)], "p string, b int")
    left = sorted(map(tuple, join_null_safe(a, b, ["p"]).collect()), key=str)
    assert left == sorted([(None, 1, 10), ("x", 2, None)], key=str)
    full = sorted(map(tuple, join_null_safe(a, b, ["p"], "full").collect()), key=str)
    assert full == sorted([(None, 1, 10), ("x", 2, None), ("y", None, 20)], key=str)
