"""Column functions and operators against plain-Python models of the same rules."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staylens.functions.address import hotel_country
from staylens.functions.tags import tag_list
from staylens.functions.text import tokens
from staylens.operators.clustering import nearest_center
from staylens.operators.joins import broadcast_if_small
from staylens.operators.ranking import global_rank, top_k
from staylens.operators.versions import latest_per_key
from staylens.plans import scores
from staylens.plans.tags import pair_occurrences


def python_tags(text):
    """The tag rule: split at commas, drop trailing empty fields, blank non-alphanumerics, strip spaces."""
    if text is None:
        return None
    fields = text.split(",")
    if text and all(f == "" for f in fields):
        return []
    while len(fields) > 1 and fields[-1] == "":
        fields.pop()
    return [re.sub(r"[^a-zA-Z0-9]", " ", f).strip(" ") for f in fields]


def python_country(address):
    if address is None:
        return None
    if address and set(address) == {" "}:
        return " "
    return address.rstrip(" ").split(" ")[-1]


@pytest.mark.parametrize("text,expected", [
    ("a,b,,", ["a", "b"]), (",a", ["", "a"]), ("a, ", ["a", ""]), (",,", []), ("", [""]), ("[]", [""]),
    ("[' Leisure trip ', ' Twin - Café ']", ["Leisure trip", "Twin   Caf"]), (None, None),
    ("Couple,Leisure trip,,", ["Couple", "Leisure trip"]), ("a,\n", ["a", ""]),
])
def test_tag_edge_cases(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(tag_list(F.col("t"))).first()[0]
    assert got == expected


@pytest.mark.parametrize("address,expected", [
    ("a France ", "France"), ("   ", " "), ("", ""), ("1 Road London United Kingdom", "Kingdom"), (None, None),
    ("Paris", "Paris"), (" \n", "\n"),
])
def test_country_edge_cases(spark, address, expected):
    got = spark.createDataFrame([(address,)], "a string").select(hotel_country(F.col("a"))).first()[0]
    assert got == expected


ALPHABET = ["a", "Z", "1", " ", ",", ",", "[", "]", "'", "\t", "é", "-", "\n", "😀"]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=14), min_size=1, max_size=40))
def test_tag_parse_matches_model(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(tag_list(F.col("t"))).collect()]
    assert got == [python_tags(t) for t in texts]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=["a", " ", "b", "\t"], max_size=8), min_size=1, max_size=40))
def test_country_matches_model(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(hotel_country(F.col("t"))).collect()]
    assert got == [python_country(t) for t in texts]


def test_tokens_split_on_ascii_whitespace_only(spark):
    # Made-up text with a non-breaking space, which must not split.
    text = " room\tRoom\n\x0broom, rooms  "
    got = spark.createDataFrame([(text,)], "t string").select(tokens(F.col("t"))).first()[0]
    assert [t for t in got if t] == ["room", "Room", "room, rooms"]


def test_nearest_center_breaks_ties_to_lower_id(spark):
    centers = [(0.0, 0.0), (2.0, 0.0), (10.0, 10.0)]
    random.seed(3)
    points = [(float(random.randint(-3, 12)), float(random.randint(-3, 12))) for _ in range(300)] + [(1.0, 0.0)]
    df = spark.createDataFrame(points + [(None, 1.0)], "x double, y double")
    got = [r[0] for r in df.select(nearest_center(["x", "y"], centers)).collect()]
    expected = []
    for x, y in points:
        d = [(x - cx) ** 2 + (y - cy) ** 2 for cx, cy in centers]
        expected.append(d.index(min(d)))
    assert got == expected + [None]


def test_global_rank_equals_a_sort(spark):
    random.seed(5)
    data = [(i, random.randint(0, 20), random.choice(["a", "b", None])) for i in range(500)]
    df = spark.createDataFrame(data, "id int, n int, s string").repartition(7)
    ranked = global_rank(df, [F.desc("n"), F.asc_nulls_last("s"), F.asc("id")])
    got = sorted((r["rank"], r["id"]) for r in ranked.collect())
    order = sorted(data, key=lambda r: (-r[1], r[2] is None, r[2] or "", r[0]))
    assert got == [(i + 1, r[0]) for i, r in enumerate(order)]


def test_top_k_with_ties_and_short_input(spark):
    df = spark.createDataFrame([("b", 2), ("a", 2), ("c", 1)], "item string, n int")
    got = [(r["item"], r["rank"]) for r in top_k(df, [F.desc("n"), F.asc("item")], 2).orderBy("rank").collect()]
    assert got == [("a", 1), ("b", 2)]
    assert top_k(df, [F.desc("n"), F.asc("item")], 10).count() == 3


def test_latest_per_key_keeps_the_newest_line(spark):
    rows = [(1, 10, 1, "old"), (1, 20, 2, "new"), (1, 20, 2, "new"), (2, 5, 9, None), (2, 5, 3, "x")]
    df = spark.createDataFrame(rows, "k int, ts int, b int, v string")
    got = sorted(tuple(r) for r in latest_per_key(df, "k", ["ts", "b"]).collect())
    assert got == [(1, 20, 2, "new"), (2, 5, 9, None)]


def test_broadcast_only_behind_a_size_check(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(1000).withColumnRenamed("id", "k")
        small = spark.range(10).withColumnRenamed("id", "k")
        kept = big.join(broadcast_if_small(small, max_rows=10), "k")
        assert "BroadcastHashJoin" in kept._jdf.queryExecution().executedPlan().toString()
        refused = big.join(broadcast_if_small(small, max_rows=9), "k")
        assert "BroadcastHashJoin" not in refused._jdf.queryExecution().executedPlan().toString()
        wide = small.withColumn("text", F.repeat(F.lit("x"), 1000))
        heavy = big.join(broadcast_if_small(wide, max_rows=10, max_bytes=10_000), "k")
        assert "BroadcastHashJoin" not in heavy._jdf.queryExecution().executedPlan().toString()
        assert kept.count() == refused.count() == heavy.count() == 10
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_repeated_tag_repeats_its_pairs_and_never_pairs_with_itself(spark):
    df = spark.createDataFrame([("a,a,b",), ("c",), (None,)], "tags string")
    got = sorted(tuple(r) for r in pair_occurrences(df).collect())
    assert got == [("a", "b"), ("a", "b")]


def test_ranks_and_shares_of_empty_input(spark):
    empty = spark.createDataFrame([], "id int, n int")
    assert global_rank(empty, [F.asc("n"), F.asc("id")]).count() == 0
    assert top_k(empty, [F.asc("n")], 5).count() == 0
    no_lines = spark.createDataFrame([], "hotel_address string, reviewer_nationality string")
    assert scores.reviews_per_hotel(no_lines).count() == 0
    assert scores.sorted_nationalities(no_lines).count() == 0


def test_global_rank_across_merged_range_partitions(spark):
    random.seed(9)
    data = [(i, random.randint(0, 50)) for i in range(5000)]
    df = spark.createDataFrame(data, "id int, n int").repartition(9)
    # Many small range partitions that adaptive execution merges into fewer, several of them.
    settings = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
                "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
                "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        ranked = global_rank(df, [F.desc("n"), F.asc("id")])
        got = sorted((r["rank"], r["id"]) for r in ranked.collect())
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    order = sorted(data, key=lambda r: (-r[1], r[0]))
    assert got == [(i + 1, r[0]) for i, r in enumerate(order)]
