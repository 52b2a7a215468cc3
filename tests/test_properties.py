"""Laws that hold for any input: shares, profile bounds, pair order, and independence from partitioning."""

import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from oracle import spark_rows, tables
from staylens.plans import clusters, hotels, keywords, quality, scores, tags
from staylens.sources.tables import read_reviews


@pytest.fixture(scope="module")
def reviews(spark):
    return read_reviews(spark, tables("odd"))


def test_shares_sum_to_100(reviews):
    for df, group in [(clusters.reviewer_cluster_shares_fixed(reviews), "nationality")]:
        for r in df.groupBy(group).agg(F.sum("pct").alias("t")).collect():
            assert math.isclose(r["t"], 100.0, rel_tol=1e-9)
    for r in hotels.hotel_tier_shares_fixed(reviews, require_all_tiers=False).collect():
        assert math.isclose(r["pct_bad"] + r["pct_intermediate"] + r["pct_good"], 100.0, rel_tol=1e-9)


def test_profiles_hold_at_most_five_popular_tags(reviews):
    popular = {r["tag"] for r in tags.top_tags(reviews, 10).collect()}
    per_hotel = {}
    for r in tags.hotel_tag_profiles(reviews).collect():
        per_hotel.setdefault(r["hotel_address"], []).append((r["rank"], r["tag"], r["occurrences"]))
    for items in per_hotel.values():
        assert len(items) <= 5 and {t for _, t, _ in items} <= popular
        ranked = sorted(items)
        assert [rk for rk, _, _ in ranked] == list(range(1, len(items) + 1))
        assert all(a[2] >= b[2] for a, b in zip(ranked, ranked[1:]))


def test_pairs_are_ordered_and_distinct(reviews):
    rows = tags.tag_pair_counts(reviews).collect()
    assert all(r["tag_a"] < r["tag_b"] for r in rows)
    assert len({(r["tag_a"], r["tag_b"]) for r in rows}) == len(rows)


def test_rates_are_occurrences_over_lines(reviews):
    lines = {r["nationality"]: r["reviews"] for r in scores.reviews_per_nationality(reviews).collect()}
    for r in keywords.keyword_rates(reviews).collect():
        assert r["reviews"] == lines[r["nationality"]] and r["rate"] == r["occurrences"] / r["reviews"]


@pytest.mark.parametrize("analysis", [keywords.keyword_rates, tags.top_tag_pairs, tags.hotel_tag_profiles,
                                      scores.mean_score_by_nationality, quality.current_reviews,
                                      quality.duplicate_review_report, clusters.reviewer_cluster_shares_fixed],
                         ids=lambda f: f.__name__)
def test_results_do_not_depend_on_partitioning(reviews, analysis):
    def canon(df):
        return sorted(spark_rows(df), key=repr)
    base = canon(analysis(reviews))
    for parts in (1, 13):
        again = canon(analysis(reviews.repartition(parts)))
        assert len(again) == len(base)
        for a, b in zip(again, base):
            for x, y in zip(a, b):
                assert math.isclose(x, y, rel_tol=1e-9) if isinstance(x, float) else x == y


WORDS = ["room", "Room", "rooms", "room,", "dirty", "tv", "shower", "nice", "", "No", "Negative"]
GAPS = [" ", "  ", "\t", "\n", "\r", "\x0b", "\x0c", " "]


def python_keyword_rates(rows):
    """Brute force: count whitespace tokens equal to a keyword, per nationality, over all its lines."""
    lines, hits = {}, {}
    for nationality, text in rows:
        lines[nationality] = lines.get(nationality, 0) + 1
        for token in re.split(r"[ \t\n\r\x0b\x0c]+", text) if text is not None else []:
            if token in keywords.COMPLAINT_KEYWORDS:
                hits[(nationality, token)] = hits.get((nationality, token), 0) + 1
    return {(n, k): (c, lines[n], c / lines[n]) for (n, k), c in hits.items()}


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([" Italy ", "Italy", " ", None]),
                          st.one_of(st.none(), st.lists(st.tuples(st.sampled_from(WORDS), st.sampled_from(GAPS)),
                                                        max_size=8).map(lambda p: "".join(w + g for w, g in p)))),
                min_size=1, max_size=30))
def test_keyword_rates_match_a_brute_force_count(spark, rows):
    # Made-up review lines: keywords, near misses and assorted whitespace, some text null.
    df = spark.createDataFrame(rows, "reviewer_nationality string, negative_review string")
    got = {(r["nationality"], r["keyword"]): (r["occurrences"], r["reviews"], r["rate"])
           for r in keywords.keyword_rates(df).collect()}
    assert got == python_keyword_rates(rows)
