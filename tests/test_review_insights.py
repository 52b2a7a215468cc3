"""Address matches, score periods, tag sets and intervals against plain Python versions and worked rows."""

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from oracle import assert_same_rows, duck, tables
from staylens.plans import hotels, intervals, matching, score_history, tags
from staylens.sources.tables import REVIEW_SCHEMA, read_directory, read_reviews


def reviews(spark, rows):
    """Reviews from dictionaries of the columns that matter, each with an id of its own."""
    rows = [{"review_id": i, "batch_id": 1, "loaded_at": dt.datetime(2024, 6, 1), "reviewed_at": dt.datetime(2024, 5, 1)} | row
            for i, row in enumerate(rows)]
    return spark.createDataFrame([tuple(row.get(name) for name in REVIEW_SCHEMA.names) for row in rows], REVIEW_SCHEMA)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("max_edits", [0, 2, 5])
def test_close_addresses_match_brute_force(spark, max_edits):
    chance = random.Random(max_edits)
    letters = "abé 日1"
    text = lambda n: "".join(chance.choices(letters, k=n))
    listed = ["", "a", *(text(chance.choice((3, 8, 25, 60))) for _ in range(60))]
    asked = []
    for base in listed * 2:
        changed = list(base)
        for _ in range(chance.randint(0, 7)):
            at = chance.randrange(len(changed) + 1)
            changed[at:at + chance.randint(0, 1)] = chance.choice(("", *letters))
        asked.append("  " + "".join(changed).upper() + "\t")
    directory = spark.createDataFrame([(a,) for a in sorted(set(listed))], "hotel_address string")
    plain = lambda a: " ".join(a.lower().split())
    wanted = {}
    for address in set(asked) - set(listed):
        near = sorted((edits(plain(address), plain(other)), other) for other in set(listed))
        near = [n for n in near if n[0] == near[0][0] <= max_edits]
        wanted[address] = (near[0][1], near[0][0], len(near)) if near else (None, None, 0)
    found = matching.address_matches(reviews(spark, [{"hotel_address": a} for a in asked]), directory, max_edits)
    assert {r[0]: tuple(r[2:]) for r in found.collect()} == wanted


@pytest.mark.parametrize("max_edits", [1, 3, 5])
def test_addresses_of_one_town_are_not_all_compared(spark, max_edits):
    chance = random.Random(max_edits)
    name = lambda: "".join(chance.choices("abcdefghijklmnopqrstuvwxyz", k=12))
    listed = [f"{name()} {name()} street central station london united kingdom" for _ in range(600)]
    asked = [f"{a[:7]}#{a[8:]}" for a in listed[:300]] + [f"{name()} {name()} street central station london united kingdom" for _ in range(300)]
    table = lambda texts, column: spark.createDataFrame([(t,) for t in texts], f"{column} string")
    pairs = matching.pairs_to_compare(table(asked, "asked"), table(listed, "listed"), max_edits).distinct().collect()
    assert {(a, b) for a, b in zip(asked, listed[:300])} <= {tuple(r) for r in pairs}
    assert len(pairs) < 2 * len(asked)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_and_known_scores_equal_sql(spark, scale):
    folder = tables(scale)
    lines = read_reviews(spark, folder)
    assert_same_rows(matching.address_matches(lines, read_directory(spark, folder)), duck(folder), matching.ADDRESS_MATCHES_SQL)
    assert_same_rows(score_history.score_at_writing(lines), duck(folder), score_history.SCORE_AT_WRITING_SQL)


def test_known_score_with_ties_and_gaps(spark):
    day = lambda n, month=1: dt.datetime(2024, month, n)
    rows = [{"hotel_address": "A", "loaded_at": day(2), "reviewed_at": day(1), "average_score": 8.0},  # nothing known yet
            {"hotel_address": "A", "loaded_at": day(2), "reviewed_at": day(2), "average_score": 7.0},  # known at that moment
            {"hotel_address": "A", "loaded_at": day(9, 5), "reviewed_at": day(8, 5), "average_score": float("nan")},  # months later
            {"hotel_address": None, "loaded_at": day(9, 5), "reviewed_at": day(8, 5), "average_score": 5.0}]
    found = score_history.score_at_writing(reviews(spark, rows)).orderBy("review_id").collect()
    assert [(r["known_score"], r["known_since"]) for r in found] == [(None, None), (7.0, day(2)), (7.0, day(2)), (None, None)]


def cost(months, cuts, penalty):
    ends = [*cuts[1:], len(months)]
    parts = [np.concatenate(months[a:b]) for a, b in zip(cuts, ends)]
    return sum(((p - p.mean()) ** 2).sum() + penalty for p in parts)


def test_best_cuts_cost_no_more_than_any_others():
    chance = np.random.default_rng(1)
    for _ in range(20):
        months = [chance.normal(chance.choice([5, 8]), 1, chance.integers(1, 6)) for _ in range(8)]
        cuts = score_history.best_cuts(np.array([len(m) for m in months]), np.array([m.mean() for m in months]),
                                       np.array([m.var() * len(m) for m in months]), 3.0)
        least = min(cost(months, [0, *inner], 3.0) for n in range(8) for inner in combinations(range(1, 8), n))
        assert cost(months, cuts, 3.0) == pytest.approx(least)


def test_planted_shift_is_dated_and_a_steady_hotel_has_none(spark):
    rows = [{"hotel_address": hotel, "reviewed_at": dt.datetime(2023, month, 5), "reviewer_score": score + wobble}
            for month in range(1, 13) for wobble in (-0.5, 0.5) for _ in range(10)
            for hotel, score in (("steady", 8.0), ("worse", 8.0 if month < 7 else 5.0))]
    rows += [{"hotel_address": "worse", "reviewer_score": 85.0}, {"hotel_address": None, "reviewer_score": 8.0}, {"hotel_address": "none"}]
    found = score_history.score_shifts(reviews(spark, rows)).orderBy("hotel_address", "period").collect()
    assert [tuple(r)[:5] for r in found] == [
        ("steady", 1, dt.date(2023, 1, 1), dt.date(2023, 12, 1), 240), ("worse", 1, dt.date(2023, 1, 1), dt.date(2023, 6, 1), 120),
        ("worse", 2, dt.date(2023, 7, 1), dt.date(2023, 12, 1), 120)]
    assert [r["change"] for r in found] == [None, None, pytest.approx(-3.0)]


def test_tag_sets_match_brute_force(spark):
    chance = random.Random(8)
    rows = [chance.sample("abcdefg", chance.randint(0, 6)) for _ in range(200)]
    lines = reviews(spark, [{"tags": ",".join(r + r[:1]) or None} for r in rows])
    counts = Counter(s for r in rows for n in range(3, 7) for s in combinations(sorted(r), n))
    wanted = {",".join(s): (len(s), n, n / 200) for s, n in counts.items() if n >= 0.1 * 200}
    assert len(wanted) > 5 and {r["tags"]: tuple(r)[1:] for r in tags.tag_sets(lines, 0.1).collect()} == wanted


def test_intervals_cover_the_true_mean(spark):
    chance = np.random.default_rng(3)
    scores = {f"n{i}": np.clip(chance.normal(7, 1.5, (20, 80, 700)[i % 3]).round(1), 2.5, 10) for i in range(240)}
    scores |= {"same": np.full(600, 8.1), "one": np.array([3.0]), None: np.array([4.0, 6.0])}
    rows = [{"reviewer_nationality": name, "reviewer_score": float(s)} for name, own in scores.items() for s in own]
    found = {r["nationality"]: r for r in intervals.mean_score_intervals(reviews(spark, rows)).collect()}
    assert found.keys() == scores.keys()
    for name, own in scores.items():
        assert found[name]["reviews"] == len(own) and found[name]["mean_score"] == pytest.approx(own.mean())
        assert own.min() <= found[name]["low"] <= found[name]["high"] <= own.max()
    covered = [found[f"n{i}"]["low"] <= 6.99 <= found[f"n{i}"]["high"] for i in range(240)]
    assert 0.9 <= np.mean(covered) <= 0.99
    assert tuple(found[None])[3:] == (4.0, 6.0) and tuple(found["one"])[3:] == (3.0, 3.0)


def test_large_groups_have_the_range_of_drawn_samples(spark):
    # Scores of a real shape: most are high, a few are very low.
    own = np.random.default_rng(5).choice([2.5, 5.0, 9.0, 10.0], 900, p=[0.05, 0.1, 0.35, 0.5])
    row = intervals.mean_score_intervals(reviews(spark, [{"reviewer_nationality": "x", "reviewer_score": float(s)} for s in own])).first()
    means = np.random.default_rng(6).choice(own, (20000, 900)).mean(axis=1)
    assert np.mean(means < row["low"]) == pytest.approx(0.025, abs=0.008)
    assert np.mean(means > row["high"]) == pytest.approx(0.025, abs=0.008)


def test_tiers_read_the_reviews_once(spark):
    lines = read_reviews(spark, tables("sf0.001")).select("hotel_address", "average_score")
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    expected = hotels.hotel_tier_shares(lines).collect()
    assert sorted(hotels.hotel_tier_shares(lines.mapInArrow(count, lines.schema)).collect()) == sorted(expected)
    assert seen.value == lines.count()


def test_tag_sets_spread_rows_with_equal_tags(spark, monkeypatch):
    # 40,000 equal rows and some others in one partition.
    texts = F.when(F.col("id") < 40_000, F.lit("Couple,Leisure trip,Double Room")).otherwise(F.concat(F.lit("Solo,"), F.col("id").cast("string")))
    seen, fit = [], tags.FPGrowth.fit
    monkeypatch.setattr(tags.FPGrowth, "fit", lambda self, rows: seen.append(rows) or fit(self, rows))
    found = tags.tag_sets(spark.range(0, 40_010, 1, 1).select(texts.alias("tags"))).collect()
    assert [tuple(r) for r in found] == [("Couple,Double Room,Leisure trip", 3, 40_000, 40_000 / 40_010)]
    held = [r["n"] for r in seen[0].groupBy(F.spark_partition_id()).agg(F.count(F.lit(1)).alias("n")).collect()]
    assert sum(held) == 40_010 and max(held) < 10_000
