"""Word effects, misplaced texts, complaint topics and hotel suggestions against plain versions and planted cases.

All reviews here are made up for the tests.
"""

import random
import re

import numpy as np
import pytest

from staylens.plans import opinions, suggestions
from test_review_insights import reviews

THEMES = [["wall", "noise", "street", "traffic", "music"], ["soup", "cold", "waiter", "menu", "bread"],
          ["mould", "tiles", "drain", "tap", "leak"]]


@pytest.mark.parametrize("exact_words", [4096, 0])
def test_word_effects_solve_the_stated_equation(spark, exact_words):
    chance = random.Random(3)
    vocabulary = ["Room", "cold", "Été", "部屋", "no2", "rare_word", "x"]
    rows = []
    for i in range(400):
        bad, good = (" ,. ".join(chance.choices(vocabulary, k=chance.randint(0, 6))) for _ in range(2))
        rows.append({"negative_review": chance.choice([bad, bad, bad, None, " No Negative "]), "positive_review": good,
                     "reviewer_score": min(10.0, max(2.5, 7 - 2 * ("cold" in bad) + ("Room" in good) + chance.random()))})
    rows += [{"negative_review": "cold", "reviewer_score": None}, {"negative_review": "cold", "reviewer_score": 1.0}]

    def terms(row):
        for field in ("negative", "positive"):
            text = row.get(f"{field}_review") or ""
            if text.strip(" ") not in ("No Negative", "No Positive"):
                yield from {(field, w.lower()) for w in re.findall(r"[^\W_]+", text)}

    used = [(set(terms(r)), r["reviewer_score"]) for r in rows if r["reviewer_score"] and r["reviewer_score"] >= 2.5]
    known = sorted(set().union(*(t for t, _ in used)))
    known = [t for t in known if sum(t in have for have, _ in used) >= 50]
    matrix = np.array([[t in have for t in known] + [True] for have, _ in used], float)
    ridge = np.diag([10.0] * len(known) + [0.0])
    wanted = np.linalg.solve(matrix.T @ matrix + ridge, matrix.T @ np.array([score for _, score in used]))
    found = {(r["field"], r["word"]): (r["reviews"], r["effect"])
             for r in opinions.word_effects(reviews(spark, rows), exact_words=exact_words).collect()}
    assert sorted(found) == known and len(known) > 8
    for term, effect, column in zip(known, wanted, matrix.T):
        assert found[term] == (column.sum(), pytest.approx(effect, rel=1e-3))


def test_word_effects_without_shared_words(spark):
    assert opinions.word_effects(reviews(spark, [{"reviewer_score": 5.0, "negative_review": "cold"}])).collect() == []
    assert opinions.word_effects(reviews(spark, []).limit(0)).collect() == []


def test_misplaced_opinions_are_found(spark, tmp_path):
    chance = random.Random(5)
    complain = lambda: " ".join(chance.choices(["dirty", "cold", "rude", "room", "staff", "not clean"], k=5))
    praise = lambda: " ".join(chance.choices(["lovely", "warm", "kind", "room", "staff", "very clean"], k=5))
    rows = [{"negative_review": complain(), "positive_review": praise()} for _ in range(300)]
    rows += [{"negative_review": " LOVELY warm kind staff", "positive_review": "No Positive"},
             {"negative_review": "No Negative ", "positive_review": "dirty cold rude staff"},
             {"negative_review": "lovely warm kind staff ", "positive_review": "Lovely warm kind staff"},
             {"negative_review": " \t", "positive_review": None}, {"negative_review": "!!!", "positive_review": "部屋 " * 20_000}]
    found = {(r["review_id"], r["field"]): r for r in
             opinions.misplaced_opinions(reviews(spark, rows), str(tmp_path / "model")).collect()}
    assert len(found) == 600 + 1 + 1 + 2 + 2
    wrong = {key for key, r in found.items() if r["misplaced"]}
    assert {(300, "negative"), (301, "positive"), (302, "negative")} <= wrong and len(wrong) <= 5
    equal = [found[key]["complaint_probability"] for key in ((300, "negative"), (302, "negative"), (302, "positive"))]
    assert max(equal) - min(equal) < 1e-9
    accuracy = spark.read.parquet(str(tmp_path / "model" / "accuracy")).first()
    assert accuracy["texts"] > 20 and accuracy["accuracy"] > 0.9


def test_misplaced_opinions_need_both_fields(spark, tmp_path):
    with pytest.raises(ValueError, match="both fields"):
        opinions.misplaced_opinions(reviews(spark, [{"negative_review": "cold"}]), str(tmp_path / "model"))


def test_complaint_topics_tell_planted_themes_apart(spark, tmp_path):
    chance = random.Random(7)
    lines = reviews(spark, [{"negative_review": " ".join(chance.sample(THEMES[i % 3], 4))} for i in range(1500)])
    found = opinions.complaint_topics(lines, str(tmp_path / "a"), topics=3, most_common=0.5).collect()
    assert len(found) == 30
    heaviest = {}
    for row in found:
        heaviest.setdefault(row["topic"], []).append(row)
    assert sorted(sorted(r["word"] for r in rows if r["rank"] <= 5) for rows in heaviest.values()) == sorted(map(sorted, THEMES))
    assert sum(rows[0]["share"] for rows in heaviest.values()) == pytest.approx(1)
    again = opinions.complaint_topics(lines, str(tmp_path / "b"), topics=3, most_common=0.5).collect()
    assert [tuple(r)[:1] + tuple(r)[2:4] for r in again] == [tuple(r)[:1] + tuple(r)[2:4] for r in found]
    assert opinions.complaint_topics(reviews(spark, [{"negative_review": "No Negative"}]), str(tmp_path / "c")).collect() == []


@pytest.mark.parametrize("block_rows", [2048, 3])
def test_suggestions_are_the_best_of_all_pairs_and_follow_tastes(spark, tmp_path, monkeypatch, block_rows):
    monkeypatch.setattr(suggestions, "BLOCK_ROWS", block_rows)
    chance = random.Random(9)
    hotels = [("A" if i < 12 else "B", "same name", f"street {i:02}", 7.0 + i % 3 / 10) for i in range(15)]
    rows = []
    for guest in (" p ", " q ", None, "r"):
        for i in range(10):  # the last hotels have no reviews
            liked = (i % 2 == 0) == (guest in (" p ", None))
            rows += [{"reviewer_nationality": guest, "hotel_address": f"street {i:02}",
                      "reviewer_score": (9.0 if liked else 5.0) + chance.random()} for _ in range(40)]
    rows += [{"reviewer_nationality": "s", "hotel_address": "unlisted", "reviewer_score": 9.0}]
    directory = spark.createDataFrame(hotels, "country string, city string, hotel_address string, average_score double")
    model = str(tmp_path / "model")
    suggestions.fit_suggestions(reviews(spark, rows), directory, model)
    found = sorted(map(tuple, suggestions.suggest_hotels(spark, model).collect()), key=repr)

    levels, guests = (spark.read.parquet(f"{model}/{side}").collect() for side in ("hotels", "guests"))
    wanted = []
    for g in guests:
        for country in "AB":
            expected = sorted((-min(10.0, max(2.5, g["level"] + h["level"] + float(np.dot(g["factors"], h["factors"])))),
                               h["hotel_address"]) for h in levels if h["country"] == country)
            wanted += [(g["nationality"], country, "same name", rank, address, pytest.approx(-score))
                       for rank, (score, address) in enumerate(expected[:5], 1)]
    assert len(found) == 4 * (5 + 3)
    by_key = {row[:4]: row[4:] for row in found}
    assert all(by_key[row[:4]] == row[4:] for row in wanted)
    for guest, even in ((" p ", True), ("r", False)):
        assert all((int(by_key[guest, "A", "same name", rank][0][-2:]) % 2 == 0) == even for rank in range(1, 6))
    errors = spark.read.parquet(f"{model}/errors").first()
    assert errors["model_error"] < errors["hotel_mean_error"] / 2


def test_suggestions_without_reviews_or_hotels(spark, tmp_path):
    directory = spark.createDataFrame([("A", "a", "street", 8.0)], "country string, city string, hotel_address string, average_score double")
    for name, listed in (("unrated", directory), ("empty", directory.limit(0))):
        suggestions.fit_suggestions(reviews(spark, [{"hotel_address": "x", "reviewer_score": 9.0}]), listed, str(tmp_path / name))
        assert suggestions.suggest_hotels(spark, str(tmp_path / name)).collect() == []
