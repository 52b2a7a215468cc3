"""Tag popularity, tag pairs and per-hotel tag profiles.

Tags are parsed per row (``staylens.functions.tags``) and exploded inside the scan
stage. Pairs are generated inside their row: the number of pairs grows with the
square of one review's tags, not with the table, and no review id or shuffle is
needed to build them. Every count is a partial-then-final hash aggregate.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.address import hotel_country
from staylens.functions.tags import tag_list
from staylens.operators.groups import null_safe_join, ordered_list
from staylens.operators.items import explode_items
from staylens.operators.ranking import global_rank, materialize, rank_within_large, top_k, top_within


def row_tags():
    """The cleaned tag list of a review row."""
    return tag_list(F.col("tags"))


def exploded_tags(reviews: DataFrame, *keep) -> DataFrame:
    """One row per tag occurrence, with the requested columns of its review."""
    return explode_items(reviews, row_tags(), "tag", *keep)


def tag_counts(reviews: DataFrame) -> DataFrame:
    """Occurrences of every tag over all rows, repeats within a row counted."""
    return exploded_tags(reviews).groupBy("tag").agg(F.count(F.lit(1)).alias("occurrences"))


def tag_totals(per_hotel: DataFrame) -> DataFrame:
    """Occurrences of every tag, summed from those per hotel."""
    return per_hotel.groupBy("tag").agg(F.sum("occurrences").alias("occurrences"))


ROWS_TOGETHER = 1_000  # rows with equal tags that are dealt out as one


def tag_sets(reviews: DataFrame, min_share: float = 0.01, min_size: int = 3) -> DataFrame:
    """Sets of at least ``min_size`` tags that at least ``min_share`` of all rows carry together.

    Frequent sets are grown from frequent tags (FP-growth), so rare tags never form sets. A row
    without tags counts among all rows. The tags are parsed once; then every row is held as the
    numbers of its frequent tags, spread evenly over the tasks.
    """
    items = F.array_sort(F.array_distinct(F.coalesce(row_tags(), F.array().cast("array<string>"))))
    kinds = materialize(reviews.groupBy(items.alias("items")).agg(F.count(F.lit(1)).alias("n")))
    total = kinds.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    # A row names a tag once, so a share of all rows leaves few such tags, however many rows there are.
    frequent = explode_items(kinds, F.col("items"), "tag", "n").groupBy("tag").agg(F.sum("n").alias("n")).where(
        F.col("n") >= math.ceil(min_share * total)).orderBy("tag").collect()
    names = F.array(*[F.lit(r["tag"]) for r in frequent]).cast("array<string>")
    codes = F.filter(F.transform("items", lambda t: F.array_position(names, t).cast("int") - 1), lambda c: c >= 0)
    parts = F.explode(F.sequence(F.lit(0), F.col("n") - 1, F.lit(ROWS_TOGETHER)))
    dealt = kinds.select(codes.alias("items"), "n").groupBy("items").agg(F.sum("n").alias("n")).select("items", "n", parts.alias("at"))
    dealt = dealt.repartition(int(reviews.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    rows = dealt.select("items", F.explode(F.array_repeat(F.lit(0), F.least(F.lit(ROWS_TOGETHER), F.col("n") - F.col("at")).cast("int"))))
    found = FPGrowth(itemsCol="items", minSupport=min_share).fit(rows.select("items")).freqItemsets
    return found.where(F.size("items") >= min_size).select(
        F.array_join(F.array_sort(F.transform("items", lambda c: names[c])), ",").alias("tags"), F.size("items").alias("size"),
        F.col("freq").alias("reviews"), (F.col("freq") / total).alias("share"))


def top_tags(reviews: DataFrame, k: int = 15, counts: DataFrame | None = None) -> DataFrame:
    """The ``k`` most frequent tags, ties by tag ascending, ranked 1..k.

    They are taken from ``hotel_tag_counts`` where a caller has those already.
    """
    totals = tag_counts(reviews) if counts is None else tag_totals(counts)
    ranked = top_k(totals, [F.desc("occurrences"), F.asc("tag")], k)
    return ranked.select("tag", "occurrences", "rank")


def pair_occurrences(reviews: DataFrame) -> DataFrame:
    """One row per ordered pair (a < b) of tag occurrences within a row.

    Two explodes of the same array form the pairs inside the row; equal tags never
    pair and a repeated tag repeats its pairs.
    """
    with_tags = reviews.select(row_tags().alias("t"))
    first = explode_items(with_tags, F.col("t"), "tag_a", "t")
    pairs = first.select("tag_a", F.explode_outer("t").alias("tag_b"))
    return pairs.where(F.col("tag_a") < F.col("tag_b"))


def tag_pair_counts(reviews: DataFrame) -> DataFrame:
    """Occurrences of every pair of different tags seen together in a row."""
    return pair_occurrences(reviews).groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("occurrences"))


def top_tag_pairs(reviews: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tag pairs, ties by tag_a then tag_b, ranked 1..k."""
    ranked = top_k(tag_pair_counts(reviews), [F.desc("occurrences"), F.asc("tag_a"), F.asc("tag_b")], k)
    return ranked.select("tag_a", "tag_b", "occurrences", "rank")


def hotel_tag_counts(reviews: DataFrame) -> DataFrame:
    """Occurrences of every tag per exact hotel address (null a hotel of its own)."""
    return exploded_tags(reviews, "hotel_address").groupBy("hotel_address", "tag").agg(
        F.count(F.lit(1)).alias("occurrences"))


def hotel_tag_profiles(reviews: DataFrame, top_overall: int = 10, per_hotel: int = 5,
                       counts: DataFrame | None = None) -> DataFrame:
    """Per hotel, its ``per_hotel`` most frequent tags among the ``top_overall`` tags overall.

    Overall tag counts are summed from the per-hotel counts, which are materialized
    once, here or by a caller that has them already, so the text is parsed in one scan.
    The popular tags are at most ``top_overall`` rows, so the semi-join broadcasts a table
    of known size. The filter comes before the limit per hotel.
    """
    counts = materialize(hotel_tag_counts(reviews)) if counts is None else counts
    popular = top_k(tag_totals(counts), [F.desc("occurrences"), F.asc("tag")], top_overall).select("tag")
    of_popular = counts.join(F.broadcast(popular), "tag", "left_semi")
    ranked = top_within(of_popular, ["hotel_address"], [F.desc("occurrences"), F.asc("tag")], per_hotel)
    return ranked.select("hotel_address", "tag", "occurrences", "rank")


def hotel_tag_profile_lists(reviews: DataFrame, top_overall: int = 10, per_hotel: int = 5,
                            counts: DataFrame | None = None) -> DataFrame:
    """Every hotel address (null included) with its ranked profile tags, empty when it has none."""
    lists = ordered_list(["hotel_address"], "rank", ["tag"], "tags",
                         hotel_tag_profiles(reviews, top_overall, per_hotel, counts))
    every = reviews.select("hotel_address").distinct()
    joined = null_safe_join(every, lists, ["hotel_address"], "left")
    return joined.select("hotel_address", F.coalesce("tags", F.array().cast("array<string>")).alias("tags"))


def top_tags_by_nationality(reviews: DataFrame, k: int = 5) -> DataFrame:
    """Per nationality, its ``k`` most frequent tags, ties by tag ascending."""
    counts = exploded_tags(reviews, F.col("reviewer_nationality").alias("nationality")).groupBy(
        "nationality", "tag").agg(F.count(F.lit(1)).alias("occurrences"))
    ranked = top_within(counts, ["nationality"], [F.desc("occurrences"), F.asc("tag")], k)
    return ranked.select("nationality", "tag", "occurrences", "rank")


def tag_mean_scores(reviews: DataFrame) -> DataFrame:
    """Per tag: rows carrying it (once per row), those with a score, and their mean score."""
    carried = explode_items(reviews, F.array_distinct(row_tags()), "tag", "reviewer_score")
    return carried.groupBy("tag").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("reviewer_score").alias("scored"),
        F.avg("reviewer_score").alias("mean_score"))


def tag_pair_lift(reviews: DataFrame) -> DataFrame:
    """For each pair of tags sharing a row, observed co-occurrence against independence.

    Each row's tags are reduced to a set. ``lift = pair_reviews * N / (reviews_a *
    reviews_b)`` with N all rows (a scalar subquery). One pass over the rows emits,
    for every tag a of a set, one (a, null) row, which counts the rows carrying a, and
    one (a, b) row per b > a in the set; a single aggregate counts both kinds and is
    materialized. The per-tag counts then join the pair counts on both tags; adaptive
    execution broadcasts the tag side when its measured size is small.
    """
    total = reviews.select(F.count(F.lit(1))).scalar()
    sets = reviews.select(F.array_distinct(row_tags()).alias("t"))
    firsts = explode_items(sets, F.col("t"), "tag_a", "t")
    partners = F.concat(F.array(F.lit(None).cast("string")), F.col("t"))
    emitted = firsts.select("tag_a", F.explode(partners).alias("tag_b")).where(
        F.col("tag_b").isNull() | (F.col("tag_a") < F.col("tag_b")))
    counts = materialize(emitted.groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("n")))
    per_tag = counts.where(F.col("tag_b").isNull()).select(F.col("tag_a").alias("tag"), "n")
    pairs = counts.where(F.col("tag_b").isNotNull()).select("tag_a", "tag_b", F.col("n").alias("pair_reviews"))
    a = per_tag.select(F.col("tag").alias("tag_a"), F.col("n").alias("reviews_a"))
    b = per_tag.select(F.col("tag").alias("tag_b"), F.col("n").alias("reviews_b"))
    joined = pairs.join(a, "tag_a").join(b, "tag_b")
    lift = F.col("pair_reviews") * F.lit(total) / (F.col("reviews_a") * F.col("reviews_b"))
    return joined.select("tag_a", "tag_b", "pair_reviews", "reviews_a", "reviews_b", lift.alias("lift"))


def nationality_tag_lift(reviews: DataFrame) -> DataFrame:
    """Per nationality and tag: share of its lines carrying the tag over the share among all lines.

    ``lift = (lines of the nationality with the tag / lines of the nationality) /
    (lines with the tag / all lines)``. Each row's tags are a set. Every line adds one row
    without a tag and one per tag to a single aggregate, so tags are parsed once.
    """
    nationality = F.col("reviewer_nationality").alias("nationality")
    carried = F.coalesce(F.array_distinct(row_tags()), F.array().cast("array<string>"))
    items = F.concat(F.array(F.lit(None).cast("string")), carried)
    counts = materialize(reviews.select(nationality, F.explode_outer(items).alias("tag")).groupBy(
        "nationality", "tag").agg(F.count(F.lit(1)).alias("tag_reviews")))
    pair = counts.where(F.col("tag").isNotNull())
    lines = counts.where(F.col("tag").isNull()).select("nationality", F.col("tag_reviews").alias("reviews"))
    total = lines.select(F.sum("reviews")).scalar()
    per_tag = pair.groupBy("tag").agg(F.sum("tag_reviews").alias("all_tag_reviews"))
    joined = null_safe_join(pair, lines, ["nationality"]).join(per_tag, "tag")
    lift = (F.col("tag_reviews") / F.col("reviews")) / (F.col("all_tag_reviews") / F.lit(total))
    return joined.select("nationality", "tag", "tag_reviews", "reviews", "all_tag_reviews", lift.alias("lift"))


def recommend_hotels(reviews: DataFrame, wanted: Sequence[str] = ("Couple", "Leisure trip", "Stayed 2 nights"),
                     country: str = "Netherlands") -> DataFrame:
    """Hotels of one address country ranked by how many wanted tags their profile holds."""
    profiles = hotel_tag_profiles(reviews).where(F.col("hotel_address").isNotNull())
    local = profiles.where(hotel_country(F.col("hotel_address")) == country)
    matched = local.where(F.col("tag").isin(list(wanted))).groupBy("hotel_address").agg(
        F.count(F.lit(1)).cast("int").alias("matches"))
    ranked = global_rank(matched, [F.desc("matches"), F.asc("hotel_address")])
    return ranked.select("hotel_address", "matches", "rank")


def recommend_hotels_by_city(reviews: DataFrame, directory: DataFrame,
                             wanted: Sequence[str] = ("Couple", "Leisure trip", "Stayed 2 nights")) -> DataFrame:
    """Per listed city, its hotels ranked by how many wanted tags their profile holds.

    A city is its name and country together. Hotels whose profile holds no wanted tag
    are left out; a tag named twice counts once.
    """
    matched = hotel_tag_profiles(reviews).where(F.col("tag").isin(list(wanted))).groupBy("hotel_address").agg(
        F.count(F.lit(1)).cast("int").alias("matches"))
    listed = directory.select("country", "city", "hotel_address").join(matched, "hotel_address")
    ranked = rank_within_large(listed, ["country", "city"], [F.desc("matches"), F.asc("hotel_address")])
    return ranked.select("country", "city", "hotel_address", "matches", "rank")


# DuckDB form of the tag parsing: split at commas after dropping trailing commas (a
# text of only commas has no tags), blank every non-alphanumeric character, trim spaces.
TAG_ROWS_SQL = """
SELECT *, CASE WHEN tags IS NULL THEN NULL
               WHEN regexp_full_match(tags, ',+') THEN []::VARCHAR[]
               ELSE [trim(regexp_replace(f, '[^a-zA-Z0-9]', ' ', 'g'), ' ')
                     FOR f IN string_split(regexp_replace(tags, ',+$', ''), ',')] END AS tag_list
FROM hotel_reviews
"""

TAG_COUNTS_SQL = f"""
WITH r AS ({TAG_ROWS_SQL})
SELECT tag, count(*) AS occurrences FROM (SELECT unnest(tag_list) AS tag FROM r) GROUP BY tag
"""

TOP_TAGS_SQL = f"""
WITH c AS ({TAG_COUNTS_SQL})
SELECT tag, occurrences, CAST(row_number() OVER (ORDER BY occurrences DESC, tag) AS INTEGER) AS rank
FROM c ORDER BY occurrences DESC, tag LIMIT 15
"""

_PAIRS_SQL = f"""
WITH r AS ({TAG_ROWS_SQL}),
e AS (SELECT row_number() OVER () AS rid, tag_list FROM r WHERE len(tag_list) >= 2),
x AS (SELECT rid, unnest(tag_list) AS tag FROM e)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS occurrences
FROM x a JOIN x b ON a.rid = b.rid AND a.tag < b.tag GROUP BY 1, 2
"""

TAG_PAIR_COUNTS_SQL = _PAIRS_SQL

TOP_TAG_PAIRS_SQL = f"""
WITH p AS ({_PAIRS_SQL})
SELECT tag_a, tag_b, occurrences,
       CAST(row_number() OVER (ORDER BY occurrences DESC, tag_a, tag_b) AS INTEGER) AS rank
FROM p ORDER BY occurrences DESC, tag_a, tag_b LIMIT 100
"""

HOTEL_TAG_COUNTS_SQL = f"""
WITH r AS ({TAG_ROWS_SQL})
SELECT hotel_address, tag, count(*) AS occurrences
FROM (SELECT hotel_address, unnest(tag_list) AS tag FROM r) GROUP BY 1, 2
"""

HOTEL_TAG_PROFILES_SQL = f"""
WITH r AS ({TAG_ROWS_SQL}),
x AS (SELECT hotel_address, unnest(tag_list) AS tag FROM r),
top AS (SELECT tag FROM (SELECT tag, count(*) AS n FROM x GROUP BY tag) ORDER BY n DESC, tag LIMIT 10),
c AS (SELECT hotel_address, tag, count(*) AS occurrences FROM x WHERE tag IN (SELECT tag FROM top) GROUP BY 1, 2),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY hotel_address ORDER BY occurrences DESC, tag) AS INTEGER) AS rank
      FROM c)
SELECT hotel_address, tag, occurrences, rank FROM k WHERE rank <= 5
"""

TOP_TAGS_BY_NATIONALITY_SQL = f"""
WITH r AS ({TAG_ROWS_SQL}),
c AS (SELECT nationality, tag, count(*) AS occurrences
      FROM (SELECT reviewer_nationality AS nationality, unnest(tag_list) AS tag FROM r) GROUP BY 1, 2),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY nationality ORDER BY occurrences DESC, tag) AS INTEGER) AS rank
      FROM c)
SELECT nationality, tag, occurrences, rank FROM k WHERE rank <= 5
"""

TAG_MEAN_SCORES_SQL = f"""
WITH r AS ({TAG_ROWS_SQL})
SELECT tag, count(*) AS reviews, count(reviewer_score) AS scored, avg(reviewer_score) AS mean_score
FROM (SELECT reviewer_score, unnest(list_distinct(tag_list)) AS tag FROM r) GROUP BY tag
"""

TAG_PAIR_LIFT_SQL = f"""
WITH r AS ({TAG_ROWS_SQL}),
s AS (SELECT row_number() OVER () AS rid, list_distinct(tag_list) AS t FROM r),
x AS (SELECT rid, unnest(t) AS tag FROM s),
per_tag AS (SELECT tag, count(*) AS n FROM x GROUP BY tag),
p AS (SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS pair_reviews
      FROM x a JOIN x b ON a.rid = b.rid AND a.tag < b.tag GROUP BY 1, 2)
SELECT tag_a, tag_b, pair_reviews, ta.n AS reviews_a, tb.n AS reviews_b,
       pair_reviews * (SELECT count(*) FROM hotel_reviews) / (ta.n * tb.n) AS lift
FROM p JOIN per_tag ta ON ta.tag = p.tag_a JOIN per_tag tb ON tb.tag = p.tag_b
"""

RECOMMEND_HOTELS_SQL = f"""
WITH prof AS ({HOTEL_TAG_PROFILES_SQL}),
m AS (SELECT hotel_address, CAST(count(*) AS INTEGER) AS matches FROM prof
      WHERE hotel_address IS NOT NULL
        AND string_split(rtrim(hotel_address, ' '), ' ')[-1] = 'Netherlands'
        AND tag IN ('Couple', 'Leisure trip', 'Stayed 2 nights')
      GROUP BY 1)
SELECT hotel_address, matches,
       CAST(row_number() OVER (ORDER BY matches DESC, hotel_address) AS INTEGER) AS rank
FROM m
"""

HOTEL_TAG_PROFILE_LISTS_SQL = f"""
WITH p AS ({HOTEL_TAG_PROFILES_SQL}),
l AS (SELECT hotel_address, list(tag ORDER BY rank) AS tags FROM p GROUP BY hotel_address),
h AS (SELECT DISTINCT hotel_address FROM hotel_reviews)
SELECT h.hotel_address, coalesce(l.tags, []::VARCHAR[]) AS tags
FROM h LEFT JOIN l ON h.hotel_address IS NOT DISTINCT FROM l.hotel_address
"""

NATIONALITY_TAG_LIFT_SQL = f"""
WITH r AS ({TAG_ROWS_SQL}),
c AS (SELECT reviewer_nationality AS nationality, unnest(list_distinct(tag_list)) AS tag FROM r),
p AS (SELECT nationality, tag, count(*) AS tag_reviews FROM c GROUP BY ALL),
t AS (SELECT tag, sum(tag_reviews) AS all_tag_reviews FROM p GROUP BY ALL),
n AS (SELECT reviewer_nationality AS nationality, count(*) AS reviews FROM hotel_reviews GROUP BY ALL)
SELECT p.nationality, p.tag, p.tag_reviews, n.reviews, CAST(t.all_tag_reviews AS BIGINT) AS all_tag_reviews,
       (p.tag_reviews / n.reviews) / (t.all_tag_reviews / (SELECT count(*) FROM hotel_reviews)) AS lift
FROM p JOIN n ON p.nationality IS NOT DISTINCT FROM n.nationality JOIN t ON p.tag = t.tag
"""

RECOMMEND_HOTELS_BY_CITY_SQL = f"""
WITH prof AS ({HOTEL_TAG_PROFILES_SQL}),
m AS (SELECT hotel_address, CAST(count(*) AS INTEGER) AS matches FROM prof
      WHERE tag IN ('Couple', 'Leisure trip', 'Stayed 2 nights') GROUP BY 1)
SELECT d.country, d.city, d.hotel_address, m.matches, CAST(row_number() OVER (
         PARTITION BY d.country, d.city ORDER BY m.matches DESC, d.hotel_address) AS INTEGER) AS rank
FROM hotel_directory d JOIN m ON d.hotel_address = m.hotel_address
"""
