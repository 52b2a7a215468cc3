"""Complaint keywords in negative reviews.

A keyword rate is the number of keyword tokens in a group's negative reviews divided
by all of the group's review lines, so it can exceed 1. Tokens are exploded and
filtered in one pipelined stage, counted per (group, keyword) with a map-side partial
aggregate, and joined to the group's line count, which is a second, one-column scan.
Both sides of that join are already aggregated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.address import hotel_country, padded
from staylens.functions.dates import month_number, utc_month
from staylens.functions.text import COMPLAINT_KEYWORDS, tokens
from staylens.operators.groups import null_safe_join, ordered_list
from staylens.operators.items import explode_items
from staylens.operators.joins import broadcast_if_small
from staylens.operators.ranking import materialize, rank_within, rank_within_large
from staylens.plans.hotels import DEFAULT_TIER_CENTERS, tier_of

RATE_COLUMNS = ["keyword", "occurrences", "reviews", "rate", "rank"]


def keyword_hits(reviews: DataFrame, group: dict[str, Column], keywords: Sequence[str]) -> DataFrame:
    """One row per keyword token of a negative review, with the row's group columns."""
    exploded = explode_items(reviews, tokens(F.col("negative_review")), "keyword",
                             *[c.alias(n) for n, c in group.items()])
    return exploded.where(F.col("keyword").isin(list(keywords)))


def counts_with_lines(reviews: DataFrame, group: dict[str, Column], keywords: Sequence[str]) -> DataFrame:
    """Per group, ``n`` tokens of each keyword, and in a row without a keyword ``n`` review lines.

    Both counts come from one pass over the texts and one aggregate.
    """
    words = F.coalesce(tokens(F.col("negative_review")), F.array().cast("array<string>"))
    hits = F.filter(words, lambda t: t.isin(list(keywords)))
    items = F.concat(F.array(F.lit(None).cast("string")), hits)
    counted = reviews.select(*[c.alias(n) for n, c in group.items()], F.explode_outer(items).alias("keyword"))
    return counted.groupBy(*group, "keyword").agg(F.count(F.lit(1)).alias("n"))


def rates_by(reviews: DataFrame, group: dict[str, Column], keywords: Sequence[str] = COMPLAINT_KEYWORDS,
             hits: DataFrame | None = None) -> DataFrame:
    """Keyword occurrences, group line count, rate and rank for each group and keyword hit."""
    names = list(group)
    if hits is None:
        hits = keyword_hits(reviews, group, keywords)
    occurrences = hits.groupBy(*names, "keyword").agg(F.count(F.lit(1)).alias("occurrences"))
    lines = reviews.groupBy(*[c.alias(n) for n, c in group.items()]).agg(F.count(F.lit(1)).alias("reviews"))
    joined = null_safe_join(occurrences, lines, names)
    rated = joined.withColumn("rate", F.col("occurrences") / F.col("reviews"))
    ranked = rank_within(rated, names, [F.desc("occurrences"), F.asc("keyword")])
    return ranked.select(*names, *RATE_COLUMNS)


def keyword_rates(reviews: DataFrame, keywords: Sequence[str] = COMPLAINT_KEYWORDS) -> DataFrame:
    """Per nationality (raw value, padding kept, null a group of its own), ranked keyword rates."""
    return rates_by(reviews, {"nationality": F.col("reviewer_nationality")}, keywords)


def keyword_rates_for_nationality(reviews: DataFrame, name: str = "United Kingdom",
                                  keywords: Sequence[str] = COMPLAINT_KEYWORDS) -> DataFrame:
    """Keyword rates of the one nationality stored as ``" " + name + " "``.

    The equality reaches the Parquet scan as a pushed filter, so only matching row
    groups are decoded.
    """
    chosen = reviews.where(F.col("reviewer_nationality") == padded(name))
    return keyword_rates(chosen, keywords)


def keyword_rates_by_hotel(reviews: DataFrame, keywords: Sequence[str] = COMPLAINT_KEYWORDS) -> DataFrame:
    """Per exact hotel address (null a hotel of its own), ranked keyword rates."""
    return rates_by(reviews, {"hotel_address": F.col("hotel_address")}, keywords)


def keyword_rates_by_country(reviews: DataFrame, keywords: Sequence[str] = COMPLAINT_KEYWORDS) -> DataFrame:
    """Per country (last word of the address), ranked keyword rates."""
    return rates_by(reviews, {"country": hotel_country(F.col("hotel_address"))}, keywords)


def keyword_rates_with_variants(reviews: DataFrame, terms: DataFrame) -> DataFrame:
    """Per nationality keyword rates where a variant word (``rooms``) counts for its base word.

    The vocabulary is a small table (a few dozen words) and is broadcast to the token
    stage after a count confirms its size; the match is an exact, case-sensitive
    equi-join.
    """
    group = {"nationality": F.col("reviewer_nationality")}
    exploded = explode_items(reviews, tokens(F.col("negative_review")), "token",
                             F.col("reviewer_nationality").alias("nationality"))
    vocabulary = terms.select(F.col("term").alias("token"), F.col("base_term").alias("keyword"))
    hits = exploded.join(broadcast_if_small(vocabulary), "token").select("nationality", "keyword")
    return rates_by(reviews, group, hits=hits)


def keyword_rates_by_month(reviews: DataFrame, keywords: Sequence[str] = COMPLAINT_KEYWORDS) -> DataFrame:
    """Per nationality and UTC calendar month of writing, ranked keyword rates: complaint trends."""
    month = utc_month(F.col("reviewed_at"))
    return rates_by(reviews, {"nationality": F.col("reviewer_nationality"), "month": month}, keywords)


def tier_keyword_rates(reviews: DataFrame, centers: Sequence[float] = DEFAULT_TIER_CENTERS,
                       keywords: Sequence[str] = COMPLAINT_KEYWORDS) -> DataFrame:
    """Keyword rates per hotel quality tier (nearest supplied score center), ranked within the tier.

    Hits and lines are first counted per hotel; only those per-hotel rows meet the
    table of hotel tiers, so a hotel holding a large share of the lines adds one row
    per keyword to the join, not its lines. Hotels without an address or a score are
    left out.
    """
    address = {"hotel_address": F.col("hotel_address")}
    hits = keyword_hits(reviews, address, keywords).groupBy("hotel_address", "keyword").agg(
        F.count(F.lit(1)).alias("occurrences"))
    hotels = reviews.where(F.col("hotel_address").isNotNull()).groupBy("hotel_address").agg(
        F.count(F.lit(1)).alias("reviews"), F.min("average_score").alias("score"))
    tiers = hotels.select("hotel_address", "reviews", tier_of("score", centers).alias("tier")).where(
        F.col("tier").isNotNull())
    occurrences = hits.join(tiers.select("hotel_address", "tier"), "hotel_address").groupBy("tier", "keyword").agg(
        F.sum("occurrences").alias("occurrences"))
    lines = tiers.groupBy("tier").agg(F.sum("reviews").alias("reviews"))
    rated = occurrences.join(lines, "tier").withColumn("rate", F.col("occurrences") / F.col("reviews"))
    ranked = rank_within(rated, ["tier"], [F.desc("occurrences"), F.asc("keyword")])
    return ranked.select("tier", *RATE_COLUMNS)


def hotel_keyword_gap(reviews: DataFrame, keywords: Sequence[str] = COMPLAINT_KEYWORDS) -> DataFrame:
    """Per hotel and keyword it has hits for: its rate, its country's rate and the difference.

    Tokens and lines are counted per hotel in one pass and written once; the countries'
    counts are sums of their hotels' counts. Null is a country of its own.
    """
    counts = materialize(counts_with_lines(reviews, {"hotel_address": F.col("hotel_address")}, keywords)
                         .withColumn("country", hotel_country(F.col("hotel_address"))))

    def rates(per_group: DataFrame, group: list[str], name: str) -> DataFrame:
        lines = per_group.where(F.col("keyword").isNull()).select(*group, F.col("n").alias("lines"))
        hits = per_group.where(F.col("keyword").isNotNull())
        return null_safe_join(hits, lines, group).withColumn(name, F.col("n") / F.col("lines")).drop("n", "lines")

    by_hotel = rates(counts, ["hotel_address"], "hotel_rate")
    by_country = rates(counts.groupBy("country", "keyword").agg(F.sum("n").alias("n")), ["country"], "country_rate")
    joined = null_safe_join(by_hotel, by_country, ["country", "keyword"])
    return joined.select("hotel_address", "country", "keyword", "hotel_rate", "country_rate",
                         (F.col("hotel_rate") - F.col("country_rate")).alias("gap"))


def hotel_complaint_trend(reviews: DataFrame, months: int = 12, min_reviews: int = 30,
                          keywords: Sequence[str] = COMPLAINT_KEYWORDS) -> DataFrame:
    """Per hotel and keyword, the slope of its monthly rate, to find hotels whose complaints grow fastest.

    The window is the last ``months`` UTC calendar months up to that of the latest
    review. A month's rate is keyword tokens / review lines written in it; months
    without lines are skipped, and hotels with fewer than two such months are left out.
    Hotels with at least ``min_reviews`` lines are ranked per keyword, steepest rise
    first; the others have no rank. After the first aggregate a hotel holds at most one
    row per month and keyword, so the windows over one hotel stay small.
    """
    newest = reviews.select(F.max(month_number(F.col("reviewed_at")))).first()[0]
    place = month_number(F.col("reviewed_at")) - F.lit((newest or 0) - months + 1)
    counts = counts_with_lines(reviews.where(place >= 0), {"hotel_address": F.col("hotel_address"), "x": place},
                               keywords)
    hotel, month = Window.partitionBy("hotel_address"), Window.partitionBy("hotel_address", "x")
    lines = F.when(F.col("keyword").isNull(), F.col("n"))
    x = F.when(F.col("keyword").isNull(), F.col("x"))
    placed = counts.select(
        "hotel_address", "keyword", "x", "n", F.max(lines).over(month).alias("month_lines"),
        F.sum(lines).over(hotel).alias("reviews"), F.count(x).over(hotel).cast("int").alias("months"),
        F.avg(x).over(hotel).alias("mean_x"), F.sum(x * x).over(hotel).alias("sum_xx"))
    # A month without the keyword has rate 0 and adds nothing to the numerator.
    spread = F.col("sum_xx") - F.col("months") * F.col("mean_x") * F.col("mean_x")
    part = (F.col("x") - F.col("mean_x")) * F.col("n") / F.col("month_lines") / spread
    trends = materialize(placed.where(F.col("keyword").isNotNull() & (F.col("months") >= 2))
                         .groupBy("hotel_address", "keyword", "reviews", "months")
                         .agg(F.sum("n").alias("occurrences"), F.sum(part).alias("slope")))
    ranked = rank_within_large(trends.where(F.col("reviews") >= min_reviews), ["keyword"],
                               [F.desc(F.round("slope", 12)), F.asc_nulls_last("hotel_address")])
    rest = trends.where(F.col("reviews") < min_reviews).withColumn("rank", F.lit(None).cast("int"))
    return ranked.unionByName(rest).select("hotel_address", "keyword", "occurrences", "reviews", "months", "slope",
                                           "rank")


def keyword_totals(reviews: DataFrame, keywords: Sequence[str] = COMPLAINT_KEYWORDS) -> DataFrame:
    """Across all lines, each keyword's token count and the number of lines mentioning it.

    Each line's keyword tokens are exploded once with their position; a token that is the
    first of its kind in the line also counts the line.
    """
    hits = F.filter(tokens(F.col("negative_review")), lambda t: t.isin(list(keywords)))
    found = reviews.select(hits.alias("hits")).select("hits", F.posexplode_outer("hits").alias("place", "keyword"))
    first = F.array_position("hits", F.col("keyword")) == F.col("place") + 1
    totals = found.where(F.col("keyword").isNotNull()).groupBy("keyword").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_if(first).alias("reviews"))
    ranked = rank_within(totals, [], [F.desc("occurrences"), F.asc("keyword")])
    return ranked.select("keyword", "occurrences", "reviews", "rank")


def keyword_rate_lists(reviews: DataFrame, keywords: Sequence[str] = COMPLAINT_KEYWORDS) -> DataFrame:
    """Per nationality with a hit, its (keyword, rate) list in rank order."""
    flat = keyword_rates(reviews, keywords)
    return ordered_list(["nationality"], "rank", ["keyword", "rate"], "keywords", flat)


def keyword_rate_lists_all(reviews: DataFrame, keywords: Sequence[str] = COMPLAINT_KEYWORDS) -> DataFrame:
    """Like ``keyword_rate_lists`` but every nationality appears, an empty list when it has no hit."""
    lists = keyword_rate_lists(reviews, keywords)
    every = reviews.select(F.col("reviewer_nationality").alias("nationality")).distinct()
    joined = null_safe_join(every, lists, ["nationality"], "left")
    empty = F.array().cast("array<struct<keyword:string,rate:double>>")
    return joined.select("nationality", F.coalesce("keywords", empty).alias("keywords"))


def word_counts(reviews: DataFrame) -> DataFrame:
    """Occurrences of every whitespace-separated word of the negative reviews, case and punctuation kept."""
    words = explode_items(reviews, tokens(F.col("negative_review")), "word")
    return words.where(F.col("word") != "").groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))


_KW_LIST = ", ".join(f"'{k}'" for k in COMPLAINT_KEYWORDS)
_TOKENS = "regexp_split_to_array(negative_review, '[ \\t\\n\\x0B\\f\\r]+')"

KEYWORD_RATES_SQL = f"""
WITH toks AS (
  SELECT reviewer_nationality AS nationality, unnest({_TOKENS}) AS keyword FROM hotel_reviews),
occ AS (SELECT nationality, keyword, count(*) AS occurrences FROM toks
        WHERE keyword IN ({_KW_LIST}) GROUP BY nationality, keyword),
tot AS (SELECT reviewer_nationality AS nationality, count(*) AS reviews FROM hotel_reviews GROUP BY 1)
SELECT o.nationality, o.keyword, o.occurrences, t.reviews, o.occurrences / t.reviews AS rate,
       CAST(row_number() OVER (PARTITION BY o.nationality ORDER BY o.occurrences DESC, o.keyword) AS INTEGER) AS rank
FROM occ o JOIN tot t ON o.nationality IS NOT DISTINCT FROM t.nationality
"""

KEYWORD_RATES_FOR_UNITED_KINGDOM_SQL = f"""
WITH uk AS (SELECT * FROM hotel_reviews WHERE reviewer_nationality = ' United Kingdom '),
toks AS (SELECT reviewer_nationality AS nationality, unnest({_TOKENS}) AS keyword FROM uk),
occ AS (SELECT nationality, keyword, count(*) AS occurrences FROM toks
        WHERE keyword IN ({_KW_LIST}) GROUP BY nationality, keyword),
tot AS (SELECT reviewer_nationality AS nationality, count(*) AS reviews FROM uk GROUP BY 1)
SELECT o.nationality, o.keyword, o.occurrences, t.reviews, o.occurrences / t.reviews AS rate,
       CAST(row_number() OVER (PARTITION BY o.nationality ORDER BY o.occurrences DESC, o.keyword) AS INTEGER) AS rank
FROM occ o JOIN tot t ON o.nationality = t.nationality
"""

KEYWORD_RATES_BY_HOTEL_SQL = f"""
WITH toks AS (SELECT hotel_address, unnest({_TOKENS}) AS keyword FROM hotel_reviews),
occ AS (SELECT hotel_address, keyword, count(*) AS occurrences FROM toks
        WHERE keyword IN ({_KW_LIST}) GROUP BY hotel_address, keyword),
tot AS (SELECT hotel_address, count(*) AS reviews FROM hotel_reviews GROUP BY 1)
SELECT o.hotel_address, o.keyword, o.occurrences, t.reviews, o.occurrences / t.reviews AS rate,
       CAST(row_number() OVER (PARTITION BY o.hotel_address ORDER BY o.occurrences DESC, o.keyword) AS INTEGER) AS rank
FROM occ o JOIN tot t ON o.hotel_address IS NOT DISTINCT FROM t.hotel_address
"""

_COUNTRY = """CASE WHEN regexp_full_match(hotel_address, ' +') THEN ' '
     ELSE string_split(rtrim(hotel_address, ' '), ' ')[-1] END"""

KEYWORD_RATES_BY_COUNTRY_SQL = f"""
WITH r AS (SELECT {_COUNTRY} AS country, negative_review FROM hotel_reviews),
toks AS (SELECT country, unnest({_TOKENS}) AS keyword FROM r),
occ AS (SELECT country, keyword, count(*) AS occurrences FROM toks
        WHERE keyword IN ({_KW_LIST}) GROUP BY country, keyword),
tot AS (SELECT country, count(*) AS reviews FROM r GROUP BY 1)
SELECT o.country, o.keyword, o.occurrences, t.reviews, o.occurrences / t.reviews AS rate,
       CAST(row_number() OVER (PARTITION BY o.country ORDER BY o.occurrences DESC, o.keyword) AS INTEGER) AS rank
FROM occ o JOIN tot t ON o.country IS NOT DISTINCT FROM t.country
"""

KEYWORD_RATES_WITH_VARIANTS_SQL = f"""
WITH toks AS (
  SELECT reviewer_nationality AS nationality, unnest({_TOKENS}) AS token FROM hotel_reviews),
occ AS (SELECT nationality, base_term AS keyword, count(*) AS occurrences
        FROM toks JOIN complaint_terms ON token = term GROUP BY nationality, base_term),
tot AS (SELECT reviewer_nationality AS nationality, count(*) AS reviews FROM hotel_reviews GROUP BY 1)
SELECT o.nationality, o.keyword, o.occurrences, t.reviews, o.occurrences / t.reviews AS rate,
       CAST(row_number() OVER (PARTITION BY o.nationality ORDER BY o.occurrences DESC, o.keyword) AS INTEGER) AS rank
FROM occ o JOIN tot t ON o.nationality IS NOT DISTINCT FROM t.nationality
"""

KEYWORD_TOTALS_SQL = f"""
WITH rows AS (SELECT row_number() OVER () AS rid, negative_review FROM hotel_reviews),
toks AS (SELECT rid, unnest({_TOKENS}) AS keyword FROM rows),
hits AS (SELECT rid, keyword FROM toks WHERE keyword IN ({_KW_LIST})),
agg AS (SELECT keyword, count(*) AS occurrences, count(DISTINCT rid) AS reviews FROM hits GROUP BY keyword)
SELECT keyword, occurrences, reviews,
       CAST(row_number() OVER (ORDER BY occurrences DESC, keyword) AS INTEGER) AS rank
FROM agg
"""

WORD_COUNTS_SQL = f"""
SELECT word, count(*) AS occurrences
FROM (SELECT unnest({_TOKENS}) AS word FROM hotel_reviews)
WHERE word <> '' GROUP BY word
"""

KEYWORD_RATE_LISTS_SQL = f"""
WITH r AS ({KEYWORD_RATES_SQL})
SELECT nationality, list(struct_pack(keyword := keyword, rate := rate) ORDER BY rank) AS keywords
FROM r GROUP BY nationality
"""

KEYWORD_RATE_LISTS_ALL_SQL = f"""
WITH l AS ({KEYWORD_RATE_LISTS_SQL}),
n AS (SELECT DISTINCT reviewer_nationality AS nationality FROM hotel_reviews)
SELECT n.nationality, coalesce(l.keywords, []::STRUCT(keyword VARCHAR, rate DOUBLE)[]) AS keywords
FROM n LEFT JOIN l ON n.nationality IS NOT DISTINCT FROM l.nationality
"""

KEYWORD_RATES_BY_MONTH_SQL = f"""
WITH r AS (SELECT reviewer_nationality AS nationality,
                  CAST(date_trunc('month', timezone('UTC', reviewed_at)) AS DATE) AS month, negative_review
           FROM hotel_reviews),
toks AS (SELECT nationality, month, unnest({_TOKENS}) AS keyword FROM r),
occ AS (SELECT nationality, month, keyword, count(*) AS occurrences FROM toks
        WHERE keyword IN ({_KW_LIST}) GROUP BY ALL),
tot AS (SELECT nationality, month, count(*) AS reviews FROM r GROUP BY ALL)
SELECT o.nationality, o.month, o.keyword, o.occurrences, t.reviews, o.occurrences / t.reviews AS rate,
       CAST(row_number() OVER (PARTITION BY o.nationality, o.month
                               ORDER BY o.occurrences DESC, o.keyword) AS INTEGER) AS rank
FROM occ o JOIN tot t ON o.nationality IS NOT DISTINCT FROM t.nationality AND o.month = t.month
"""

TIER_KEYWORD_RATES_SQL = f"""
WITH h AS (SELECT hotel_address, min(average_score) AS s FROM hotel_reviews
           WHERE hotel_address IS NOT NULL GROUP BY 1),
t AS (SELECT hotel_address,
             CASE WHEN s IS NULL THEN NULL
                  WHEN (s - 6.0) ** 2 <= (s - 7.5) ** 2 AND (s - 6.0) ** 2 <= (s - 9.0) ** 2 THEN 'bad'
                  WHEN (s - 7.5) ** 2 <= (s - 9.0) ** 2 THEN 'intermediate' ELSE 'good' END AS tier
      FROM h),
r AS (SELECT t.tier, negative_review FROM hotel_reviews JOIN t USING (hotel_address) WHERE t.tier IS NOT NULL),
toks AS (SELECT tier, unnest({_TOKENS}) AS keyword FROM r),
occ AS (SELECT tier, keyword, count(*) AS occurrences FROM toks WHERE keyword IN ({_KW_LIST}) GROUP BY ALL),
tot AS (SELECT tier, count(*) AS reviews FROM r GROUP BY ALL)
SELECT o.tier, o.keyword, o.occurrences, t.reviews, o.occurrences / t.reviews AS rate,
       CAST(row_number() OVER (PARTITION BY o.tier ORDER BY o.occurrences DESC, o.keyword) AS INTEGER) AS rank
FROM occ o JOIN tot t ON o.tier = t.tier
"""

HOTEL_KEYWORD_GAP_SQL = f"""
WITH h AS ({KEYWORD_RATES_BY_HOTEL_SQL}), c AS ({KEYWORD_RATES_BY_COUNTRY_SQL}),
hc AS (SELECT *, CASE WHEN regexp_full_match(hotel_address, ' +') THEN ' '
                      ELSE string_split(rtrim(hotel_address, ' '), ' ')[-1] END AS country FROM h)
SELECT hc.hotel_address, hc.country, hc.keyword, hc.rate AS hotel_rate, c.rate AS country_rate,
       hc.rate - c.rate AS gap
FROM hc JOIN c ON hc.country IS NOT DISTINCT FROM c.country AND hc.keyword = c.keyword
"""

HOTEL_COMPLAINT_TREND_SQL = f"""
WITH m AS (SELECT hotel_address, negative_review, year(reviewed_at) * 12 + month(reviewed_at) AS x FROM hotel_reviews),
w AS (SELECT * FROM m WHERE x > (SELECT max(x) FROM m) - 12),
lines AS (SELECT hotel_address, x, count(*) AS lines FROM w GROUP BY ALL),
toks AS (SELECT hotel_address, x, unnest({_TOKENS}) AS keyword FROM w),
hits AS (SELECT hotel_address, x, keyword, count(*) AS n FROM toks WHERE keyword IN ({_KW_LIST}) GROUP BY ALL),
pairs AS (SELECT DISTINCT hotel_address, keyword FROM hits),
rates AS (SELECT p.hotel_address, p.keyword, l.x, l.lines, coalesce(h.n, 0) AS n
          FROM pairs p JOIN lines l ON l.hotel_address IS NOT DISTINCT FROM p.hotel_address
          LEFT JOIN hits h ON h.hotel_address IS NOT DISTINCT FROM p.hotel_address AND h.keyword = p.keyword AND h.x = l.x),
trend AS (SELECT hotel_address, keyword, CAST(sum(n) AS BIGINT) AS occurrences, CAST(sum(lines) AS BIGINT) AS reviews,
                 CAST(count(*) AS INTEGER) AS months, regr_slope(n / lines, x) AS slope
          FROM rates GROUP BY ALL HAVING count(*) >= 2)
SELECT *, CASE WHEN reviews >= 30 THEN CAST(row_number() OVER (PARTITION BY keyword, reviews >= 30
          ORDER BY round(slope, 12) DESC, hotel_address NULLS LAST) AS INTEGER) END AS rank FROM trend
"""
