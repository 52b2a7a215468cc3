"""What review texts say: words that go with low scores, themes of complaints, and texts in the wrong field.

Words are runs of letters and digits of any script in lower case. The lists of words that
the models know are held on the driver, as MLlib needs them there. They hold only words
that enough reviews share.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.operators.ranking import materialize
from staylens.operators.versions import latest_per_key

EMPTY_TEXTS = ("No Negative", "No Positive")  # what the site writes when a guest leaves a field empty
HASHED_FEATURES = 1 << 18
TOPIC_WORDS = 10
TOPIC_VOCABULARY = 20_000  # most frequent words that topics are made of


def written_words(text: Column) -> Column:
    """The words of ``text`` in order; none for null and for the site's stand-ins for an empty field."""
    spaced = F.lower(F.regexp_replace(text, r"[^\p{L}\p{Nd}]+", " "))
    written = text.isNotNull() & ~F.trim(text).isin(*EMPTY_TEXTS)
    return F.when(written, F.filter(F.split(spaced, " ", -1), lambda w: w != "")).otherwise(
        F.array().cast("array<string>"))


def _current(reviews: DataFrame, *columns: str) -> DataFrame:
    used = reviews.select("review_id", "loaded_at", "batch_id", *columns)
    return latest_per_key(used, "review_id", ["loaded_at", "batch_id"])


def _shared_terms(texts: DataFrame, terms: str, least: float) -> DataFrame:
    """Terms that at least ``least`` rows hold, with their number of rows; a row lists each term once."""
    return texts.select(F.explode(terms).alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("reviews")).where(F.col("reviews") >= least)


def word_effects(reviews: DataFrame, min_reviews: int = 50, penalty: float = 10.0, exact_words: int = 4096) -> DataFrame:
    """Points of score that each word goes with, other words being equal.

    One ridge regression over all current reviews with a valid score estimates a score as
    a base plus the effects of its words. It minimises the squared errors plus ``penalty``
    times the squared effects. A word counts separately in each of the two fields, and once
    per text. Up to ``exact_words`` words (at most 4,096) are solved exactly, more of them step by step.
    """
    schema = "field string, word string, reviews long, effect double"

    def marked(field: str) -> Column:
        return F.transform(written_words(F.col(f"{field}_review")), lambda w: F.concat(F.lit(f"{field} "), w))

    rated = _current(reviews, "reviewer_score", "negative_review", "positive_review").where(
        F.col("reviewer_score").between(2.5, 10.0))
    points = materialize(rated.select("reviewer_score", F.array_union(marked("negative"), marked("positive")).alias("terms")))
    shared = _shared_terms(points, "terms", min_reviews).orderBy("term").collect()
    if not shared:
        return reviews.sparkSession.createDataFrame([], schema)
    exact = len(shared) <= exact_words
    # MLlib averages the squared errors, and measures its penalty in standard deviations of the
    # score: those of a population in the exact solution, those of a sample otherwise.
    deviation = F.stddev_pop if exact else F.stddev_samp
    count, spread = points.agg(F.count(F.lit(1)), deviation("reviewer_score")).first()
    known = CountVectorizerModel.from_vocabulary([r["term"] for r in shared], inputCol="terms", outputCol="features")
    fitted = LinearRegression(labelCol="reviewer_score", standardization=False, tol=1e-14, maxIter=2000,
                              solver="normal" if exact else "l-bfgs", regParam=penalty / count * (spread or 1.0)).fit(known.transform(points))
    rows = [(*r["term"].split(" ", 1), r["reviews"], float(effect)) for r, effect in zip(shared, fitted.coefficients)]
    return reviews.sparkSession.createDataFrame(rows, schema)


def misplaced_opinions(reviews: DataFrame, model_dir: str, penalty: float = 30.0) -> DataFrame:
    """Texts that sound like praise in the negative field, or like a complaint in the positive one.

    The guests' own choice of field teaches a logistic regression on words and pairs of
    neighbouring words. ``penalty`` keeps words of few texts from swaying it, so that a
    misplaced text does not justify itself. Below the new folder ``model_dir`` it saves the ``model`` fitted on
    all texts, and ``accuracy``: the share of right fields among a tenth of the texts, judged
    by a model that saw neither these texts nor equal ones. Fails if only one field has texts.
    """
    def entry(field: str) -> Column:
        return F.struct(F.lit(field).alias("field"), F.col(f"{field}_review").alias("text"))

    current = _current(reviews, "negative_review", "positive_review")
    texts = current.select("review_id", F.inline(F.array(entry("negative"), entry("positive")))).where(
        F.col("text").rlike(r"(?U)\S") & ~F.trim("text").isin(*EMPTY_TEXTS))
    words = texts.select("review_id", "field", written_words(F.col("text")).alias("words"))
    pairs = F.zip_with("words", F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))),
                       lambda a, b: F.concat_ws(" ", a, b))
    points = materialize(HashingTF(inputCol="terms", outputCol="features", numFeatures=HASHED_FEATURES, binary=True).transform(
        words.select("review_id", "field", (F.col("field") == "negative").cast("double").alias("complaint"),
                     F.concat("words", pairs).alias("terms"))).withColumn(
                         "held_back", F.pmod(F.xxhash64("terms"), F.lit(10)) == 0).drop("terms"))
    count, fields = points.agg(F.count(F.lit(1)), F.count_distinct("field")).first()
    if fields < 2:
        raise ValueError("texts of both fields are needed to learn how they differ")
    learner = LogisticRegression(labelCol="complaint", regParam=penalty / count, standardization=False, maxIter=50)
    model_dir = model_dir.rstrip("/")
    right = (F.col("prediction") == F.col("complaint")).cast("double")
    learner.fit(points.where(~F.col("held_back"))).transform(points.where("held_back")).agg(
        F.count(F.lit(1)).alias("texts"), F.avg(right).alias("accuracy"),
        F.avg("complaint").alias("complaints")).write.parquet(f"{model_dir}/accuracy")
    model = learner.fit(points)
    model.save(f"{model_dir}/model")
    chance = vector_to_array("probability")[1]
    sounds_wrong = F.when(F.col("field") == "negative", chance < 0.5).otherwise(chance > 0.5)
    return model.transform(points).select("review_id", "field", chance.alias("complaint_probability"),
                                          sounds_wrong.alias("misplaced"))


def complaint_words(reviews: DataFrame) -> DataFrame:
    """The words of each current review's complaint, as topics are made of."""
    return _current(reviews, "negative_review").select("review_id", written_words(F.col("negative_review")).alias("words")).where(
        F.size("words") > 0)


def complaint_topics(reviews: DataFrame, model_dir: str, topics: int = 10, seed: int = 1,
                     min_reviews: int = 5, most_common: float = 0.1) -> DataFrame:
    """Themes of complaints with their heaviest words, found by latent Dirichlet allocation.

    Words of fewer than ``min_reviews`` complaints or more than a share ``most_common`` of them
    are left out. The new folder ``model_dir`` keeps the fitted pipeline, which gives the rows
    of ``complaint_words`` their topics. No complaints with such words give no topics.
    """
    spark = reviews.sparkSession
    schema = "topic int, share double, rank int, word string, weight double"
    # Samples depend on the order of rows, so the same rows must always lie in the same places.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = materialize(complaint_words(reviews).repartition(parts, "review_id").sortWithinPartitions("review_id"))
    count = texts.count()
    shared = _shared_terms(texts.select(F.array_distinct("words").alias("terms")), "terms", min_reviews).where(
        F.col("reviews") <= most_common * count).orderBy(F.desc("reviews"), "term").limit(TOPIC_VOCABULARY).collect()
    if not shared:
        return spark.createDataFrame([], schema)
    vocabulary = [r["term"] for r in shared]
    known = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="words", outputCol="features")
    # Each step learns from a twentieth of the complaints, so they are read about three times in all.
    learner = LDA(k=topics, seed=seed, maxIter=60, subsamplingRate=0.05, optimizer="online",
                  docConcentration=[1.0 / topics], topicConcentration=1.0 / topics)
    model: PipelineModel = Pipeline(stages=[known, learner]).fit(texts)
    model.save(model_dir)
    shares = model.transform(texts).select(Summarizer.mean(F.col("topicDistribution"))).first()[0].toArray()
    shares = shares / shares.sum()
    rows = [(t["topic"], float(shares[t["topic"]]), rank, vocabulary[word], float(weight))
            for t in model.stages[-1].describeTopics(TOPIC_WORDS).collect()
            for rank, (word, weight) in enumerate(zip(t["termIndices"], t["termWeights"]), 1)]
    return spark.createDataFrame(rows, schema)
