"""Toxicity: a linear classifier over character n-grams, scaled by naive Bayes log-count ratios.

An n-gram's ratio says how much more often it stands in toxic texts than in others. The
features of a text are the ratios of the n-grams in it, each counted once, and a logistic
regression weighs them. Long words that only share a stem with a known insult are found by
their n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.words import chunks, mix

LENGTHS = (4, 5, 6)  # characters of an n-gram
BUCKETS = 1 << 20  # n-grams are told apart by a hash of this many values
FEATURES = 4096  # n-grams with the strongest ratios that the regression weighs
LEAST_TEXTS = 3  # toxic texts that must hold an n-gram for it to count
TRAINING_TEXTS = 16_000  # labelled texts, drawn by a hash of their ids, that the model is fitted on
THRESHOLD = 0.3

MODEL = "features binary, weights binary, bias double"

# Lower case for the letters of the Latin alphabets; other characters stay as they are.
_LOWER = np.array([ord(chr(c).lower()) if len(chr(c).lower()) == 1 else c for c in range(0x250)], dtype=np.uint32)


def text_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the character n-grams of a run of texts, and the number of the text each stands in.

    Characters are code points in lower case. An n-gram never runs on into the next text.
    """
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), dtype=np.uint32)
    points = np.where(points < len(_LOWER), _LOWER[np.minimum(points, len(_LOWER) - 1)], points)
    begins = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]  # in code points
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(begins))
    buckets, owners = [], []
    gram = np.zeros(len(points), dtype=np.uint64)
    for n in range(1, max(LENGTHS) + 1):
        size = len(points) - n + 1
        if size <= 0:
            break
        gram = gram[:size] * np.uint64(0x100000001B3) + points[n - 1:]
        if n in LENGTHS:
            own = text[:size] == text[n - 1:]
            buckets.append((mix(gram[own] + np.uint64(n)) >> np.uint64(44)).astype(np.int64))
            owners.append(text[:size][own])
    if not buckets:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(buckets), np.concatenate(owners)


def _once(buckets: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each n-gram once per text."""
    pairs = np.unique(owners * BUCKETS + buckets)
    return pairs % BUCKETS, pairs // BUCKETS


def fit(texts: pa.Array, toxic: np.ndarray, rounds: int = 300, penalty: float = 1e-3) -> tuple:
    """Train on labelled texts: the chosen buckets, the weight of each, and the bias."""
    toxic = toxic.astype(float)
    counts = np.zeros((2, BUCKETS))
    for first, data, offsets in chunks(texts):
        buckets, owners = _once(*text_grams(data, offsets))
        for label in (0, 1):
            counts[label] += np.bincount(buckets[toxic[first + owners] == label], minlength=BUCKETS)
    sizes = np.array([(toxic == 0).sum(), (toxic == 1).sum()], dtype=float)
    shares = (counts + 1) / (sizes[:, None] + 2)
    ratio = np.log(shares[1]) - np.log(shares[0])
    strength = np.where(counts[1] >= LEAST_TEXTS, ratio * np.sqrt(counts[1]), 0)
    chosen = np.sort(np.argsort(-strength, kind="stable")[:FEATURES])
    chosen = chosen[strength[chosen] > 0]
    place = np.full(BUCKETS, -1)
    place[chosen] = np.arange(len(chosen))
    rows, columns = [], []
    for first, data, offsets in chunks(texts):
        buckets, owners = text_grams(data, offsets)
        kept = place[buckets] >= 0
        buckets, owners = _once(buckets[kept], owners[kept])
        rows.append(first + owners)
        columns.append(place[buckets])
    rows = np.concatenate([np.zeros(0, np.int64), *rows])
    columns = np.concatenate([np.zeros(0, np.int64), *columns])
    values = ratio[chosen][columns]
    prior = (toxic.sum() + 1) / (len(toxic) + 2)
    weights, bias = np.zeros(len(chosen)), np.log(prior / (1 - prior))
    # Gradient descent with a step for every weight (Adagrad).
    steps, bias_step = np.full(len(chosen), 1e-8), 1e-8
    for _ in range(rounds):
        margin = np.bincount(rows, weights[columns] * values, len(toxic)) + bias
        error = (1 / (1 + np.exp(-margin)) - toxic) / max(len(toxic), 1)
        gradient = np.bincount(columns, error[rows] * values, len(chosen)) + penalty * weights
        steps += gradient ** 2
        bias_step += error.sum() ** 2
        weights -= 0.1 * gradient / np.sqrt(steps)
        bias -= 0.1 * error.sum() / np.sqrt(bias_step)
    return chosen, weights * ratio[chosen], float(bias)


def train(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit the model on a bounded table of (text, toxic) in one task; null texts count as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), schema=pa.schema([("text", pa.string()), ("toxic", pa.int32())]))
        texts = pa.concat_arrays([c.cast(pa.large_string()) for c in table["text"].chunks] or
                                 [pa.array([], pa.large_string())])
        features, weights, bias = fit(texts, table["toxic"].to_numpy())
        yield pa.RecordBatch.from_pydict(
            {"features": [features.tobytes()], "weights": [weights.tobytes()], "bias": [bias]})

    # Only the drawn texts move to the one task; they are found by many. Their order is set, as sums depend on it.
    gathered = labelled.select("text", F.col("toxic").cast("int")).repartition(1).sortWithinPartitions("text", "toxic")
    model = gathered.mapInArrow(run, MODEL).first()
    if model is None:  # without any text there is no task either
        return fit(pa.array([], pa.large_string()), np.zeros(0))
    return np.frombuffer(model["features"], np.int64), np.frombuffer(model["weights"]), model["bias"]


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float], name: str = "score") -> DataFrame:
    """Replace the column ``text`` by the probability that it is toxic, read from the whole text."""
    features, weights, bias = model
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(BUCKETS)
        table[features] = weights
        for batch in batches:
            margin = np.full(batch.num_rows, bias)
            for first, data, offsets in chunks(batch.column("text")):
                buckets, owners = text_grams(data, offsets)
                kept = table[buckets] != 0
                buckets, owners = _once(buckets[kept], owners[kept])
                margin[first:first + len(offsets) - 1] += np.bincount(owners, table[buckets], len(offsets) - 1)
            others = [c for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(1 / (1 + np.exp(-margin)))],
                                             names=[*others, name])

    return docs.mapInArrow(run, f"{schema}, {name} double" if schema else f"{name} double")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, so that the model can be judged on it."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS) -> DataFrame:
    """About ``most`` labelled documents that are not held out, drawn by a hash of their ids.

    A document with several labels is toxic if one of them says so.
    """
    usable = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    part = min(1.0, most / max(usable.count(), 1))
    drawn = usable.where(F.pmod(F.xxhash64(F.lit("train"), "doc_id"), F.lit(1 << 20)) < int(part * (1 << 20)))
    # The draw holds about ``most`` pairs of numbers, whatever the size of the tables.
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "toxic")


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document with a model trained on labelled documents that are not held out.

    An empty or null text gets the score of a text without any known n-gram.
    """
    scored = score(docs.select("doc_id", "text"), train(training_rows(docs, labels)))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
