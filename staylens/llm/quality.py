"""Quality filter by importance resampling.

Two generative models over hashed word n-grams are compared: one of target text, fitted on
documents labelled as good, and one of the raw text of all documents. A document's weight is
the ratio of the probabilities that the two give it. Documents are then drawn without
replacement in proportion to their weights: each weight gets Gumbel noise, and the largest
are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.selection import KEY_BITS, first_beyond
from staylens.llm.storage import settle
from staylens.llm.words import WHITE_SPACE, chunks, mix, split_words

# N-grams are told apart by hashes of so many bits: those of the words' shapes, then those of the words.
SHAPE_BITS, WORD_BITS = 15, 17
SHAPES = 1 << SHAPE_BITS
BUCKETS = SHAPES + (1 << WORD_BITS)
TARGET_TEXTS = 16_000  # labelled texts, drawn by a hash of their ids, that the target model is fitted on
SEED = 29
# A document counts as like the target unless raw text explains it better by more than this many
# nats. A phone number or a link in good prose costs a few; debris costs some for every word.
SLACK = 20.0
# Occurrences that the raw model lends to each n-gram of the target model. Words get more: most are
# rare, and a few occurrences say little about them.
SMOOTHING = np.where(np.arange(BUCKETS) < SHAPES, 1.0, 100.0)

_AGAIN = 0x5851F42D4C957F2D  # stands for a word that repeats the one before it


def text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams of a run of texts, and each one's text.

    One to three words are taken together by their shape: runs of small letters, capitals, digits
    and each sign count as one character. This tells prose from shouting, tables and debris in
    any language, and a word never seen before is no surprise. A word that repeats the one before
    it is written as a sign of its own. Single words and pairs also count as they are, in small
    letters, which tells what is written about, and prose from lists of words.
    """
    words = split_words(data, offsets, WHITE_SPACE, lower=False)
    kinds = KINDS[data]
    kept = np.ones(len(kinds), bool)
    kept[1:] = kinds[1:] != kinds[:-1]
    kept[offsets[:-1][offsets[:-1] < len(data)]] = True
    shapes = split_words(kinds[kept], np.concatenate([[0], np.cumsum(kept)])[offsets], WHITE_SPACE, lower=False).hashes
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
    same_text = text[1:] == text[:-1]
    shapes[1:][same_text & (words.hashes[1:] == words.hashes[:-1])] = _AGAIN
    pairs = mix(shapes[:-1] * np.uint64(3) + shapes[1:])
    triples = mix(pairs[:-1] * np.uint64(5) + shapes[2:])
    in_triple = same_text[:-1] & same_text[1:]
    grams = np.concatenate([mix(shapes), pairs[same_text], triples[in_triple]]) >> np.uint64(64 - SHAPE_BITS)
    spelt = split_words(data, offsets, WHITE_SPACE).hashes
    spelt_pairs = mix(spelt[:-1] * np.uint64(3) + spelt[1:])[same_text]
    spelt = np.concatenate([mix(spelt), spelt_pairs]) >> np.uint64(64 - WORD_BITS)
    owners = np.concatenate([text, text[1:][same_text], text[2:][in_triple], text, text[1:][same_text]])
    return np.concatenate([grams, spelt + np.uint64(SHAPES)]).astype(np.int64), owners


def _kind(byte: int) -> int:
    if 0x30 <= byte <= 0x39:
        return ord("0")
    if 0x41 <= byte <= 0x5A:
        return ord("A")
    return ord("a") if 0x61 <= byte <= 0x7A or byte >= 0x80 else byte


KINDS = np.array([_kind(byte) for byte in range(256)], dtype=np.uint8)


def count_features(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in the column ``text`` of a table, over all its rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, data, offsets in chunks(batch.column(0)):
                counts += np.bincount(text_features(data, offsets)[0], minlength=BUCKETS)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"bucket": found.astype(np.int32), "n": counts[found]})

    # One row per bucket comes back, so the result has a fixed size.
    rows = (texts.select("text").mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
            .toPandas())
    counts = np.zeros(BUCKETS)
    counts[rows["bucket"].to_numpy(dtype=np.int64)] = rows["n"].to_numpy(dtype=float)
    return counts


def target_rows(docs: DataFrame, labels: DataFrame, most: int = TARGET_TEXTS) -> DataFrame:
    """About ``most`` documents labelled as good, drawn by a hash of their ids.

    A document with several labels is good only if all of them say so.
    """
    good = (labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.min("quality").alias("quality"))
            .where("quality = 1").select("doc_id"))
    part = min(1.0, most / max(good.count(), 1))
    drawn = good.where(F.pmod(F.xxhash64(F.lit("target"), "doc_id"), F.lit(1 << 20)) < int(part * (1 << 20)))
    # The draw holds about ``most`` ids, whatever the size of the tables.
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text")


def log_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log of how much likelier each bucket is in target text than in raw text."""
    ratios = np.zeros(BUCKETS)
    for part in (slice(0, SHAPES), slice(SHAPES, BUCKETS)):
        lent, size = SMOOTHING[part].sum(), BUCKETS - SHAPES if part.start else SHAPES
        known = (raw[part] + 1) / (raw[part].sum() + size)
        wanted = (target[part] + lent * known) / (target[part].sum() + lent)
        ratios[part] = np.log(wanted) - np.log(known)
    return ratios


def weigh(batch: pa.RecordBatch, ratios: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The log weight of each text of a batch, and its place in the draw as an order key."""
    weights = np.zeros(batch.num_rows)
    for first, data, offsets in chunks(batch.column("text")):
        buckets, owners = text_features(data, offsets)
        weights[first:first + len(offsets) - 1] = np.bincount(owners, ratios[buckets], len(offsets) - 1)
    ids = batch.column("doc_id").cast(pa.int64()).fill_null(0).to_numpy(zero_copy_only=False).astype(np.uint64)
    noise = mix(ids + np.uint64(seed * _AGAIN % (1 << 64)))
    uniform = ((noise >> np.uint64(11)).astype(float) + 0.5) / (1 << 53)
    drawn = weights - np.log(-np.log(uniform))
    # The bits of a double as an unsigned number that falls as the double rises.
    bits = drawn.view(np.uint64)
    falling = np.where(bits >> np.uint64(63), bits, ~bits ^ np.uint64(1 << 63))
    return weights, (falling >> np.uint64(64 - KEY_BITS)).astype(np.int64)


class Draw:
    """A fitted draw: the log ratios of the two models, every document's weight, and where the draw ends."""

    def __init__(self, docs: DataFrame, labels: DataFrame, seed: int = SEED) -> None:
        self.seed = seed
        self.ratios = log_ratios(count_features(target_rows(docs, labels)), count_features(docs))
        ratios = self.ratios

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                weights, keys = weigh(batch, ratios, seed)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(weights), pa.array(keys)],
                                                 names=["doc_id", "log_weight", "_key"])

        slim = docs.select(F.col("doc_id").cast("long"), "text")
        self.weighed = settle(slim.mapInArrow(run, "doc_id long, log_weight double, _key long"), "importance-weights")
        size = self.weighed.where(F.col("log_weight") >= -SLACK).count()
        rows = self.weighed.select("_key", F.lit(0).alias("_all"), F.lit(1).alias("_one"),
                                   F.lit(size).cast("long").alias("_limit"))
        end = first_beyond(rows, ["_all"], "_one").first()
        self.end = end["_end"] if end else 1 << KEY_BITS


def resample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that importance resampling keeps, with all their columns.

    As many are drawn as are like the target. Documents alike in id and text are drawn or left
    together. An empty or null text has weight 1 and is drawn like a text of no special kind.
    """
    draw = Draw(docs, labels)
    ratios, seed, end = draw.ratios, draw.seed, draw.end

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(weigh(batch, ratios, seed)[1] < end))

    return docs.mapInArrow(run, docs.schema)


def weigh_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The log weight of every document and whether the draw keeps it."""
    draw = Draw(docs, labels)
    return draw.weighed.select("doc_id", "log_weight", (F.col("_key") < draw.end).alias("kept"))
