"""The best documents for each of many questions, ranked by the terms they share.

Every document is a vector with an impact for each term that a question asks for, and its score
is the sum of the impacts of the question's terms. Vectors are ordered by length and dealt into
buckets. A question of t terms scores at most the square root of t times a vector's length, so
once the longest vectors have set a threshold, whole buckets of shorter ones are passed over.
Within a bucket the largest impact of each term and the rest of each vector's length bound what
terms not yet looked at can add. Only documents that pass both bounds are scored, in integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.storage import settle
from staylens.llm.words import NOT_ALPHANUMERIC, chunks, split_words

BEST = 50
QUESTION_BYTES = 1 << 23  # questions that one pass over the documents answers
BUCKET_DOCUMENTS = 1 << 15

_SLACK = 1 + 1e-9  # for the rounding of bounds


class Questions(NamedTuple):
    """Questions by number: question i asks for ``terms[asked[first[i]:first[i + 1]]]``."""

    ids: pa.Array
    terms: np.ndarray
    asked: np.ndarray
    first: np.ndarray


class Collection(NamedTuple):
    """Documents that hold a term, all their terms with repeats, and a weight for each asked term."""

    documents: int
    length: int
    weights: np.ndarray


def questions(items: pa.Table) -> Questions:
    """The distinct terms of each text; a text that is null or has no term asks for nothing."""
    hashes, sizes = [np.zeros(0, np.uint64)], []
    for _, data, offsets in chunks(items["text"].combine_chunks()):
        words = split_words(data, offsets, NOT_ALPHANUMERIC)
        own = [np.unique(words.hashes[a:b]) for a, b in zip(words.first, words.first[1:])]
        hashes += own
        sizes += map(len, own)
    terms, asked = np.unique(np.concatenate(hashes), return_inverse=True)
    return Questions(items["item_id"].combine_chunks(), terms, asked, np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64))


def question_blocks(items: DataFrame) -> Iterator[Questions]:
    """All questions in blocks of about ``QUESTION_BYTES``; rows alike in id and text count once."""
    items = items.select("item_id", "text").distinct()
    count = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUESTION_BYTES + 1
    for number in range(count):
        yield questions(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == number).toArrow())


def _lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values))


def asked_terms(docs: DataFrame, asked: Questions) -> DataFrame:
    """For each document the number of its terms, and those asked for with how often they occur."""
    sent = docs.sparkSession.sparkContext.broadcast(asked.terms)  # at most about QUESTION_BYTES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        for batch in batches:
            for at, data, offsets in chunks(batch.column("text")):
                words = split_words(data, offsets, NOT_ALPHANUMERIC)
                number = np.searchsorted(known, words.hashes)
                number[number == len(known)] = 0
                hit = np.flatnonzero(known[number] == words.hashes) if len(known) else number[:0]
                text = np.searchsorted(words.first, hit, side="right") - 1
                codes, times = np.unique(text * max(1, len(known)) + number[hit], return_counts=True)
                text, number = np.divmod(codes, max(1, len(known)))
                first = np.searchsorted(text, np.arange(len(words.first)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[at:at + len(words.first) - 1], pa.array(np.diff(words.first)),
                     _lists(number.astype(np.int32), first), _lists(times, first)],
                    names=["doc_id", "length", "terms", "times"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, length long, terms array<int>, times array<long>")


def collection(held: DataFrame, asked: Questions) -> Collection:
    """Sizes of the whole collection, and the weight of each asked term by how few documents hold it."""
    documents, length = held.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    found = held.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()  # a row per asked term
    holding = np.zeros(len(asked.terms), np.int64)
    holding[found["term"].to_numpy()] = found["count"].to_numpy()
    weight = {n: math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in np.unique(holding).tolist()}
    return Collection(documents, length, np.array([weight[n] for n in holding.tolist()], np.int64))


def impacts(held: DataFrame, known: Collection) -> DataFrame:
    """The vector of each document, with its length.

    An impact grows with the term's weight and, ever more slowly, with its occurrences, and is
    smaller in documents that are long for the collection.
    """
    sent = held.sparkSession.sparkContext.broadcast(known)  # a number per asked term

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, total, weights = sent.value
        for batch in batches:
            first = np.asarray(batch.column("terms").offsets).astype(np.int64)
            part = slice(first[0], first[-1])
            terms, times = (np.asarray(batch.column(c).values)[part] for c in ("terms", "times"))
            damping = 50 + 50 * np.asarray(batch.column("length")) * documents // max(total, 1)
            damping = np.repeat(damping, np.diff(first))
            values = weights[terms] * (1_000_000_000 * times // (1000 * times + 20 * damping))
            owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
            squares = np.bincount(owner, values.astype(float) ** 2, minlength=len(first) - 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.sqrt(squares)), _lists(terms, first - first[0]),
                 _lists(values, first - first[0])], names=["doc_id", "norm", "terms", "impacts"])

    return held.mapInArrow(run, "doc_id long, norm double, terms array<int>, impacts array<long>").where(
        "norm > 0 AND doc_id IS NOT NULL")


class Bucket:
    """Vectors of one batch, by document and by term."""

    def __init__(self, batch: pa.RecordBatch, n_terms: int) -> None:
        self.doc_ids, self.norms = (np.asarray(batch.column(c)) for c in ("doc_id", "norm"))
        self.first = np.asarray(batch.column("terms").offsets).astype(np.int64)
        part = slice(self.first[0], self.first[-1])
        self.first -= self.first[0]
        self.terms, self.impacts = (np.asarray(batch.column(c).values)[part] for c in ("terms", "impacts"))
        self.longest = self.norms.max(initial=0)
        order = np.argsort(self.terms, kind="stable")
        self.rows = np.repeat(np.arange(len(self.norms)), np.diff(self.first))[order]
        self.by_term = self.impacts[order]
        self.begins = np.searchsorted(self.terms[order], np.arange(n_terms + 1))
        self.highest = np.zeros(n_terms, np.int64)
        some = np.flatnonzero(np.diff(self.begins))
        if len(some):
            self.highest[some] = np.maximum.reduceat(self.by_term, self.begins[some])

    def best(self, terms: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that score at least ``least``, above 0, with their scores; others may be left out."""
        if math.sqrt(len(terms)) * self.longest * _SLACK < least:
            return self.doc_ids[:0], self.impacts[:0]
        terms = terms[np.argsort(self.highest[terms], kind="stable")]
        most = np.cumsum(self.highest[terms])
        aside = int(np.searchsorted(most, least))  # these terms alone cannot reach the threshold
        added = most[aside - 1] if aside else 0
        postings = [np.arange(self.begins[t], self.begins[t + 1]) for t in terms[aside:]]
        at = np.concatenate([np.zeros(0, np.int64), *postings])
        rows, values = self.rows[at], self.by_term[at].astype(float)
        sums = np.bincount(rows, values, minlength=len(self.norms))
        left = np.maximum(self.norms ** 2 * _SLACK - np.bincount(rows, values ** 2, minlength=len(self.norms)), 0)
        bound = sums + np.minimum(added, np.sqrt(aside * left) * _SLACK)
        passed = np.flatnonzero((sums > 0) & (bound * _SLACK >= least))

        sizes = np.diff(self.first)[passed]
        at = np.arange(sizes.sum()) + np.repeat(self.first[passed] - np.cumsum(sizes) + sizes, sizes)
        wanted = np.zeros(len(self.highest), bool)
        wanted[terms] = True
        totals = np.concatenate([[0], np.cumsum(np.where(wanted[self.terms[at]], self.impacts[at], 0))])
        ends = np.cumsum(sizes)
        scores = totals[ends] - totals[ends - sizes]
        enough = scores >= max(least, 1)
        return self.doc_ids[passed[enough]], scores[enough]


def search(vectors: DataFrame, asked: Questions, k: int, least: np.ndarray | None = None) -> DataFrame:
    """The ``k`` best documents of each question in every task, none of them below ``least``."""
    least = np.zeros(len(asked.ids), np.int64) if least is None else least
    sent = vectors.sparkSession.sparkContext.broadcast((asked, least))  # at most about QUESTION_BYTES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, floor = sent.value
        floor = floor.copy()
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(floor)
        for batch in batches:
            bucket = Bucket(batch, len(asked.terms))
            for i in range(len(floor)):
                docs, scores = bucket.best(asked.asked[asked.first[i]:asked.first[i + 1]], floor[i])
                if len(docs):
                    docs, scores = np.concatenate([found[i][0], docs]), np.concatenate([found[i][1], scores])
                    order = np.lexsort((docs, -scores))[:k]
                    found[i] = docs[order], scores[order]
                    if len(order) == k:
                        floor[i] = max(floor[i], scores[order[-1]])
        sizes = [len(docs) for docs, _ in found]
        number = np.repeat(np.arange(len(found)), sizes).astype(np.int32)
        docs, scores = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (zip(*found) if found else ((), ())))
        yield pa.RecordBatch.from_arrays(
            [pa.array(number), asked.ids.take(pa.array(number)), pa.array(docs), pa.array(scores)],
            names=["question", "item_id", "doc_id", "score"])

    kind = {pa.int64(): "long", pa.int32(): "int"}.get(asked.ids.type, "string")
    return vectors.select("doc_id", "norm", "terms", "impacts").mapInArrow(
        run, f"question int, item_id {kind}, doc_id long, score long")


def best_of(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("question").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """The ``k`` highest-scoring documents of each item, best first, ties to the smaller id.

    Items are rows of (item_id, text), documents of (doc_id, text). Only scores above 0 count. A
    document without id counts in the collection but is not listed.
    """
    answers = None
    for asked in question_blocks(items):
        held = settle(asked_terms(docs, asked), "asked-terms")
        known = collection(held, asked)
        buckets = max(1, -(-known.documents // BUCKET_DOCUMENTS))
        vectors = settle(impacts(held, known).repartitionByRange(buckets, F.desc("norm"), F.xxhash64("doc_id"))
                         .sortWithinPartitions(F.desc("norm")).withColumn("bucket", F.spark_partition_id()), "vectors")
        longest = settle(best_of(search(vectors.where("bucket = 0"), asked, k), k), "longest-vectors")
        least = np.zeros(len(asked.ids), np.int64)
        for question, score in longest.where(F.col("rank") == k).select("question", "score").toLocalIterator():
            least[question] = score
        rest = search(vectors.where("bucket > 0"), asked, k, least)
        found = best_of(longest.drop("rank").union(rest), k).select("item_id", "rank", "doc_id", "score")
        answers = found if answers is None else answers.union(found)
    return answers
