"""Documents with nearly equal sets of word n-grams, by vertical partitioning.

All n-grams have one global order, that of their hashes, and the order is cut into fragments.
Two sets that are similar enough differ in so few n-grams that they must agree on several
whole fragments, so documents are compared only where they share rare fragments. For a pair
that remains, the overlap is counted separately in each part of the order and summed.

Equal sets are one node from the start. Pairs inside a component are not looked at again,
which keeps a large group of near copies from being compared all with all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.components import components
from staylens.llm.storage import settle
from staylens.llm.words import WHITE_SPACE, chunks, mix, ngrams, split_words

WORDS = 5
PERCENT = 80  # shared n-grams per hundred in either set that make two documents near copies

SPARE_FRAGMENTS = 1.3  # fragments for each one in which two similar sets may differ
SKETCH_BITS = 1024
PARTS = 4  # parts of the order in which overlaps are counted
TILE_ROWS = 4096  # documents of one fragment that a task compares with as many others
STAR_ROUNDS = 3  # times that each set is compared with one other of its fragments before all are
EARLY_ROUNDS = 2  # rounds of joining components while more stars follow
PAIRS_AT_ONCE = 1 << 20
SENT_IDS = 1 << 20  # up to so many document ids are sent to every executor; more are joined

# Documents are compared within classes of similar size, each at most 1.4 times the last.
_EDGES = np.unique(np.ceil(1.4 ** np.arange(120)).astype(np.float64)).astype(np.uint64).astype(np.int64)
_EDGES = _EDGES[(_EDGES > 0)]


def shingle_sets(batch: pa.RecordBatch, n: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """The row number, id and sorted n-gram hashes of each text that has any.

    The id is a hash of the set. Words are runs of characters other than ASCII white space,
    with A to Z in lower case; fewer than ``n`` words count as one n-gram.
    """
    for first, data, offsets in chunks(batch.column("text")):
        grams = ngrams(split_words(data, offsets, WHITE_SPACE), n)
        for i in range(len(offsets) - 1):
            own = np.unique(grams.hashes[grams.first[i]:grams.first[i + 1]])
            if len(own):
                total = mix(np.array([own.sum(dtype=np.uint64) + np.uint64(len(own))]))
                yield first + i, int(total.view(np.int64)[0]), own


def may_differ(sizes: np.ndarray, percent: int) -> np.ndarray:
    """N-grams that stand in only one of two similar sets, at most, by the sum of their sizes."""
    return sizes * (100 - percent) // (100 + percent)


def fragments(own: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, int, int]]:
    """Hashes of the fragments by which a set is found, its size class, and how many must agree.

    A set joins its own class and, if a similar set may be in the next one, that class too.
    Where a set fills so few fragments that none might agree, its first n-grams are added:
    two similar sets always share one of those.
    """
    size = len(own)
    largest = size * 100 // percent
    for size_class in {int(np.searchsorted(_EDGES, s, side="right")) for s in (size, largest)}:
        differ = int(may_differ(2 * (_EDGES[size_class] - 1), percent))
        count = int(np.ceil(SPARE_FRAGMENTS * (differ + 1))) if differ else 1
        number = (own >> np.uint64(33)) * np.uint64(count) >> np.uint64(31)
        begins = np.flatnonzero(np.concatenate([[True], number[1:] != number[:-1]]))
        salt = np.uint64(size_class * 0x9E3779B97F4A7C15 % (1 << 64))
        found = mix(np.add.reduceat(mix(own), begins) + salt)
        agree = len(found) - differ
        if agree < 1:
            prefix = own[:size - (size * percent + 99) // 100 + 1]
            found, agree = np.concatenate([found, mix(prefix ^ salt)]), 1
        yield found.view(np.int64), size_class, agree


def describe_sets(docs: DataFrame, n: int) -> DataFrame:
    """For each document the size, id and sketch of its set; the id is null where there are no words.

    A bit of the sketch says whether an odd number of the set's n-grams fall on it. Two sets
    differ in at least as many n-grams as their sketches have different bits.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, sketches = [0] * batch.num_rows, [None] * batch.num_rows, [None] * batch.num_rows
            for row, set_id, own in shingle_sets(batch, n):
                bits = np.bincount((own & np.uint64(SKETCH_BITS - 1)).astype(np.int64), minlength=SKETCH_BITS) & 1
                sizes[row], ids[row], sketches[row] = len(own), set_id, np.packbits(bits.astype(bool)).tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                 pa.array(sketches, pa.binary())], names=["doc_id", "size", "set_id", "sketch"])

    return docs.mapInArrow(run, "doc_id long, size long, set_id long, sketch binary")


def shared_fragments(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """The rare fragments that several sets share, as (bucket, set_id).

    If a set must agree with any similar one on k fragments, its k - 1 most frequent ones can be
    left out, since both sets leave out fragments in the same order. A passage that many
    documents quote then brings no two of them together.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # of this task, so that copies are sent on once
        for batch in batches:
            columns: list[list[np.ndarray]] = [[], [], [], []]
            for _, set_id, own in shingle_sets(batch, n):
                if set_id in seen:
                    continue
                seen.add(set_id)
                for found, size_class, agree in fragments(own, percent):
                    size = len(found)
                    for column, values in zip(columns, (found, np.full(size, set_id), np.full(size, size_class, np.int32),
                                                        np.full(size, agree, np.int32))):
                        column.append(values)
            if columns[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns],
                                                 names=["bucket", "set_id", "class", "agree"])

    bucket = Window.partitionBy("bucket")
    shared = (docs.select("text").mapInArrow(run, "bucket long, set_id long, class int, agree int")
              .withColumns({"_least": F.min("set_id").over(bucket), "_most": F.max("set_id").over(bucket),
                            "_rows": F.count(F.lit(1)).over(bucket)})
              .where("_least != _most").drop("_least", "_most").distinct())
    own = Window.partitionBy("set_id", "class")
    return (shared.withColumns({"_place": F.row_number().over(own.orderBy("_rows", "bucket")),
                                "_shared": F.count(F.lit(1)).over(own)})
            .where("_place <= _shared - (agree - 1)").select("bucket", "set_id"))


def possible(sizes: tuple[np.ndarray, np.ndarray], sketches: tuple[np.ndarray, np.ndarray], percent: int) -> np.ndarray:
    """Whether pairs of sets may be similar, by their sizes and sketches; never false for those that are."""
    a, b = sizes
    fits = percent * np.maximum(a, b) <= 100 * np.minimum(a, b)
    bits = np.bitwise_count(sketches[0] ^ sketches[1]).sum(axis=1)
    return fits & (bits <= may_differ(a + b, percent))


def _sketches(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint64).reshape(-1, SKETCH_BITS // 64)


def possible_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) that may be similar."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (_sketches(batch.column(f"sketch_{x}")) for x in "ab")
            sizes = tuple(batch.column(f"size_{x}").to_numpy() for x in "ab")
            yield batch.filter(pa.array(possible(sizes, (a, b), percent))).select(["a", "b"])

    for x in "ab":
        pairs = pairs.join(sets.select(F.col("set_id").alias(x), F.col("size").alias(f"size_{x}"),
                                       F.col("sketch").alias(f"sketch_{x}")), x)
    return pairs.mapInArrow(run, "a long, b long")


def pairs_across(members: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) in different components that share a fragment and may be similar.

    ``members`` has (bucket, set_id, component, size, sketch). Very frequent fragments are cut
    into blocks, and every two blocks are a tile of their own.
    """
    tiles = F.ceil(F.count(F.lit(1)).over(Window.partitionBy("bucket")) / TILE_ROWS).cast("int")
    block = F.pmod(F.xxhash64("set_id"), F.col("_blocks")).cast("int")
    tiled = (members.withColumn("_blocks", tiles).withColumn("block", block)
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
             .select("bucket", F.least("block", "_other").alias("low"), F.greatest("block", "_other").alias("high"),
                     "block", "set_id", "component", "size", "sketch"))

    def compare(rows: pa.Table) -> np.ndarray:
        bucket, low, high, block, ids, component, size = (rows[c].to_numpy() for c in rows.column_names[:7])
        sketch = _sketches(rows["sketch"])
        new = (bucket[1:] != bucket[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])
        begins = np.flatnonzero(np.concatenate([[True], new]))
        start = np.repeat(begins, np.diff(np.concatenate([begins, [len(bucket)]])))
        earlier = np.arange(len(bucket)) - start
        ends = np.cumsum(earlier)
        found, at = [np.zeros((0, 2), np.int64)], 0
        while at < len(bucket):
            stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + PAIRS_AT_ONCE, side="right")))
            counts = earlier[at:stop]
            left = np.repeat(np.arange(at, stop), counts)
            right = np.arange(len(left)) - np.repeat(np.cumsum(counts) - counts, counts) + start[left]
            keep = (component[left] != component[right]) & ((low[left] == high[left]) | (block[left] != block[right]))
            left, right = left[keep], right[keep]
            keep = possible((size[left], size[right]), (sketch[left], sketch[right]), percent)
            pairs = np.stack([ids[left[keep]], ids[right[keep]]], axis=1)
            found.append(np.unique(np.sort(pairs, axis=1), axis=0))
            at = stop
        return np.unique(np.concatenate(found), axis=0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([rest, rows]) if rest is not None else rows
            keys = [rows[c].to_numpy() for c in ("bucket", "low", "high")]
            last = np.logical_and.reduce([k == k[-1] for k in keys])
            cut = int(np.argmax(last))  # rows are sorted, so the last tile may go on in the next batch
            if cut:
                yield _pairs(compare(rows.slice(0, cut).combine_chunks()))
            rest = rows.slice(cut)
        if rest is not None:
            yield _pairs(compare(rest.combine_chunks()))

    tile = ["bucket", "low", "high"]
    return tiled.repartition(*tile).sortWithinPartitions(*tile).mapInArrow(run, "a long, b long").distinct()


def _pairs(pairs: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def similar_pairs(pairs: DataFrame, sets: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose sets are similar, by their exact overlap.

    The sets are read again from one document each and cut into parts of the global order. The
    overlap of a pair is counted part by part and summed.
    """
    pairs = settle(pairs, "pairs")
    wanted = settle(pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
                    .join(sets.select("set_id", "doc_id"), "set_id"), "compared-sets")
    ids = wanted.select("doc_id").distinct()
    ids = F.broadcast(ids) if ids.count() <= SENT_IDS else ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for _, set_id, own in shingle_sets(batch, n):
                ends = np.searchsorted(own, [(i << 64) // PARTS for i in range(1, PARTS)])
                rows += [(set_id, part, len(own), piece.tobytes()) for part, piece in enumerate(np.split(own, ends))]
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.binary()))],
                names=["set_id", "part", "size", "grams"])

    parts = (docs.join(ids, "doc_id").select("text").mapInArrow(cut, "set_id long, part int, size long, grams binary")
             .groupBy("set_id", "part").agg(F.first("size").alias("size"), F.first("grams").alias("grams")))
    parts = settle(parts.join(wanted.select("set_id"), "set_id", "left_semi"), "set-parts")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = zip(batch.column("grams_a").to_pylist(), batch.column("grams_b").to_pylist())
            overlap = [len(np.intersect1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), True))
                       for a, b in grams]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("a", "b", "size")),
                                              pa.array(overlap, pa.int64())], names=["a", "b", "size", "overlap"])

    a = parts.select(F.col("set_id").alias("a"), "part", F.col("size").alias("size_a"), F.col("grams").alias("grams_a"))
    b = parts.select(F.col("set_id").alias("b"), "part", F.col("size").alias("size_b"), F.col("grams").alias("grams_b"))
    partial = (pairs.join(a, "a").join(b, ["b", "part"])
               .select("a", "b", (F.col("size_a") + F.col("size_b")).alias("size"), "grams_a", "grams_b")
               .mapInArrow(count, "a long, b long, size long, overlap long"))
    return (partial.groupBy("a", "b", "size").agg(F.sum("overlap").alias("overlap"))
            .where(F.col("overlap") * (100 + percent) >= F.col("size") * percent).select("a", "b"))


def near_copies(docs: DataFrame, n: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """For each document the size of its n-gram set and the smallest id among its near copies.

    Two documents are linked if they share at least ``percent`` of a hundred n-grams in either,
    and near copies are all that links connect. A text without words, or a null, is linked
    with nothing. Documents without id are described but not linked.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    named = docs.where(F.col("doc_id").isNotNull())
    described = settle(describe_sets(docs, n), "shingle-sets")
    buckets = settle(shared_fragments(named, n, percent), "shared-fragments")
    sets = (described.where("doc_id is not null and set_id is not null").groupBy("set_id")
            .agg(F.first("size").alias("size"), F.first("sketch").alias("sketch"), F.min("doc_id").alias("doc_id")))
    sets = settle(sets.join(buckets.select("set_id").distinct(), "set_id", "left_semi"), "candidate-sets")

    links = spark.createDataFrame([], "a long, b long")
    joined = spark.createDataFrame([], "set_id long, component long")
    for turn in range(STAR_ROUNDS + 1):
        # Sets that share a fragment but are not in one component yet.
        bucket = Window.partitionBy("bucket")
        apart = (buckets.join(joined, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
                 .withColumns({"_least": F.min("component").over(bucket), "_most": F.max("component").over(bucket)})
                 .where("_least != _most").select("bucket", "set_id", "component"))
        if turn < STAR_ROUNDS:
            # Each is compared with one other of its fragment, which joins most near copies.
            centre = F.min(F.struct(F.xxhash64("set_id", F.lit(turn)), "set_id", "component")).over(bucket)
            pairs = (apart.withColumn("_centre", centre).where("component != _centre.component")
                     .select(F.least("set_id", "_centre.set_id").alias("a"),
                             F.greatest("set_id", "_centre.set_id").alias("b")).distinct())
            pairs = possible_pairs(pairs, sets, percent)
        else:
            # What is still apart is compared with all others of its fragment.
            pairs = pairs_across(apart.join(sets.select("set_id", "size", "sketch"), "set_id"), percent)
        # Sets that get the same component are connected. While more stars follow, some that are
        # connected may still have different ones, and are then only compared once more.
        links = components(links.union(similar_pairs(pairs, sets, named, n, percent)).toDF("a", "b"),
                           EARLY_ROUNDS if turn < STAR_ROUNDS - 1 else None)
        joined = links.groupBy(F.col("node").alias("set_id")).agg(F.min("component").alias("component"))
    groups = described.join(joined, "set_id", "left").withColumn(
        "_group", F.coalesce("component", "set_id"))
    firsts = groups.where("_group is not null").groupBy("_group").agg(F.min("doc_id").alias("_first"))
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("_first", "doc_id"))
    return groups.join(firsts, "_group", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), own.alias("component_id"))


def keep_one(docs: DataFrame, n: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One document of each group of near copies, that with the smallest id, with all its columns.

    Documents without id stay. Of rows that share an id, all stay or go.
    """
    copies = near_copies(docs, n, percent).where("component_id != doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
