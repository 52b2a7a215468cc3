"""Benchmark decontamination with suffix arrays over the training text.

Each task turns its documents into shards: the words of some documents in a row, and the
order of all places in that row by the words that follow. Every suffix of every benchmark
item is looked up in that order by binary search. This gives each verbatim match with its
place, and from matches in a row the longest ones. Documents that hold too much of a
benchmark are then removed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.words import NOT_ALPHANUMERIC, chunks, split_words

WINDOW = 13  # words in a row that make a match; an item of fewer words matches as a whole
SHARE = 20  # a document is contaminated if at least one in so many of its words is in a match
SHARD_BYTES = 1 << 22
BLOCK_BYTES = 1 << 25  # benchmark text that one pass over the documents looks for

_DEPTH = 16  # words by which suffixes are ordered; at least WINDOW, and a multiple of four


class Block(NamedTuple):
    """Benchmark items that one pass looks for: their words, and a window for every place to search."""

    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    names: list[str | None]


class Matches(NamedTuple):
    """What a batch of documents shares with the benchmark, one entry per document."""

    n_words: np.ndarray
    hit: list[np.ndarray]  # for each word whether it is in a match
    items: list[set[str]]
    longest: list[tuple[int, str | None, int]]  # words, item, and where it begins in the document


def _quads(words: np.ndarray) -> np.ndarray:
    """The leading 16 bits of four words in a row, for every place; zeros follow the last word."""
    codes = np.concatenate([words >> np.uint64(48), np.zeros(_DEPTH + 3, np.uint64)])
    size = len(codes) - 3
    return sum(codes[j:j + size] << np.uint64(48 - 16 * j) for j in range(4))


def suffix_array(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of ``words`` ordered by the ``_DEPTH`` words from there on, and the keys used.

    Most places are told apart by four words; only those that are not are ordered by the rest.
    """
    quads = _quads(words)
    order = np.argsort(quads[:len(words)], kind="stable")
    first = quads[order]
    same = first[1:] == first[:-1]
    tied = np.flatnonzero(np.concatenate([same, [False]]) | np.concatenate([[False], same])) if len(order) else order
    places = order[tied]
    order[tied] = places[np.lexsort([quads[places + at] for at in range(_DEPTH - 4, -1, -4)])]
    return order, quads


def _search(order: np.ndarray, quads: np.ndarray, keys: list[np.ndarray], after: bool) -> np.ndarray:
    """How many suffixes come before each key, or with ``after`` before or at it."""
    low, high = np.zeros(len(keys[0]), np.int64), np.full(len(keys[0]), len(order))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        place = order[np.minimum(middle, len(order) - 1)]
        below = np.full(len(low), after)
        for j in range(len(keys) - 1, -1, -1):
            quad = quads[place + 4 * j]
            below = (quad < keys[j]) | ((quad == keys[j]) & below)
        low = np.where(open_ & below, middle + 1, low)
        high = np.where(open_ & ~below, middle, high)
    return low


def find(words: np.ndarray, block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Every place in ``words`` where a window of the block begins, with the number of the window."""
    if not len(words) or not len(block.starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    order, quads = suffix_array(words)
    wanted = _quads(block.words)
    lower, upper = [], []
    for at in range(0, _DEPTH, 4):
        # Words after the end of a window may be anything: all zeros or all ones.
        free = np.clip(at + 4 - block.lengths, 0, 4).astype(np.uint64) * np.uint64(16)
        free = np.where(free == 64, ~np.uint64(0), (np.uint64(1) << (free % np.uint64(64))) - np.uint64(1))
        lower.append(wanted[block.starts + at] & ~free)
        upper.append(wanted[block.starts + at] | free)
    begin, end = _search(order, quads, lower, False), _search(order, quads, upper, True)
    counts = np.maximum(end - begin, 0)
    window = np.repeat(np.arange(len(counts)), counts)
    place = order[np.arange(len(window)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(begin, counts)]
    # The order only used 16 bits of each word; now whole words are compared.
    right = place + block.lengths[window] <= len(words)
    for j in range(WINDOW):
        here = np.flatnonzero(right & (block.lengths[window] > j))
        right[here] = words[place[here] + j] == block.words[block.starts[window[here]] + j]
    return place[right], window[right]


def match_texts(texts: pa.Array, block: Block) -> Matches:
    found = Matches(np.zeros(len(texts), np.int64), [], [], [])
    for first, data, offsets in chunks(texts, SHARD_BYTES):
        words = split_words(data, offsets, NOT_ALPHANUMERIC)
        counts = np.diff(words.first)
        found.n_words[first:first + len(counts)] = counts
        place, window = find(words.hashes, block)
        text = np.searchsorted(words.first, place, side="right") - 1
        length = block.lengths[window]
        inside = place + length <= words.first[text + 1]  # a match never runs on into the next text
        place, window, text, length = place[inside], window[inside], text[inside], length[inside]
        edges = np.bincount(place, minlength=len(words.hashes) + 1).astype(np.int64)
        edges -= np.bincount(place + length, minlength=len(words.hashes) + 1)
        hit = np.cumsum(edges)[:-1] > 0
        found.hit.extend(hit[words.first[i]:words.first[i + 1]] for i in range(len(counts)))
        items: list[set[str]] = [set() for _ in counts]
        longest: list[tuple[int, str | None, int]] = [(0, None, 0) for _ in counts]
        # Windows that follow each other in both texts form one longer match.
        item, shift = block.items[window], place - block.starts[window]
        order = np.lexsort((place, shift, item, text))
        place, item, shift, text, length = (x[order] for x in (place, item, shift, text, length))
        goes_on = (np.diff(text) == 0) & (np.diff(item) == 0) & (np.diff(shift) == 0) & (np.diff(place) == 1)
        begins = np.flatnonzero(np.concatenate([[True], ~goes_on])) if len(place) else np.zeros(0, np.int64)
        ends = np.concatenate([begins[1:], [len(place)]]) - 1 if len(place) else begins
        for i, size, name, at in zip(text[begins], place[ends] - place[begins] + length[ends], item[begins],
                                     place[begins]):
            if block.names[name] is not None:
                items[i].add(block.names[name])
            longest[i] = max(longest[i], (int(size), block.names[name], int(at - words.first[i])),
                             key=lambda m: (m[0], m[1] is not None, -m[2]))
        found.items.extend(items)
        found.longest.extend(longest)
    return found


def benchmark_block(items: pa.Table) -> Block:
    """The windows of a table of (item_id, text); an item without words has none."""
    texts = items["text"].combine_chunks()
    words, starts, lengths, owners, size = [np.zeros(0, np.uint64)], [], [], [], 0
    for first, data, offsets in chunks(texts):
        found = split_words(data, offsets, NOT_ALPHANUMERIC)
        for i, (begin, end) in enumerate(zip(found.first[:-1], found.first[1:])):
            windows = max(1, end - begin - WINDOW + 1) if end > begin else 0
            starts.append(size + begin + np.arange(windows))
            lengths.append(np.full(windows, min(WINDOW, end - begin)))
            owners.append(np.full(windows, first + i))
        words.append(found.hashes)
        size += len(found.hashes)
    join = [np.concatenate([np.zeros(0, np.int64), *x]) for x in (starts, lengths, owners)]
    return Block(np.concatenate(words), *join, [None if x is None else str(x) for x in items["item_id"].to_pylist()])


def benchmark_blocks(benchmark: DataFrame) -> Iterator[Block]:
    """The benchmark in blocks of about ``BLOCK_BYTES``, so the driver never holds more than one."""
    items = benchmark.where(F.col("text").isNotNull()).select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = size // BLOCK_BYTES + 1
    for number in range(count):
        yield benchmark_block(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == number).toArrow())


_STATE = "_hit binary, _items array<string>, _longest_words long, _longest_item string, _longest_at long"


def _with_state(batch: pa.RecordBatch, found: Matches) -> Matches:
    """Join the matches of this pass to those of the passes before."""
    if "_hit" not in batch.schema.names:
        return found
    state = {name: batch.column(name).to_pylist() for name in batch.schema.names if name.startswith("_")}
    for i, bits in enumerate(state["_hit"]):
        found.hit[i] = found.hit[i] | np.unpackbits(np.frombuffer(bits, np.uint8), count=len(found.hit[i])).astype(bool)
        found.items[i].update(state["_items"][i])
        before = (state["_longest_words"][i], state["_longest_item"][i], state["_longest_at"][i])
        found.longest[i] = max(before, found.longest[i], key=lambda m: (m[0], m[1] is not None))
    return found


def _state_arrays(found: Matches) -> list[pa.Array]:
    return [pa.array([np.packbits(h).tobytes() for h in found.hit], pa.binary()),
            pa.array([sorted(i) for i in found.items], pa.list_(pa.string())),
            *(pa.array(c, t) for c, t in zip(zip(*found.longest) if found.longest else ((), (), ()),
                                             (pa.int64(), pa.string(), pa.int64())))]


def _pass_over(docs: DataFrame, benchmark: DataFrame, schema: str,
               finish: Callable[[pa.RecordBatch, Matches], pa.RecordBatch]) -> DataFrame:
    """Look for one block after another and let ``finish`` make the rows of the last pass.

    Between passes a document carries which of its words were hit, so no shuffle is needed.
    """
    columns = docs.columns
    plain = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)

    def search(block: Block, last: bool) -> Callable:
        sent = docs.sparkSession.sparkContext.broadcast(block)  # at most about BLOCK_BYTES of text

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = _with_state(batch, match_texts(batch.column("text"), sent.value))
                own = batch.select(columns)
                if last:
                    yield finish(own, found)
                else:
                    names = [field.split()[0] for field in _STATE.split(", ")]
                    yield pa.RecordBatch.from_arrays([*own.columns, *_state_arrays(found)], names=[*columns, *names])
        return run

    waiting = None
    for block in benchmark_blocks(benchmark):
        if waiting is not None:
            docs = docs.mapInArrow(search(waiting, False), f"{plain}, {_STATE}")
        waiting = block
    return docs.mapInArrow(search(waiting, True), schema)


def _hits(found: Matches) -> np.ndarray:
    return np.array([h.sum() for h in found.hit], dtype=np.int64)


def _contaminated(found: Matches) -> np.ndarray:
    hits = _hits(found)
    return (hits > 0) & (SHARE * hits >= found.n_words)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all their columns.

    A null text has no words and stays. Items without text are not looked for.
    """
    # Other names meanwhile, so that no column meets those a pass adds.
    plain = docs.toDF(*["text" if c == "text" else f"column{i}" for i, c in enumerate(docs.columns)])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in plain.schema)
    kept = _pass_over(plain, benchmark, schema, lambda batch, found: batch.filter(pa.array(~_contaminated(found))))
    return kept.toDF(*docs.columns)


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """What every document shares with the benchmark: words hit, items, and the longest match.

    ``longest_at`` counts the words before the longest match; it and ``longest_item`` are null
    where nothing matches. An item without id counts for the words hit and the longest match,
    but has no name to be listed by.
    """
    def rows(batch: pa.RecordBatch, found: Matches) -> pa.RecordBatch:
        size, item, at = zip(*found.longest) if found.longest else ((), (), ())
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(found.n_words), pa.array(_hits(found)),
             pa.array([sorted(i) for i in found.items], pa.list_(pa.string())), pa.array(_contaminated(found)),
             pa.array(size, pa.int64()), pa.array(item, pa.string()),
             pa.array([a if n else None for n, a in zip(size, at)], pa.int64())],
            names=["doc_id", "n_words", "n_hit", "items", "contaminated", "longest_words", "longest_item",
                   "longest_at"])

    found = _pass_over(docs.select(F.col("doc_id").cast("long"), "text"), benchmark,
                       "doc_id long, n_words long, n_hit long, items array<string>, contaminated boolean, "
                       "longest_words long, longest_item string, longest_at long", rows)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "items",
                        "longest_words", "longest_item", "longest_at")
