"""Which tokens of two tokenizers stand for the same text, counted over a whole corpus.

Both tokenizers cut the same bytes. Where tokens of both end at the same byte, the text is cut
into groups, and every token of one side is linked with every token of the other in its group.
For each linked pair of ids the documents that hold it are kept as a compressed bitmap, with
further planes for how often each document holds it. Documents are numbered in blocks and a
pair has one set of bitmaps for each block, so those of different blocks are disjoint and their
counts add up. The same bitmaps then carry each pair's count back to the documents.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from itertools import chain, compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.storage import settle

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"

# A block ends after so many links, or as many documents as 16 bits can number.
BLOCK_LINKS = 1 << 22
BLOCK_DOCUMENTS = 1 << 16
CHUNK_CHARACTERS = 1 << 20
KNOWN_WORDS = 300_000  # beyond so many words a worker forgets rare ones
WORDS_AT_ONCE = 2000

# How byte-level tokenizers of this kind split a text before they join bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_ID_BITS, _PLACE_BITS = 24, 16

BLOCKS = ("block long, place int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
          "a int, b int, documents int, links long, planes array<binary>")
SCORED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
          "groups_sha256 string")

_CUT = re.compile(r"(?<=\S)(?= )")
_SPACES = re.compile(r"\s ")


class Tokenizers(NamedTuple):
    """The contents of a byte-level tokenizer's JSON file and of a sentence-piece model file."""

    byte_level: str
    pieces: bytes


def read_tokenizers(folder: str | None = None) -> Tokenizers:
    """Read both files from ``folder``, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_TOKENIZER), encoding="utf-8") as byte_level:
        with open(os.path.join(folder, PIECE_TOKENIZER), "rb") as pieces:
            return Tokenizers(byte_level.read(), pieces.read())


def byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves, the other bytes for characters from 256 on.
    """
    seen = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in seen]
    return {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Words(NamedTuple):
    """Tokens, groups and links of words, one entry per word; ``pairs`` holds the links of all."""

    right: np.ndarray  # whether both sides give back the word's bytes
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    pairs: np.ndarray
    groups: list[str]


class Aligner:
    """Aligns texts word by word, and remembers words.

    Neither tokenizer has tokens that go on over a space after another character, so a text may
    be cut there, and words put together from anywhere are encoded as they are on their own. If
    a piece has such a space, texts stay whole.
    """

    def __init__(self, files: Tokenizers) -> None:
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        byte = byte_of_character()
        ranks = {bytes(byte[c] for c in name): i for name, i in json.loads(files.byte_level)["model"]["vocab"].items()}
        self.byte_level = Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.pieces = SentencePieceProcessor(model_proto=files.pieces)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.vocab_size())]
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        self.bytes_b = [bytes([int(name[3:5], 16)]) if self.pieces.is_byte(i) else name.replace("▁", " ").encode()
                        for i, name in enumerate(names)]
        self.whole = any(re.search("[^▁]▁", name) for name in names)
        self.space = self.pieces.piece_to_id("▁")
        self.size_a, self.size_b = (np.array([len(x) for x in side]) for side in (self.bytes_a, self.bytes_b))
        most = max(len(self.bytes_a), len(self.bytes_b))
        self.written = np.array([f"{i}{mark}" for mark in ",|;" for i in range(most)], dtype=object).reshape(3, most)
        none = np.zeros(0, np.int64)
        self.known: dict[str, int] = {}
        self.words = Words(none.astype(bool), none, none, none, none, none.astype(np.uint64), [])
        self.first, self.used = np.zeros(1, np.int64), none

    def cut(self, text: str) -> list[str]:
        """The words of a text, each without the space before it; the text has one put before it."""
        if self.whole:
            return [text]
        if text[:1] == " " or _SPACES.search(text):
            return [word[1:] for word in _CUT.split(" " + text)]
        return text.split(" ")

    def numbers(self, cut: list[list[str]]) -> np.ndarray:
        """The numbers of all words in a row; new ones are aligned first."""
        if new := list(set().union(*cut) - self.known.keys()):
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.words = Words(*(old + own if isinstance(old, list) else np.concatenate([old, own])
                                 for old, own in zip(self.words, self.align(new))))
            self.first = np.concatenate([[0], np.cumsum(self.words.n_links)])
        found = np.fromiter(map(self.known.__getitem__, chain.from_iterable(cut)), np.int64)
        self.used = np.bincount(found, minlength=len(self.known)) + np.pad(self.used, (0, len(new)))
        return found

    def forget(self) -> None:
        """Forget the words that came only once."""
        keep = self.used > 1
        old, self.used = self.words, self.used[keep]
        self.known = {word: i for i, word in enumerate(compress(self.known, keep.tolist()))}
        self.words = Words(*(x[keep] for x in old[:5]), old.pairs[np.repeat(keep, old.n_links)],
                           list(compress(old.groups, keep.tolist())))
        self.first = np.concatenate([[0], np.cumsum(self.words.n_links)])

    def encode(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, list[int]]]:
        """Tokens of both sides for runs of words, with the bytes of each word.

        A word that either side does not give back byte for byte has none.
        """
        text = " ".join(words)
        a, b = self.byte_level.encode_to_numpy(" " + text, disallowed_special=()), self.pieces.encode(text) or [self.space]
        if b"".join([self.bytes_a[i] for i in a.tolist()]) == (" " + text).encode() == b"".join([self.bytes_b[i] for i in b]):
            yield a.astype(np.int64), np.array(b, np.int64), [len(word.encode()) + 1 for word in words]
        elif len(words) > 1:
            yield from self.encode(words[:len(words) // 2])
            yield from self.encode(words[len(words) // 2:])
        else:
            yield np.zeros(0, np.int64), np.zeros(0, np.int64), [0]

    def align(self, words: list[str]) -> Words:
        # White space at the end of a word would be encoded together with the space after it.
        cuts = [0, *(i for i, word in enumerate(words, 1) if not word or word[-1].isspace()), len(words)]
        runs = [words[at:min(at + WORDS_AT_ONCE, end)] for begin, end in zip(cuts, cuts[1:])
                for at in range(begin, end, WORDS_AT_ONCE)]
        a, b, sizes = zip(*(found for run in runs for found in self.encode(run)))
        a, b, sizes = np.concatenate(a), np.concatenate(b), np.concatenate(sizes).astype(np.int64)
        ends_a, ends_b, ends = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b]), np.cumsum(sizes)
        shared = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(shared, ends_a), np.searchsorted(shared, ends_b)
        in_a, in_b = np.bincount(group_a, minlength=len(shared)), np.bincount(group_b, minlength=len(shared))
        before_b, through_a = np.cumsum(in_b) - in_b, np.cumsum(in_a)

        partners = in_b[group_a]
        left = np.repeat(np.arange(len(a)), partners)
        right = np.arange(len(left)) - np.repeat(np.cumsum(partners) - partners - before_b[group_a], partners)
        pairs = (a[left] << _ID_BITS | b[right]).astype(np.uint64)

        # All tokens as text with the mark that follows, the sides of a group one after the other.
        written = np.empty(len(a) + len(b), dtype=object)
        last_a, last_b = np.diff(group_a, append=-1) != 0, np.diff(group_b, append=-1) != 0
        written[np.arange(len(a)) + before_b[group_a]] = self.written[last_a.astype(int), a]
        written[np.arange(len(b)) + through_a[group_b]] = self.written[2 * last_b.astype(int), b]

        of_word = lambda ends_of_parts: np.searchsorted(ends_of_parts, ends, side="right")
        through_words_a, through_words_b, groups = of_word(ends_a), of_word(ends_b), of_word(shared)
        links = np.concatenate([[0], np.cumsum(in_a * in_b)])[groups]
        written, through = written.tolist(), [0, *(through_words_a + through_words_b).tolist()]
        return Words(sizes > 0, *(np.diff(x, prepend=0) for x in (through_words_a, through_words_b, groups, links)), pairs,
                     ["".join(written[begin:end]) for begin, end in zip(through, through[1:])])


class Block:
    """Documents numbered one after another, and their links as (pair, place) codes."""

    def __init__(self, number: int) -> None:
        self.number, self.rows, self.codes, self.size = number, [], [], 0

    def full(self) -> bool:
        return self.size >= BLOCK_LINKS or len(self.rows) >= BLOCK_DOCUMENTS

    def bitmaps(self) -> dict[str, pa.Array]:
        """For each pair how many documents hold it, its links, and the planes of its multiplicities.

        Plane k holds the documents whose number of links has bit k set. A plane is a sorted list
        of 16-bit places, of an even number of bytes, or, where that is shorter, a bit for every
        place, in an odd number of bytes.
        """
        codes = np.concatenate(self.codes) if self.codes else np.zeros(0, np.uint64)
        self.codes = []
        codes.sort()
        begins = np.flatnonzero(np.diff(codes, prepend=~codes[:1]))
        times = np.diff(begins, append=len(codes))
        codes = codes[begins]
        pair, place = codes >> np.uint64(_PLACE_BITS), (codes & np.uint64(BLOCK_DOCUMENTS - 1)).astype("<u2")
        begins = np.flatnonzero(np.diff(pair, prepend=~pair[:1]))
        ids, owner = pair[begins], np.repeat(np.arange(len(begins)), np.diff(begins, append=len(pair)))
        documents = np.diff(begins, append=len(pair))
        links = np.add.reduceat(times, begins) if len(begins) else begins

        # The planes of a pair follow one another, from 0 to its highest; one of them may be empty.
        highest = np.frexp(np.maximum.reduceat(times, begins))[1] if len(begins) else begins
        first = np.concatenate([[0], np.cumsum(highest)])
        slots, held = [first[:0]], [place[:0]]
        for k in range(int(highest.max(initial=0))):
            at = np.flatnonzero(times >> k & 1)
            slots.append(first[owner[at]] + k)
            held.append(place[at])
        slots, held = np.concatenate(slots), np.concatenate(held)
        held = held[np.argsort(slots, kind="stable")]  # places stay in order
        sizes = 2 * np.bincount(slots, minlength=first[-1])
        ends = np.cumsum(sizes) // 2
        dense = -(-len(self.rows) // 8) | 1
        parts, sent = [], 0
        for i in np.flatnonzero(sizes > dense):
            begin = ends[i] - sizes[i] // 2
            bits = np.zeros(8 * dense, bool)
            bits[held[begin:ends[i]]] = True
            parts += [held[sent:begin].tobytes(), np.packbits(bits).tobytes()]
            sent = ends[i]
        data = b"".join([*parts, held[sent:].tobytes()])
        offsets = np.concatenate([[0], np.cumsum(np.where(sizes > dense, dense, sizes))]).astype(np.int32)
        planes = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        return {"a": pa.array((ids >> np.uint64(_ID_BITS)).astype(np.int32)),
                "b": pa.array((ids & np.uint64((1 << _ID_BITS) - 1)).astype(np.int32)),
                "documents": pa.array(documents.astype(np.int32)), "links": pa.array(links),
                "planes": pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), planes)}

    def batches(self) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
        types = [pa.string() if name == "groups_sha256" else pa.int64() for name in names]
        rows = {name: pa.array(column, kind) for name, column, kind in zip(names, zip(*self.rows), types)}
        yield _batch(self.number, len(self.rows), rows | {"place": pa.array(range(len(self.rows)), pa.int32())})
        pairs = self.bitmaps()
        yield _batch(self.number, len(pairs["a"]), pairs)


_ARROW = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "array<binary>": pa.list_(pa.binary())}


def _batch(block: int, size: int, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    fields = dict(field.split() for field in BLOCKS.split(", "))
    columns = {"block": pa.array(np.full(size, block))} | columns
    return pa.RecordBatch.from_arrays(
        [columns[name] if name in columns else pa.nulls(size, _ARROW[kind]) for name, kind in fields.items()],
        names=list(fields))


_aligners: dict[int, Aligner] = {}


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int | None, str]]]:
    chunk, size = [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            text = text.as_py() or ""
            chunk.append((doc_id, text))
            size += len(text)
            if size >= CHUNK_CHARACTERS:
                yield chunk
                chunk, size = [], 0
    if chunk:
        yield chunk


def _blocks(aligner: Aligner, chunks: Iterator[list[tuple[int | None, str]]], first: int) -> Iterator[Block]:
    block = Block(first)
    for chunk in chunks:
        cut = [aligner.cut(text) if text else [] for _, text in chunk]
        if len(aligner.known) > KNOWN_WORDS:
            aligner.forget()
        ids = aligner.numbers(cut)
        words = aligner.words
        ends = np.cumsum([len(c) for c in cut])
        begins = ends - [len(c) for c in cut]
        sums = [np.concatenate([[0], np.cumsum(x[ids])]) for x in (~words.right, *words[1:5])]
        wrong, *counts = (x[ends] - x[begins] for x in sums)
        for i, (doc_id, _) in enumerate(chunk):
            own = ids[begins[i]:ends[i]] if not wrong[i] else ids[:0]
            if len(own):
                text = "".join([words.groups[word] for word in own.tolist()])[:-1]
                row = (*(int(c[i]) for c in counts), hashlib.sha256(text.encode()).hexdigest())
                links = words.n_links[own]
                at = np.arange(links.sum()) + np.repeat(aligner.first[own] - np.cumsum(links) + links, links)
                block.codes.append(words.pairs[at] << np.uint64(_PLACE_BITS) | np.uint64(len(block.rows)))
                block.size += len(at)
            else:
                row = (0, 0, 0, 0, "")
            block.rows.append((doc_id, *row))
            if block.full():
                yield block
                block = Block(block.number + 1)
    if block.rows:
        yield block


def link_blocks(docs: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """Blocks of documents: a row per document, with ``a`` null, and one per linked pair of ids.

    A document whose text is null or empty, or is not given back by both tokenizers byte for
    byte, has no tokens. Repeated rows and ids count as documents of their own.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tokenizers)  # two vocabulary files

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(sent.value)
        if key not in _aligners:
            _aligners.clear()
            _aligners[key] = Aligner(sent.value)
        first = TaskContext.get().partitionId() << 32
        for block in _blocks(_aligners[key], _chunks(batches), first):
            yield from block.batches()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, BLOCKS)


def pair_counts(blocks: DataFrame) -> DataFrame:
    """For each linked pair of ids the documents that hold it, its links, and whether it is a best one.

    The best partners of an id of the first tokenizer are those it shares most documents with.
    """
    counts = (blocks.where("a IS NOT NULL").groupBy("a", "b")
              .agg(F.sum("documents").alias("documents"), F.sum("links").alias("links")))
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))
    return counts.join(most, "a").select("a", "b", "documents", "links", (F.col("documents") == F.col("most")).alias("best"))


def places(planes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every place in an array of planes, and the number of the plane that holds it."""
    offsets, data = (np.frombuffer(b, t) if b else np.zeros(0, t) for b, t in zip(planes.buffers()[1:], ("<i4", "u1")))
    offsets = offsets[planes.offset:planes.offset + len(planes) + 1]
    sizes = np.diff(offsets)
    dense = np.flatnonzero(sizes % 2)
    owner, held = [], []
    for i in dense:
        held.append(np.flatnonzero(np.unpackbits(data[offsets[i]:offsets[i + 1]])))
        owner.append(np.full(len(held[-1]), i))
    listed = np.where(sizes % 2, 0, sizes)
    keep = np.repeat(sizes % 2 == 0, sizes)
    held.append(data[offsets[0]:offsets[-1]][keep].view("<u2").astype(np.int64) if len(sizes) else sizes)
    owner.append(np.repeat(np.arange(len(sizes)), listed // 2))
    return np.concatenate(held), np.concatenate(owner)


def _add_scores(rows: pa.Table, postings: pa.Table) -> pa.Table:
    size = (max(rows["place"].to_pylist()) if rows.num_rows else -1) + 1
    n_best, count_sum = np.zeros(size, np.int64), np.zeros(size, np.int64)
    for batch in postings.to_batches():
        lists = batch.column("planes")
        offsets = np.asarray(lists.offsets)
        at, plane = places(lists.values[offsets[0]:offsets[-1]])
        pair = np.repeat(np.arange(len(lists)), np.diff(offsets))
        times = (1 << (np.arange(len(pair)) - np.repeat(offsets[:-1] - offsets[0], np.diff(offsets))))
        documents, best = (np.asarray(batch.column(c)).astype(np.int64) for c in ("total", "best"))
        np.add.at(count_sum, at, (times * documents[pair])[plane])
        np.add.at(n_best, at, (times * best[pair])[plane])
    place = np.asarray(rows["place"])
    made = {"n_best": pa.array(n_best[place]), "count_sum": pa.array(count_sum[place])}
    return pa.table({name: made.get(name, rows[name] if name in rows.column_names else None)
                     for name in (field.split()[0] for field in SCORED.split(", "))})


def document_links(blocks: DataFrame) -> DataFrame:
    """For each document its tokens, groups and links, and how common its links are in the corpus.

    ``n_best`` counts its links that are best ones, and ``count_sum`` adds up the number of
    documents that hold each link. One task scores a block at a time, which is of bounded size.
    """
    counts = pair_counts(blocks).select("a", "b", F.col("documents").alias("total"), "best")
    postings = (blocks.where("a IS NOT NULL").select(F.col("block").alias("of_block"), "a", "b", "planes")
                .join(counts, ["a", "b"]).select("of_block", "planes", "total", "best"))
    rows = blocks.where("a IS NULL").drop("a", "b", "documents", "links", "planes")
    return rows.groupBy("block").cogroup(postings.groupBy("of_block")).applyInArrow(_add_scores, SCORED)


def align_documents(docs: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """Align both tokenizers on every text and score the documents' links by their corpus counts."""
    return document_links(settle(link_blocks(docs, tokenizers), "token-links"))
