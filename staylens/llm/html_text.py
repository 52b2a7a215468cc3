"""Main text of web pages, found by a recurrent network that labels every block of text.

A page is read as the sequence of its text blocks. Each block is described by the names on its
path of open elements, by hashes of its words, and by a few measures. A bidirectional LSTM
reads the sequence in both ways, so a block is judged with all others of its page in view. The
network is small, runs on numpy, and is trained on invented pages when a job starts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staylens.llm.html_layouts import MARK, PageMaker, known_names, name_parts
from staylens.llm.words import WHITE_SPACE, chunks, split_words

# Elements that begin a new block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr html label legend li main menu nav ol optgroup option p pre search "
    "section select summary table tbody td textarea tfoot th thead tr ul".split())
# Elements whose content is never text of the page.
SILENT_TAGS = frozenset("head iframe noscript object script style svg template title".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that an open paragraph does not hold.
_CLOSES_P = BLOCK_TAGS - {"button", "label", "legend", "option", "optgroup", "select", "textarea", "summary", "caption"}

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*>", re.S)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_HIDDEN = re.compile(r"\bhidden\b|display\s*:\s*none", re.I)
_END = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in SILENT_TAGS}

# What a block's path tells: its tags, the names that invented pages use, and whether it is hidden.
# Other names, such as generated ones, say nothing.
PATH_NAMES = {name: i for i, name in enumerate(sorted({f"<{tag}>" for tag in BLOCK_TAGS} | known_names() | {"hidden"}))}
PATH_SIZE, WORD_SIZE, MEASURES = len(PATH_NAMES), 24, 4
INPUT = PATH_SIZE + WORD_SIZE + MEASURES
HIDDEN = 20
TRAINING_PAGES = 1500
PAGES_TOGETHER = 512
STEPS_TOGETHER = 1 << 15  # steps of padded sequences that are read at once; a longer page is read alone


class TextBlock(NamedTuple):
    text: str
    path: frozenset[int]  # places of the names on the path in the input vector
    linked: int  # characters inside links


@lru_cache(maxsize=1 << 16)
def _places(tag: str, attributes: str) -> tuple[int, ...]:
    """Where the names of an element stand in the input vector: its tag and the parts of class, id and role."""
    names = {f"<{tag}>"}
    if tag not in ("html", "body"):  # their names describe the whole page
        for _, *values in _NAMES.findall(attributes):
            names |= name_parts("".join(values))
    if _HIDDEN.search(attributes):
        names.add("hidden")
    return tuple(sorted(PATH_NAMES[n] for n in names if n in PATH_NAMES))


def text_blocks(html: str) -> list[TextBlock]:
    """The text blocks of a page in order, with references decoded and white space made one space.

    Line breaks and inline elements do not end a block. Unclosed and stray tags are tolerated. The
    time taken grows with the length of the page, however deep its elements are nested.
    """
    blocks: list[TextBlock] = []
    opened: Counter[str] = Counter()  # elements by tag
    named: Counter[int] = Counter()  # elements by place of a name
    stack: list[tuple[str, tuple[int, ...]]] = []
    pieces: list[str] = []
    linked = at = 0

    def finish() -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            blocks.append(TextBlock(text, frozenset(named), linked))
        pieces.clear()
        linked = 0

    def leave() -> str:
        tag, places = stack.pop()
        opened[tag] -= 1
        for place in places:
            named[place] -= 1
            if not named[place]:
                del named[place]
        return tag

    def close(tag: str) -> None:
        while opened[tag] and leave() != tag:
            pass

    while (token := _TOKEN.search(html, at)) is not None:
        if token.start() > at:
            piece = unescape(html[at:token.start()])
            pieces.append(piece)
            if opened["a"]:
                linked += len(piece)
        at = token.end()
        ends, tag, attributes = token[1], (token[2] or "").lower(), token[3]
        if not tag:
            continue
        if not ends and tag in SILENT_TAGS - {"head"}:
            # Of these elements only svg can close itself.
            if tag != "svg" or not attributes.endswith("/"):
                end = _END[tag].search(html, at)
                at = end.end() if end else len(html)
            continue
        if tag in BLOCK_TAGS:
            finish()
        elif tag == "br":
            pieces.append(" ")
        if ends:
            close(tag)
        elif tag not in VOID_TAGS:
            if tag in _CLOSES_P:
                close("p")
            if tag in ("li", "option", "td", "tr", "dd", "dt") and stack and stack[-1][0] == tag:
                leave()
            stack.append((tag, _places(tag, attributes.strip())))
            opened[tag] += 1
            named.update(stack[-1][1])
    pieces.append(unescape(html[at:]))
    finish()
    return blocks


def block_vectors(blocks: list[TextBlock]) -> np.ndarray:
    """One input vector per block: names on the path, shares of word hashes, and measures of the text."""
    vectors = np.zeros((len(blocks), INPUT), np.float32)
    for i, block in enumerate(blocks):
        vectors[i, list(block.path)] = 1
    sizes = np.array([len(b.text) for b in blocks], np.float32)
    for first, data, offsets in chunks(pa.array([b.text for b in blocks], pa.large_string())):
        words = split_words(data, offsets, WHITE_SPACE)
        counts = np.diff(words.first)
        owner = np.repeat(np.arange(len(counts)), counts)
        bucket = (words.hashes >> np.uint64(32)).astype(np.int64) % WORD_SIZE
        table = np.bincount(owner * WORD_SIZE + bucket, minlength=len(counts) * WORD_SIZE).reshape(-1, WORD_SIZE)
        rows = slice(first, first + len(counts))
        vectors[rows, PATH_SIZE:PATH_SIZE + WORD_SIZE] = table / np.maximum(counts, 1)[:, None]
        vectors[rows, -1] = np.log1p(counts) / 5
    vectors[:, -2] = np.log1p(sizes) / 8
    vectors[:, -3] = np.array([b.linked for b in blocks], np.float32) / np.maximum(sizes, 1)
    vectors[:, -4] = [b.text[-1] in ".!?:" for b in blocks]
    return vectors


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequences as one array (time, page, input), which steps are real, and each page's steps in reverse."""
    sizes = np.array([len(p) for p in pages])
    steps = np.arange(sizes.max())[:, None]
    inputs = np.zeros((len(steps), len(pages), INPUT), np.float32)
    for i, page in enumerate(pages):
        inputs[:len(page), i] = page
    return inputs, steps < sizes, np.where(steps < sizes, sizes - 1 - steps, steps)


class Labeller:
    """A bidirectional LSTM with one output per step: the log odds that a block is main text."""

    def __init__(self, seed: int = 5) -> None:
        chance = np.random.default_rng(seed)
        self.weights = {"out": np.zeros(2 * HIDDEN), "bias": np.zeros(1)}
        for way in ("on", "back"):
            self.weights[f"{way}.input"] = chance.normal(0, 0.15, (INPUT, 4 * HIDDEN))
            self.weights[f"{way}.state"] = chance.normal(0, 0.15, (HIDDEN, 4 * HIDDEN))
            # Cells keep their content at first: the second quarter belongs to the forget gates.
            self.weights[f"{way}.bias"] = np.repeat([0.0, 1.0, 0.0, 0.0], HIDDEN)
        self.weights = {name: w.astype(np.float32) for name, w in self.weights.items()}

    def _read(self, way: str, inputs: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Run one direction and return the state after every step; ``keep`` collects what training needs."""
        gates = inputs @ self.weights[f"{way}.input"] + self.weights[f"{way}.bias"]
        state = cell = np.zeros((inputs.shape[1], HIDDEN), np.float32)
        states = np.empty((*inputs.shape[:2], HIDDEN), np.float32)
        for t in range(len(inputs)):
            z = gates[t] + state @ self.weights[f"{way}.state"]
            take, hold, show = np.split(_sigmoid(z[:, :3 * HIDDEN]), 3, axis=1)
            new = np.tanh(z[:, 3 * HIDDEN:])
            before, cell = (state, cell), hold * cell + take * new
            seen = np.tanh(cell)
            state = states[t] = show * seen
            if keep is not None:
                keep.append((*before, take, hold, show, new, seen))
        return states

    def _learn(self, way: str, inputs: np.ndarray, kept: list, slopes: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the weights of one direction, from those of its states."""
        d_state = d_cell = np.zeros((inputs.shape[1], HIDDEN), np.float32)
        d_gates = np.empty((*inputs.shape[:2], 4 * HIDDEN), np.float32)
        d_weights = np.zeros_like(self.weights[f"{way}.state"])
        for t in range(len(inputs) - 1, -1, -1):
            state, cell, take, hold, show, new, seen = kept[t]
            d_state = d_state + slopes[t]
            d_cell = d_cell + d_state * show * (1 - seen ** 2)
            d_gates[t] = np.concatenate([d_cell * new * take * (1 - take), d_cell * cell * hold * (1 - hold),
                                         d_state * seen * show * (1 - show), d_cell * take * (1 - new ** 2)], axis=1)
            d_weights += state.T @ d_gates[t]
            d_state, d_cell = d_gates[t] @ self.weights[f"{way}.state"].T, d_cell * hold
        return {f"{way}.state": d_weights, f"{way}.bias": d_gates.sum(axis=(0, 1)),
                f"{way}.input": inputs.reshape(-1, INPUT).T @ d_gates.reshape(-1, 4 * HIDDEN)}

    def log_odds(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """The log odds of every block of every page."""
        inputs, real, reverse = _padded(pages)
        page = np.arange(len(pages))
        states = np.concatenate([self._read("on", inputs), self._read("back", inputs[reverse, page])[reverse, page]], 2)
        odds = states @ self.weights["out"] + self.weights["bias"]
        return [odds[:len(p), i] for i, p in enumerate(pages)]

    def train(self, pages: list[np.ndarray], labels: list[np.ndarray], rounds: int = 8, rate: float = 0.01,
              together: int = 50) -> None:
        """Fit by gradient descent with momentum and a step for every weight (Adam)."""
        mean = {name: np.zeros_like(w) for name, w in self.weights.items()}
        square = {name: np.zeros_like(w) for name, w in self.weights.items()}
        order = sorted(range(len(pages)), key=lambda i: len(pages[i]))  # pages of like length go together
        groups = [order[i:i + together] for i in range(0, len(order), together)]
        chance, count = np.random.default_rng(3), 0
        for turn in range(rounds):
            for group in chance.permutation(len(groups)):
                chosen = groups[group]
                inputs, real, reverse = _padded([pages[i] for i in chosen])
                page = np.arange(len(chosen))
                wanted = np.zeros(real.shape, np.float32)
                for column, i in enumerate(chosen):
                    wanted[:len(labels[i]), column] = labels[i]
                kept_on, kept_back = [], []
                turned = inputs[reverse, page]
                on = self._read("on", inputs, kept_on)
                back = self._read("back", turned, kept_back)[reverse, page]
                states = np.concatenate([on, back], axis=2)
                error = (_sigmoid(states @ self.weights["out"] + self.weights["bias"]) - wanted) * real / real.sum()
                slopes = error[:, :, None] * self.weights["out"]
                steps = {"out": np.einsum("tp,tph->h", error, states), "bias": error.sum(keepdims=True).reshape(1)}
                steps |= self._learn("on", inputs, kept_on, slopes[:, :, :HIDDEN])
                steps |= self._learn("back", turned, kept_back, slopes[:, :, HIDDEN:][reverse, page])
                count += 1
                pace = rate * (1 - turn / rounds)
                for name, slope in steps.items():
                    mean[name] += 0.1 * (slope - mean[name])
                    square[name] += 0.01 * (slope ** 2 - square[name])
                    step = mean[name] / (1 - 0.9 ** count) / (np.sqrt(square[name] / (1 - 0.99 ** count)) + 1e-8)
                    self.weights[name] -= (pace * step).astype(np.float32)


def trained_labeller(pages: int = TRAINING_PAGES, seed: int = 11) -> Labeller:
    """A network trained on invented pages; the same arguments always give the same network."""
    maker, vectors, labels = PageMaker(seed), [], []
    for _ in range(pages):
        blocks = text_blocks(maker.page())
        labels.append(np.array([MARK in b.text for b in blocks], np.float32))
        vectors.append(block_vectors([b._replace(text=b.text.replace(MARK, "") or "-") for b in blocks]))
    labeller = Labeller()
    labeller.train(vectors, labels)
    return labeller


def main_texts(pages: list[str], labeller: Labeller) -> list[str]:
    """The main text of each page: its blocks that the network accepts, one on a line."""
    found = [text_blocks(page) for page in pages]
    texts = [""] * len(pages)
    group: list[int] = []
    for i in [*sorted((i for i, blocks in enumerate(found) if blocks), key=lambda i: len(found[i])), None]:
        if group and (i is None or (len(group) + 1) * len(found[i]) > STEPS_TOGETHER):
            vectors = block_vectors([b for j in group for b in found[j]])
            ends = np.cumsum([len(found[j]) for j in group])[:-1]
            for j, odds in zip(group, labeller.log_odds(np.split(vectors, ends))):
                texts[j] = "\n".join(b.text for b, o in zip(found[j], odds) if o > 0)
            group = []
        if i is not None:
            group.append(i)
    return texts


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every page (page_id, url, html) and its length in characters.

    A page without html or without main text gets an empty text. Very long pages are read whole,
    each on its own.
    """
    labeller = trained_labeller()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, PAGES_TOGETHER):
                part = batch.slice(at, PAGES_TOGETHER)
                texts = main_texts([h or "" for h in part.column("html").to_pylist()], labeller)
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()),
                     pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return pages.selectExpr("cast(page_id as long) page_id", "url", "html").mapInArrow(
        run, "page_id long, url string, text string, n_chars long")
