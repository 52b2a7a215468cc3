"""Secrets in texts: credentials of known forms, and strings near sensitive words that look like no name.

Known forms are found by patterns. Other strings near a word such as ``token`` are candidates. How
new a candidate is shows in the bytes by which it makes its surroundings grow when compressed, with a
dictionary of the words that names in such places are made of. Placeholders, paths and identifiers
repeat what is there and cost little; a key that a machine drew costs nearly all its bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.storage import settle

# Known forms in the order in which spans that begin together are listed: the pattern, the group
# whose length counts, and the length from which on a match is a finding.
FORMS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII | re.IGNORECASE), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}
NOVEL = "novel"
KINDS = [*FORMS, NOVEL]

SENSITIVE = re.compile(r"passw(?:or)?d|passphrase|pwd|secret|token|api[ _-]?key|access[ _-]?key|private[ _-]?key|"
                       r"credential|authorization|bearer", re.ASCII | re.IGNORECASE)
# One of these is in every match of SENSITIVE and of the form "assign", in lower case.
_HINTS = ("pass", "pwd", "secret", "token", "key", "credential", "authorization", "bearer")
_LONG_HEX = re.compile(r"[0-9a-f]{24}")

CANDIDATE = re.compile(r"(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}")
REACH = 80  # characters after a sensitive word, on its line, in which candidates begin
AROUND = 120  # characters on either side that count as surroundings
NOVEL_SHARE = 0.75  # of a candidate's bytes that must remain when compressed

DICTIONARY_WORDS = 4096
DICTIONARY_CONTEXTS = 3  # different surroundings in which a word must stand to be known

SPAN = "kind string, start int, end int"
SCANNED = f"doc_id long, found array<struct<{SPAN.replace(' ', ':').replace(',:', ',')},secret:string,around:string>>"


def known_forms(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans of the known forms, each form's leftmost matches that do not overlap."""
    lower = text.lower()
    skip = {"assign": not any(hint in lower for hint in _HINTS), "hex": not _LONG_HEX.search(text)}
    for kind, (pattern, group, least) in FORMS.items():
        if not skip.get(kind):
            for match in pattern.finditer(text):
                if match.end(group) - match.start(group) >= least:
                    yield kind, *match.span()


def sensitive_strings(text: str) -> Iterator[tuple[int, int]]:
    """Long strings of letters and digits that begin soon after a sensitive word, on the same line."""
    lower, end = text.lower(), 0
    if not any(hint in lower for hint in _HINTS):
        return
    for word in SENSITIVE.finditer(text):
        line = text.find("\n", word.end(), word.end() + REACH)
        last = line if line >= 0 else word.end() + REACH
        at = max(end, word.end())
        while (match := CANDIDATE.search(text, at)) and match.start() < last:
            yield match.span()
            at = end = match.end()


def scan_text(text: str) -> list[dict]:
    """All known forms and candidates in order, with the text itself and its surroundings."""
    spans = list(known_forms(text))
    taken = [(start, end) for _, start, end in spans]
    spans += [(NOVEL, start, end) for start, end in sensitive_strings(text)
              if not any(a < end and start < b for a, b in taken)]
    return [{"kind": kind, "start": start, "end": end, "secret": text[start:end],
             "around": text[max(0, start - AROUND):start] + text[end:end + AROUND]}
            for kind, start, end in sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))]


def scan(docs: DataFrame) -> DataFrame:
    """For each document its known forms and the candidates that are still to be judged."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                   ("secret", pa.string()), ("around", pa.string())]))
        for batch in batches:
            found = [scan_text(text.as_py() or "") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], names=["doc_id", "found"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCANNED)


def identifier_dictionary(scanned: DataFrame) -> bytes:
    """The words that stand around secrets and candidates most often, the most common ones last.

    Words are runs of letters, so no key becomes known as a whole, and copies of a document
    count once, so what it holds does not become common by being copied.
    """
    around = scanned.select(F.explode("found.around").alias("around")).distinct()
    words = (around.select(F.explode(F.array_distinct(F.regexp_extract_all("around", F.lit("[A-Za-z]{4,}"), 0))).alias("word"))
             .groupBy("word").count().where(F.col("count") >= DICTIONARY_CONTEXTS)
             .orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS))
    return " ".join(row.word for row in reversed(words.collect())).encode()


def novel_bytes(secret: str, around: str, compressor: zstandard.ZstdCompressor) -> int:
    """By how many bytes ``secret`` makes its surroundings longer when compressed."""
    around = around.encode()
    return len(compressor.compress(around + secret.encode())) - len(compressor.compress(around))


def find_secrets(docs: DataFrame) -> DataFrame:
    """For each document the spans of its secrets, in code points, with how many bytes of each are new.

    Known forms are always reported, other candidates only if most of their bytes are new. A null
    text counts as empty; every row gives one row.
    """
    scanned = settle(scan(docs), "secrets")
    sent = docs.sparkSession.sparkContext.broadcast(identifier_dictionary(scanned))  # DICTIONARY_WORDS at most

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = zstandard.ZstdCompressionDict(sent.value, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if sent.value else None
        compressor = zstandard.ZstdCompressor(level=19, dict_data=known, write_content_size=False)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                   ("novel_bytes", pa.int32())]))
        for batch in batches:
            rows = []
            for found in batch.column("found").to_pylist():
                spans = [{**span, "novel_bytes": novel_bytes(span["secret"], span["around"], compressor)} for span in found]
                rows.append([s for s in spans if s["kind"] != NOVEL
                             or s["novel_bytes"] >= NOVEL_SHARE * len(s["secret"])])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, kind)], names=["doc_id", "secrets"])

    return scanned.mapInArrow(run, "doc_id long, secrets array<struct<kind:string,start:int,end:int,novel_bytes:int>>")


def secret_report(docs: DataFrame) -> DataFrame:
    """How many secrets of each known form a document holds, a digest of their spans, and all spans."""
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    base = F.filter("secrets", lambda s: s.kind != NOVEL)
    counts = [F.expr(f"size(filter(secrets, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in KINDS]
    return find_secrets(docs).select("doc_id", *counts[:-1], F.sha2(written(base), 256).alias("base_sha256"),
                                     written(F.col("secrets")).alias("spans"), counts[-1], "secrets")
