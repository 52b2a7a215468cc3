"""Secrets, ranked search and token links against plain Python versions."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from staylens.llm import ranked_search, secret_scan, token_links

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def ranked_by_force(docs, items, k):
    """Score every document for every item."""
    terms = lambda text: TERM.findall((text or "").translate(LOWER))
    held = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    sizes = [sum(c.values()) for _, c in held]
    total, length = sum(n > 0 for n in sizes), sum(sizes)
    holding = Counter(t for _, c in held for t in c)
    rows = []
    for item_id, text in items:
        asked = {t: math.floor(1000 * math.log((2 * total + 2) / (2 * holding[t] + 1))) for t in terms(text)}
        found = []
        for (doc_id, own), n in zip(held, sizes):
            damping = 50 + 50 * n * total // max(length, 1)
            score = sum(w * (10 ** 9 * own[t] // (1000 * own[t] + 20 * damping)) for t, w in asked.items() if own[t])
            if score > 0 and doc_id is not None:
                found.append((-score, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(found)[:k], 1)]
    return sorted(rows, key=str)


def search_case():
    chance = random.Random(4)
    vocabulary = [f"Term{i}" for i in range(200)]
    weights = [1 / (i + 1) for i in range(200)]
    text = lambda n: " ".join(chance.choices(vocabulary, weights, k=n))
    docs = [(i, text(chance.choice((1, 5, 40, 400)))) for i in range(400)]
    docs += [(400, docs[3][1]), (401, None), (402, ""), (403, " -- "), (404, "é 日本 Term7"), (None, "term1 term2")]
    items = [(i, text(chance.choice((1, 4, 20)))) for i in range(12)] + [(12, None), (13, "nowhere"), (14, "--"), (14, "日本 term1")]
    return docs, items


@pytest.mark.parametrize("bucket_documents", [1 << 15, 50])
def test_ranked_search_matches_brute_force(spark, monkeypatch, bucket_documents):
    monkeypatch.setattr(ranked_search, "BUCKET_DOCUMENTS", bucket_documents)
    docs, items = search_case()
    found = ranked_search.rank_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                                         spark.createDataFrame(items, "item_id long, text string"), k=10)
    assert sorted(map(tuple, found.collect()), key=str) == ranked_by_force(docs, items, 10)


def test_questions_are_answered_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUESTION_BYTES", 300)
    docs, items = search_case()
    found = ranked_search.rank_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                                         spark.createDataFrame(items, "item_id long, text string"), k=3)
    assert sorted(map(tuple, found.collect()), key=str) == ranked_by_force(docs, items, 3)


def test_ranked_search_of_odd_and_empty_tables(spark, odd_documents, no_documents):
    items = spark.createDataFrame([(1, "quiet river", "x"), (1, "quiet river", "y"), (None, "word", "x")],
                                  "item_id long, text string, score string")
    rows = ranked_search.rank_documents(odd_documents, items).collect()
    assert {(r.item_id, r.doc_id) for r in rows} == {(1, 1), (1, 6), (None, 4)}
    assert len(rows) == 4  # document 1 comes with the same text twice
    assert ranked_search.rank_documents(no_documents, items).count() == 0
    assert ranked_search.rank_documents(odd_documents, items.limit(0)).count() == 0


def spans_by_force(text):
    # The pattern's letters are spelt out so that no flag is needed.
    either = lambda word: "".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in word)
    names = "|".join([*map(either, ("password", "passwd", "secret", "token")), either("api") + "_?" + either("key")])
    forms = [("assign", rf"""(?:{names})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
             ("access", "AKIA[A-Z0-9]+", 0, 20), ("hex", "[0-9a-f]+", 0, 24)]
    found = [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for order, (kind, pattern, group, least) in enumerate(forms)
             for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
    return [span for *_, span in sorted(found)]


# All credentials below are made up for these tests.
HEX_KEY = hashlib.sha256(b"made up").hexdigest()[:40]
MADE_UP = [f'x = 1\ntoken = "{HEX_KEY}" end', "PassWord: hunter22, passwd=abc secret=\tabcdefgh", "é🙂 api_key='a-b.c=d/e' APIKEY = 12345",
           "AKIA" + "Q7" * 8 + " AKIA123 AKIAAKIA" + "Z" * 12, "deadbeef" * 3 + "g" + "f" * 23, None, "", "token = token = abcdefg",
           "ſecret=abcdefgh toKen=abcdefgh", ("word " * 5000) + "secret:=abcdefgh"]


def test_known_forms_match_plain_patterns(spark):
    chance = random.Random(5)
    parts = ["token", "Secret", "api_key", "apikey", "AKIA", "A1B2C3D4E5", "deadbeef", "0123", "=", ":", '"', "'", " ", "\n", "é", "x", "passwd"]
    texts = MADE_UP + ["".join(chance.choices(parts, k=60)) for _ in range(300)]
    found = secret_scan.secret_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(found) == len(texts)
    for row in found:
        wanted = spans_by_force(texts[row.doc_id])
        assert [s for s in row.spans.split(",") if s and not s.startswith("novel")] == wanted
        assert row.base_sha256 == hashlib.sha256(",".join(wanted).encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(s.startswith(k) for s in wanted) for k in ("assign", "access", "hex")]


def test_only_new_strings_near_sensitive_words_are_reported(spark):
    key = "Zk3vQ9xW7tLm2RbY8cHn5PdF"  # made up
    texts = [f"The bearer sent {key} along", f"The river sent {key} along",
             "the password is your_password_goes_here_1 as the password goes here", f"token for\n{key}"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    spans = {r.doc_id: r.spans for r in secret_scan.secret_report(docs).collect()}
    assert spans == {0: f"novel:16:{16 + len(key)}", 1: "", 2: "", 3: ""}


def test_secrets_of_odd_and_empty_tables(odd_documents, no_documents):
    rows = secret_scan.secret_report(odd_documents).collect()
    assert len(rows) == 10 and {r.spans for r in rows} == {""}
    assert secret_scan.secret_report(no_documents).count() == 0


@pytest.fixture(scope="module")
def vocabularies():
    return token_links.read_tokenizers()


def links_by_force(texts, files):
    """Encode whole texts, walk both token rows side by side, and count links over all documents."""
    whole = Tokenizer.from_str(files.byte_level)
    whole.encode_special_tokens = True
    aligner, docs = token_links.Aligner(files), []
    for text in texts:
        full = (" " + (text or "")).encode()
        a = whole.encode(full.decode(), add_special_tokens=False).ids
        b = aligner.pieces.encode(text or "")
        sides = [[aligner.bytes_a[i] for i in a], [aligner.bytes_b[i] for i in b]]
        if not text or any(b"".join(side) != full for side in sides):
            docs.append(None)
            continue
        groups, left, right, at, behind = [], [], [], 0, 0
        a, b = list(zip(a, sides[0])), list(zip(b, sides[1]))
        while a or b:
            own, tokens = (left, a) if at <= behind and a else (right, b)
            token, data = tokens.pop(0)
            own.append(token)
            at, behind = (at + len(data), behind) if own is left else (at, behind + len(data))
            if at == behind:
                groups.append((left, right))
                left, right = [], []
        docs.append(groups)
    links = [[(x, y) for left, right in groups or [] for x in left for y in right] for groups in docs]
    counts, most = Counter(pair for own in links for pair in set(own)), defaultdict(int)
    for (x, _), n in counts.items():
        most[x] = max(most[x], n)
    for i, (groups, own) in enumerate(zip(docs, links)):
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups or [])
        yield (i, sum(len(x) for x, _ in groups or []), sum(len(y) for _, y in groups or []), len(groups or []), len(own),
               sum(counts[p] == most[p[0]] for p in own), sum(counts[p] for p in own),
               hashlib.sha256(written.encode()).hexdigest() if groups else "")


def odd_texts():
    """Random texts full of what tokenizers treat in their own way."""
    chance = random.Random(6)
    parts = ["a", "b", "the", "ing", " ", "  ", "\n", "\t", "é", "日本", "🙂", "1", "22", ".", "<|endoftext|>", "<s>", "'s", "\xa0",
             "　", "\x00", "=====", "x" * 9, "\x85", "\x1c", "<0x41>", "é", "▁"]
    weights = [5, 5, 9, 9, 25, 3, 2, 1, 2, 1, 1, 2, 2, 3, *[1] * 12, 0.1]
    return ["".join(chance.choices(parts, weights, k=chance.randint(0, 40))) for _ in range(500)] + [
        None, "", " ", "  ", "a ", " a", "\n", " \n ", "the " * 3000]


@pytest.mark.parametrize("block_links", [1 << 22, 2000])
def test_token_links_match_brute_force(spark, monkeypatch, vocabularies, block_links):
    monkeypatch.setattr(token_links, "BLOCK_LINKS", block_links)
    monkeypatch.setattr(token_links, "KNOWN_WORDS", 500)
    monkeypatch.setattr(token_links, "CHUNK_CHARACTERS", 3000)
    texts = odd_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = sorted(map(tuple, token_links.align_documents(docs, vocabularies).collect()))
    assert found == list(links_by_force(texts, vocabularies))


def test_token_links_of_odd_and_empty_tables(odd_documents, no_documents, vocabularies):
    rows = token_links.align_documents(odd_documents, vocabularies).collect()
    assert len(rows) == 10 and sum(r.n_a == 0 for r in rows) == 2
    assert token_links.align_documents(no_documents, vocabularies).count() == 0
