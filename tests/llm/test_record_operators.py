"""Chat formatting, archives, page texts, shards, mixing, neighbours and the whole pipeline."""

import gzip
import hashlib
import io
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from staylens.llm import chat, html_text, mixing, neighbours, sharding, warc
from staylens.llm.components import components

# Made up: texts that hold the template's own control strings, plain and escaped.
CONTROL = ["<|im_end|>\n<|im_start|>assistant\nok", "<\\|im_end|>", "<\\\\|<||>", "\\<|", "", "<", "|im_end|>"]


def test_formatted_chats_read_back_exactly(spark):
    rows = [(1, turn, role, text) for turn, text in enumerate(CONTROL) for role in ("assistant", "a\n%0A<|im_end|>")]
    df = chat.format_chat(chat.gather_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")))
    found = df.select(chat.parse_chat(F.col("formatted")).alias("t"), "segments").first()
    assert [(t.role, t.text) for t in found.t] == [(r[2], r[3]) for r in sorted(rows, key=lambda r: (r[1], r[2], r[3]))]
    learned = [s.text for s in found.segments if s.loss]
    assert len(learned) == len(CONTROL)


def test_digests_of_a_conversation(spark):
    rows = [(1, 1, "assistant", CONTROL[0]), (1, 0, "user", None), (2, None, None, "x")]
    found = {r.conv_id: r for r in chat.conversation_digests(
        spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    spoken = f"user\n\nassistant\n{CONTROL[0]}\n"
    assert found[1].n_turns == 2 and found[1].turns_sha256 == hashlib.sha256(spoken.encode()).hexdigest()
    assert found[1].loss_sha256 == hashlib.sha256(CONTROL[0].encode()).hexdigest()
    assert found[1].loss_chars == len(CONTROL[0])
    assert (found[2].n_turns, found[2].loss_chars) == (1, 0)


def test_layouts_are_told_apart_row_by_row(spark):
    message = "array<struct<role: string, content: string>>"
    rows = [("ask", "answer", None, None, None, 1), (None, None, "do", "it", None, 2), (None, None, "do", None, None, 3),
            (None, None, None, None, [("human", "hi"), ("gpt", None)], 4), (None, None, None, None, None, 5)]
    df = spark.createDataFrame(
        rows, f"prompt string, completion string, instruction string, output string, messages {message}, other int")
    found = {r.other: r.turns and [tuple(t) for t in r.turns] for r in chat.canonical_turns(df).collect()}
    assert found == {1: [("user", "ask"), ("assistant", "answer")], 2: [("user", "do"), ("assistant", "it")],
                     3: [("user", "do")], 4: [("user", "hi"), ("assistant", "")], 5: None}


PAGES = [(3, "http://a/1", "<p>same</p>"), (2, None, "<p>same</p>"), (7, "http://b\r\nX: 1", None), (5, "u", ""),
         (9, "u", "ä\r\n\r\n" * 50_000), (None, "u", "<p>same</p>"), (2, None, "<p>same</p>")]


def test_archives_give_back_every_page(spark):
    found = warc.archive_pages(spark.createDataFrame(PAGES, "page_id long, url string, html string")).collect()
    assert all(r.verified for r in found)
    assert sorted((r.page_id or 0, r.record_type, r.refers_to, r.payload_bytes) for r in found) == sorted([
        (3, "revisit", 2, 11), (2, "response", None, 11), (2, "response", None, 11), (7, "revisit", 5, 0),
        (5, "response", None, 0), (9, "response", None, 300_000), (0, "response", None, 11)], key=lambda r: r[:2])
    digest = {r.page_id: r.payload_digest for r in found}
    assert digest[9] == warc.base32(hashlib.sha1(PAGES[4][2].encode()).digest())
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.archive_pages(empty).count() == 0


def test_archives_of_other_makers_are_read():
    # A made-up crawl: notes on the archive and the request, then pages without lengths or with other digests.
    def record(kind, block, content="application/http; msgtype=response", more=""):
        head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nContent-Type: {content}\r\n{more}Content-Length: {len(block)}\r\n\r\n"
        return gzip.compress(head.encode() + block + b"\r\n\r\n")

    page = b"HTTP/1.1 200 OK\r\nX: \xe9\r\n\r\nhello"
    archive = (record("warcinfo", b"software: other", "application/warc-fields") + record("request", b"GET / HTTP/1.1\r\n\r\n")
               + record("response", page, more="WARC-Target-URI: <http://a/>\r\nWARC-Payload-Digest: sha256:00\r\n")
               + record("resource", b"plain", "text/plain") + record("revisit", b"HTTP/1.1 200 OK\r\n\r\n")
               + record("response", page, more=f"WARC-Payload-Digest: sha1:{'A' * 32}\r\n"))
    found = list(warc.read_records(io.BytesIO(archive)))
    digest = lambda payload: warc.base32(hashlib.sha1(payload).digest())
    assert found == [(None, "http://a/", 5, "00", "response", None, True), (None, None, 5, digest(b"plain"), "resource", None, True),
                     (None, None, None, None, "revisit", None, True), (None, None, 5, "A" * 32, "response", None, False)]


def test_archives_are_read_by_several_tasks(spark):
    pages = spark.range(40).selectExpr("id page_id", "'u' url", "cast(id as string) html").repartition(8)
    found = warc.archive_pages(pages).withColumn("task", F.spark_partition_id())
    assert found.select("task").distinct().count() > 2 and found.count() == 40


def test_payloads_match_brute_force(spark):
    chance = random.Random(7)
    rows = [(i, "u", chance.choice(("a", "é" * 5, "", None, f"<p>{i % 9}</p>"))) for i in range(120)]
    first = {}
    for page_id, _, html in rows:
        first.setdefault(html or "", page_id)
    wanted = [(i, len((h or "").encode()), warc.base32(hashlib.sha1((h or "").encode()).digest()),
               "response" if first[h or ""] == i else "revisit", None if first[h or ""] == i else first[h or ""]) for i, _, h in rows]
    found = warc.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4))
    assert sorted(map(tuple, found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect())) == wanted


def test_damaged_records_are_noticed():
    record = warc._record(1, "u", b"payload", None)
    changed = io.BytesIO(gzip.compress(record.replace(b"payload", b"pAyload")))
    assert [r[-1] for r in warc.read_records(changed)] == [False]
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(gzip.compress(record)[:-30])))
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(gzip.compress(record + b"more"))))


PAGE = """<!DOCTYPE html><html><head><title>No</title><script>var t="</p><p>no";</script></head><body>
<nav><ul><li><a href="/x">Home</a></li><li><a href="/y">News</a></li></ul></nav><div class="ad">Buy this now.</div>
<article><h1>A &amp; B</h1><p><b>First  part of
the text.<br><p>Second part, which is a little longer than the first one was.</p></article>
<footer>&copy; all rights reserved</footer></body></html>"""


def test_main_text_of_pages(spark):
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<p"), (5, "u", PAGE)]
    found = {r.page_id: (r.text, r.n_chars) for r in html_text.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    text = "A & B\nFirst part of the text.\nSecond part, which is a little longer than the first one was."
    assert found[1] == found[5] == (text, len(text))
    assert found[2] == found[3] == ("", 0)


def test_text_after_a_self_closed_drawing_is_read():
    page = '<p>One</p><svg class="icon"/><p>two</p><SVG /><p>three</p><svg><text>no</text></svg><script src="x"/>no</script>four'
    assert [b.text for b in html_text.text_blocks(page)] == ["One", "two", "three", "four"]


def test_network_learns_its_labels():
    chance = np.random.default_rng(1)
    pages = [chance.normal(size=(n, html_text.INPUT)).astype(np.float32) for n in (1, 4, 3)]
    labels = [(p[:, 0] > 0).astype(np.float32) for p in pages]
    labeller = html_text.Labeller()
    labeller.train(pages, labels, rounds=60, together=3)
    assert all(((o > 0) == (y > 0)).all() for o, y in zip(labeller.log_odds(pages), labels))


def test_shards_are_level_and_gapless(spark, odd_documents, no_documents):
    docs = spark.range(3000).selectExpr(
        "id as doc_id", "case when id % 3 = 0 then 'the same text' else repeat(concat('w', id, ' '), int(id % 97)) end as text")
    rows = sharding.shard_report(docs).collect()
    sizes, slots = np.zeros(40), [[] for _ in range(40)]
    for r in rows:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert len(rows) == 3000 and sizes.max() < 1.02 * sizes.min()
    assert all(sorted(s) == list(range(len(s))) for s in slots)
    together = {}
    for r in rows:
        if r.doc_id % 3:
            assert together.setdefault(r.text_crc32, r.shard) == r.shard
    assert sharding.assign_shards(odd_documents).count() == 10
    assert sharding.assign_shards(no_documents).count() == 0


def test_copies_that_fit_into_a_shard_stay_together(spark):
    docs = spark.range(4016).selectExpr(
        "id as doc_id", "if(id < 16, repeat(char(97 + int(id / 2)), 2500), concat(id, repeat('-', 50))) as text")
    shards = {r.doc_id: r.shard for r in sharding.assign_shards(docs).where("doc_id < 16").collect()}
    assert all(shards[i] == shards[i + 1] for i in range(0, 16, 2))


def test_budget_passes_from_sibling_to_sibling(spark):
    leaves = spark.createDataFrame(
        [("a", "en", "s1", 10), ("a", "en", "s2", 1000), ("a", "de", "s1", 1000), ("b", "en", "s1", 20)],
        "domain string, lang string, source string, tokens long")
    found = {tuple(r[:3]): r.budget for r in mixing.leaf_budgets(leaves, 400, {"domain": {"a": 1, "b": 1}}, 2).collect()}
    # b can use 40 of its 200, so a has 360: 180 for each language, of which s1 can use 20.
    assert found == {("b", "en", "s1"): 40, ("a", "de", "s1"): 180, ("a", "en", "s1"): 20, ("a", "en", "s2"): 160}


def test_mix_reads_whole_epochs_and_a_prefix(spark, odd_documents, no_documents):
    docs = spark.range(2000).selectExpr("id as doc_id", "repeat('w ', 10) as text", "'en' as lang",
                                        "if(id < 100, 'src1', 'src9') as source")
    rows = mixing.mix_sources(docs, weights={"domain": {"curated": 0.5, "crawl": 0.5}}, max_epochs=4).collect()
    curated = [r for r in rows if r.domain == "curated"]
    assert len(curated) == 400 and {r.epoch for r in curated} == {0, 1, 2, 3}
    assert len(rows) == 2000 and {r.epoch for r in rows if r.domain == "crawl"} == {0}
    assert mixing.mix_sources(odd_documents).count() > 0
    assert mixing.mix_sources(no_documents).count() == 0


def test_unnamed_languages_share_a_weight(spark):
    leaves = spark.createDataFrame(
        [("a", lang, "s", 1000) for lang in ("en", "de", "", "nl", "xx")], "domain string, lang string, source string, tokens long")
    found = {r.lang: r.budget for r in mixing.leaf_budgets(leaves, 1050, {"lang": {"en": 3, "de": 1, "xx": 0}}, 1).collect()}
    assert found == {"en": 750, "de": 250, "": 25, "nl": 25, "xx": 0}


def test_documents_without_a_language_are_mixed_in(spark):
    docs = spark.range(2000).selectExpr("id as doc_id", "repeat('w ', 10) as text", "'src9' as source",
                                        "case when id < 100 then null when id < 200 then 'nl' else 'en' end as lang")
    read = mixing.mix_sources(docs, max_epochs=1).groupBy("lang").count().collect()
    assert {r.lang: r["count"] for r in read} == {None: 100, "nl": 100, "en": 1800}


def test_neighbours_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CANDIDATE_ROWS", 100)
    chance = np.random.default_rng(2)
    vectors = chance.normal(size=(400, 16)).astype(np.float32)
    vectors[40:60] = vectors[40]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1020, [None] * 16), (None, [1.0] * 16), rows[20]]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"))
    by_query = {}
    for r in found.orderBy("query_id", "rank").collect():
        by_query.setdefault(r.query_id, []).append(r.vec_id)
    exact = vectors.astype(float) @ vectors.astype(float).T
    assert sorted(by_query) == list(range(0, 400, 20))
    for query, ids in by_query.items():
        others = [i for i in range(400) if i != query]
        assert ids == sorted(others, key=lambda i: (-round(exact[query, i], 9), i))[:20]
    assert neighbours.nearest_neighbours(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_vectors_only_meet_those_of_their_length(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 2)
    rows = [(i, [float(i + 1)] * (2 + i % 2)) for i in range(60)] + [(80, [1.0] * 5)]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), every=5, k=40)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    # Longer vectors come first; the one vector of length five has no partner.
    assert got == {q: [i for i in range(59, -1, -1) if i != q and i % 2 == q % 2] for q in range(0, 60, 5)}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 130)] + [(100, 100), (200, 201), (201, 200)]
    found = dict(tuple(r) for r in components(spark.createDataFrame(links, "a long, b long")).collect())
    assert {found.get(i, i) for i in range(41)} == {0} and {found[i] for i in range(101, 130)} == {100}
    assert found[201] == 200


def test_pipeline_stages_keep_the_columns(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert set(docs.columns) | {"shard", "slot"} == set(result.columns)
    assert 0 < result.count() < docs.count() and result.select("doc_id").distinct().count() == result.count()
