"""Near copies, decontamination, quality and toxicity against plain Python versions."""

import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import functions as F

from staylens.llm import decontaminate, mixing, ngram_join, quality, toxicity
from staylens.llm.words import NOT_ALPHANUMERIC, WHITE_SPACE, chunks, ngrams, split_words


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def near_copy_texts(seed=1):
    """Texts of which some are edited copies of others, so that their likeness lies on both sides of the limit."""
    chance = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(12):
        base = chance.choices(vocabulary, k=chance.choice((3, 8, 40, 120, 300)))
        texts.append(base)
        for _ in range(8):
            copy = list(base)
            for _ in range(chance.randint(0, max(1, len(base) // 40))):
                copy[chance.randrange(len(copy))] = chance.choice(vocabulary)
            texts.append(copy)
    return [" ".join(t) for t in texts]


def groups_by_force(texts, n, percent):
    sets = []
    for text in texts:
        words = words_of(text)
        sets.append({tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_word_hashes_match_words():
    texts = ["One two  ONE", None, "", "two", "one\ntwo one"]
    (first, data, offsets), = chunks(pa.array(texts))
    words = split_words(data, offsets, WHITE_SPACE)
    assert first == 0 and np.diff(words.first).tolist() == [3, 0, 0, 1, 3]
    assert words.hashes[0] == words.hashes[2] == words.hashes[4] and words.hashes[1] == words.hashes[3]
    pairs = ngrams(words, 2)
    assert np.diff(pairs.first).tolist() == [2, 0, 0, 1, 2]
    assert pairs.hashes[:2].tolist() == pairs.hashes[3:].tolist()


def test_near_copies_match_brute_force(spark):
    texts = near_copy_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for n, percent in ((4, 85), (5, 80)):
        found = {r[0]: (r[1], r[2]) for r in ngram_join.near_copies(docs, n, percent).collect()}
        assert found == groups_by_force(texts, n, percent)


def test_near_copies_of_odd_rows(odd_documents, no_documents):
    found = ngram_join.near_copies(odd_documents).collect()
    assert len(found) == 10
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found if r.doc_id in (2, 3, 5)} == {
        (2, 0, 2), (3, 0, 3), (5, 0, 5)}
    assert ngram_join.near_copies(no_documents).count() == 0
    kept = ngram_join.keep_one(odd_documents)
    assert kept.columns == odd_documents.columns and kept.count() == 10


def overlap_by_force(texts, items):
    windows, result = defaultdict(set), {}
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    for name, text in items:
        words = split(text)
        size = min(13, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows[tuple(words[i:i + size])].add(name)
    for doc, text in enumerate(texts):
        words, found = split(text), set()
        hit = [False] * len(words)
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if names := windows.get(tuple(words[i:i + size])):
                    found |= names
                    hit[i:i + size] = [True] * size
        result[doc] = (len(words), sum(hit), sorted(map(str, found)))
    return result


def benchmark_case():
    chance = random.Random(2)
    word = lambda: f"w{chance.randrange(300)}"
    items = [(i, " ".join(word() for _ in range(chance.choice((2, 13, 14, 30))))) for i in range(20)] + [(20, None), (21, "--")]
    texts = []
    for i in range(60):
        parts = [" ".join(word() for _ in range(chance.randint(0, 60)))]
        if i % 3 == 0:
            quoted = items[chance.randrange(20)][1].split()
            parts.append("; ".join(quoted[chance.randrange(2):]).upper())
        texts.append(" ".join([*parts, " ".join(word() for _ in range(20))]))
    return items, [*texts, None, "", items[3][1] + " " + items[3][1]]


def test_benchmark_overlap_matches_brute_force(spark, monkeypatch):
    items, texts = benchmark_case()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    wanted = overlap_by_force(texts, items)
    for block_bytes in (1 << 25, 700):  # in one pass, and in several
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block_bytes)
        rows = decontaminate.benchmark_overlap(docs, benchmark).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, sorted(r["items"])) for r in rows} == wanted
    clean = {r.doc_id for r in decontaminate.remove_contaminated(docs, benchmark).collect()}
    assert clean == {d for d, (words, hit, _) in wanted.items() if not (hit and 20 * hit >= words)}


def test_items_without_id_are_searched_for(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (2, "e f g h"), (3, "x y")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(None, "b c d"), (None, "f g"), (7, "f g")], "item_id long, text string")
    rows = decontaminate.benchmark_overlap(docs, benchmark).orderBy("doc_id").collect()
    assert [(r.n_hit, r["items"], r.contaminated, r.longest_words, r.longest_item, r.longest_at) for r in rows] == [
        (3, [], True, 3, None, 1), (2, ["7"], True, 2, "7", 1), (0, [], False, 0, None, None)]
    assert [r.doc_id for r in decontaminate.remove_contaminated(docs, benchmark).collect()] == [3]


def test_longest_match_has_its_place(spark):
    item = " ".join(f"q{i}" for i in range(30))
    docs = spark.createDataFrame([(1, f"a b c {item} d"), (2, f"a {item.split('q20')[0]}")], "doc_id long, text string")
    rows = decontaminate.benchmark_overlap(docs, spark.createDataFrame([(9, item)], "item_id long, text string"))
    assert [(r.longest_words, r.longest_item, r.longest_at) for r in rows.orderBy("doc_id").collect()] == [
        (30, "9", 3), (20, "9", 1)]


def test_suffixes_are_in_order():
    words = split_words(*list(chunks(pa.array(["a b a b a b c a b a b a b a b a b a b a b a b a b d"])))[0][1:],
                        NOT_ALPHANUMERIC).hashes
    order, _ = decontaminate.suffix_array(words)
    codes = [*(words >> np.uint64(48)).tolist(), *[0] * 16]
    assert [codes[i:i + 16] for i in order] == sorted(codes[i:i + 16] for i in range(len(words)))


def test_decontamination_of_odd_rows(spark, odd_documents, no_documents):
    none = spark.createDataFrame([], "item_id long, text string")
    kept = decontaminate.remove_contaminated(odd_documents, none)
    assert kept.columns == odd_documents.columns and kept.count() == 10
    assert decontaminate.benchmark_overlap(no_documents, none).count() == 0


def quality_rows(count, seed=3):
    """Made-up prose, and made-up debris of three kinds."""
    chance = random.Random(seed)
    word = lambda: "".join(chance.choices("aeiourstnlm", k=chance.randint(2, 8)))
    for i in range(count):
        words = [word() for _ in range(chance.randint(12, 150))]
        if i % 5:
            yield i, " ".join(words).capitalize() + ".", 1
        else:
            yield i, (" | ".join(words), " ".join(w.upper() + "!!" for w in words), " ".join(words[:1] * 60))[i % 3], 0


def test_quality_keeps_prose_and_leaves_debris(spark):
    rows = list(quality_rows(600))
    docs = spark.createDataFrame([(i, text, "x") for i, text, _ in rows], "doc_id long, text string, kept string")
    labels = spark.createDataFrame([(i, good) for i, _, good in rows if i % 2], "doc_id long, quality int")
    kept = quality.resample(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, _, good in rows if good}
    weighed = quality.weigh_documents(docs, labels).collect()
    assert {r.doc_id for r in weighed if r.kept} == {i for i, _, good in rows if good}


def test_quality_of_odd_rows(odd_documents, no_documents, labels):
    assert quality.resample(odd_documents, labels).columns == odd_documents.columns
    assert quality.weigh_documents(odd_documents, labels).count() == 10
    assert quality.resample(no_documents, labels).count() == 0


def test_toxicity_on_held_out_texts(spark):
    chance = random.Random(4)
    word = lambda: "".join(chance.choices("aeiourstnlm", k=chance.randint(2, 8)))
    rows = []
    for i in range(1500):
        words = [word() for _ in range(60)]
        if i % 6 == 0:
            for _ in range(3):  # made-up insults that share a stem
                words[chance.randrange(60)] = chance.choice(("grobzak", "vilpunt")) + word()
        rows.append((i, " ".join(words), int(i % 6 == 0)))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int")
    scored = toxicity.score_documents(docs, labels).where("held_out").collect()
    assert len(scored) > 200 and all(0 <= r.score <= 1 for r in scored)
    assert np.mean([r.predicted == rows[r.doc_id][2] for r in scored]) > 0.98


def test_training_texts_are_found_by_many_tasks(spark):
    # Each text names the task that made it, so only texts of several tasks can be told apart.
    text = F.udf(lambda _: ("morning", "evening", "sunlight", "thunder")[TaskContext.get().partitionId()])
    toxic = F.udf(lambda i: int(i >= 300), "int")
    labelled = spark.range(0, 400, 1, 4).select(text("id").alias("text"), toxic("id").alias("toxic"))
    features, _, _ = toxicity.train(labelled)
    assert len(features)


def test_toxicity_of_odd_rows(odd_documents, no_documents, labels):
    scored = toxicity.score_documents(odd_documents, labels)
    assert scored.where("score between 0 and 1").count() == 10
    assert toxicity.score_documents(no_documents, labels).count() == 0


def test_prose_weighs_more_than_shuffled_words_and_lists_of_them():
    # Made-up prose: each word is followed by one of a few others. Raw text also has word salad and advertising.
    chance = np.random.default_rng(9)
    after = chance.integers(0, 300, (300, 4))
    def prose():
        words = [0]
        for step in chance.integers(0, 4, 59):
            words.append(after[words[-1], step])
        return [f"word{chr(97 + w % 26)}{chr(97 + w // 26)}" for w in words]
    shuffled = lambda: list(chance.permutation(prose()))
    spam = lambda: "buy cheap pills online now casino bonus".split() * 8

    def count(texts):
        total = np.zeros(quality.BUCKETS)
        for _, data, offsets in chunks(pa.array([" ".join(t) for t in texts])):
            total += np.bincount(quality.text_features(data, offsets)[0], minlength=quality.BUCKETS)
        return total

    ratios = quality.log_ratios(count([prose() for _ in range(12_000)]),
                                count([prose() for _ in range(12_000)] + [shuffled() for _ in range(1500)] + [spam() for _ in range(500)]))
    weight = lambda make: np.array([ratios[np.flatnonzero(c := count([make()]))] @ c[c > 0] for _ in range(100)])
    good = weight(prose)
    assert (good > 0).mean() > 0.95
    assert np.quantile(good, 0.05) > np.quantile(weight(shuffled), 0.95) and np.quantile(good, 0.05) > weight(spam).max()


def test_stages_leave_columns_of_any_name_alone(spark):
    item = " ".join(f"word{i}" for i in range(20))
    rows = [(i, text, "en", "src1", f"m{i}", "t", "d", "h") for i, text in enumerate(("one two three", item, None))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, _meta string, tokens string, "
                                       "domain string, _hit string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    kept = decontaminate.remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == [rows[0], rows[2]]
    mixed = mixing.mix_once(docs, 1.0)
    assert mixed.columns == docs.columns and sorted(map(tuple, mixed.collect())) == rows


def test_mixing_once_drops_only_what_the_weights_ask_for(spark):
    docs = spark.range(3000).selectExpr("id doc_id", "repeat('w ', 10) text", "'en' lang", "if(id < 1000, 'src1', 'src9') source")
    domains = {"domain": {"crawl": 0.6, "curated": 0.4}}
    mixed = mixing.mix_once(docs, 0.5, domains)  # 1,000 of 2,500 are 40 %
    assert {r["domain"]: round(r["share"], 2) for r in mixing.reached_weights(mixed).collect()} == {"crawl": 0.6, "curated": 0.4}
    assert mixed.count() == mixed.select("doc_id").distinct().count() == 2500
    assert mixing.mix_once(docs.where("id >= 990"), 0.75, domains).count() == 1507  # 10 curated ones: three quarters stay
