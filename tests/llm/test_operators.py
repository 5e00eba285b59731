"""Each operator against a brute-force version, an exact round trip or held-out labels, on small rows with odd ones."""

import collections
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from aqueduct.llm import (bitpacking, components, decontamination, jaccard, language_model, licences, neighbours, packing, personal_data, quality,
                          url_reputation)
from aqueduct.llm.tokens import PieceEncoder
from aqueduct.llm.url_reputation import Rule

DOCUMENT = "doc_id long, text string, score string, spans string"  # the last two clash with result names
TOKENIZERS = ("byte_bpe_50k.json", "word_bpe_49k.json")


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark, texts):
    return spark.createDataFrame([(k, t, None, "x") for k, t in enumerate(texts)], DOCUMENT)


def made_up_texts(seed=1, n=60):
    """Random words with copies, near copies, and odd texts."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(n)]
    for k in range(0, 30, 3):
        near = texts[k].split(" ")
        near[rng.randrange(len(near))] = "other"
        texts += [texts[k], " ".join(near)]
    return [*texts, None, "", " ", "one", "One", "two words", " ".join(rng.choices(words, k=30_000))]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_pieces_encode_like_whole_texts(name):
    encoder = PieceEncoder(tokenizer_path(name))
    odd = [" ", "  a", "a  b", "a ", "a\n b", "it's don't", "É́ é", "İ ΣΑΣ", "ab1 2c", "x!! **y", "日本 語", "a\x85 b", "\r\n\r\n",
           "a.\nB.\nc d", "a\n\nb c", "\na b", "a b\n", "a\r\nb c", "a\n'll b", " a\nb"]
    for text in [*odd, *filter(None, made_up_texts())]:
        assert encoder.encode(text, 7).tolist() == [*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 7]


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 31])
def test_bit_packing_reads_back_any_range(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1000)
    packed = bitpacking.pack_bits(ids, bits)
    assert len(packed) == 8 * bits * 16
    for first, count in ((0, 1000), (63, 2), (64, 64), (999, 1), (500, 0)):
        assert bitpacking.unpack_bits(packed, bits, first, count).tolist() == ids[first:first + count].tolist()


def test_token_files_round_trip(spark, scratch):
    texts, path = made_up_texts(), tokenizer_path("byte_bpe_50k.json")
    bitpacking.write_ids(documents(spark, texts), f"{scratch}/ids", path, end=0)
    encoder, before = PieceEncoder(path), 0
    found = bitpacking.read_ids(spark, f"{scratch}/ids").orderBy("doc").collect()
    assert [r.doc for r in found] == list(range(len(texts)))
    for r, text in zip(found, texts, strict=True):
        ids = encoder.encode(text, 0)
        assert (r.start, r.n_tokens, r.ids_crc32, r.ids) == (before, len(ids), zlib.crc32(ids), ids.tolist())
        before += len(ids)


def test_packing_places_every_token_once_without_padding(spark):
    texts, path = made_up_texts(), tokenizer_path("word_bpe_49k.json")
    rows = packing.pack_documents(documents(spark, texts), path, end=2).collect()
    encoder, whole, windows = PieceEncoder(path), collections.defaultdict(list), collections.defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.start, r.offset)):
        whole[r.doc_id] += r.ids
        windows[r.sequence_id].append(r)
    assert all(whole[k] == encoder.encode(t, 2).tolist() for k, t in enumerate(texts))
    for pieces in windows.values():
        assert sum(p.length for p in pieces) == pieces[0].window_size <= 4096
        assert pieces[0].window_size & (pieces[0].window_size - 1) == 0


def test_benchmark_matches_equal_brute_force(spark):
    texts = [t for t in made_up_texts() if t is None or len(t) < 5000]
    items = [(1, " ".join(texts[0].split()[:15])), (2, "One"), (3, None), (4, ""), (1, texts[4]), (None, "two words")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    word, windows = re.compile(r"[0-9a-z\x80-\U0010ffff]+"), collections.defaultdict(set)
    for name, text in items:
        w = word.findall((text or "").lower())
        for k in range(max(len(w) - 9, min(1, len(w)))):
            windows[tuple(w[k:k + 10])].add(name)
    for block_words in (1 << 20, 1):  # one pass, and one for each item
        found = (decontamination.find_matches(documents(spark, texts), benchmark, block_words=block_words)
                 .select("doc_id", "n_words", decontamination.hit_words(F.col("matches")).alias("hit"), F.array_distinct("matches.item").alias("items")).collect())
        for r in found:
            w, hit, names = word.findall((texts[r.doc_id] or "").lower()), set(), set()
            for key, owners in windows.items():
                for k in range(len(w) - len(key) + 1):
                    if tuple(w[k:k + len(key)]) == key:
                        hit.update(range(k, k + len(key)))
                        names |= owners
            assert (r.n_words, r.hit, set(r["items"])) == (len(w), len(hit), {n if n is None else str(n) for n in names})
    assert decontamination.remove_contaminated(documents(spark, texts), benchmark.limit(0)).count() == len(texts)


@pytest.mark.parametrize("parts", [(1000, 400_000), (3, 500)])
def test_similar_documents_equal_brute_force(spark, monkeypatch, parts):
    monkeypatch.setattr(jaccard, "PART_DOCUMENTS", parts[0])
    monkeypatch.setattr(jaccard, "PART_SHINGLES", parts[1])
    texts = made_up_texts(n=30)
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if w else set())
    component, links = list(range(len(sets))), [0] * len(sets)
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                links[a], links[b] = links[a] + 1, links[b] + 1
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    found = jaccard.similar_documents(documents(spark, texts), words=3, percent=90).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == [(k, len(s), component[k], links[k]) for k, s in enumerate(sets)]


def test_long_texts_with_a_shared_passage_stay_apart(spark):
    rng = np.random.default_rng(5)
    passage = " ".join(f"shared{k}" for k in range(60))
    texts = [" ".join([passage, *(f"w{v}" for v in rng.integers(0, 10**6, 3000))]) for _ in range(6)]
    texts.append(texts[2] + " and a new ending")
    found = jaccard.similar_documents(documents(spark, texts), words=5, percent=80).orderBy("doc_id").collect()
    low = found[0]["doc_id"]
    assert [r["component_id"] - low for r in found] == [0, 1, 2, 3, 4, 5, 2]
    assert [r["n_links"] for r in found] == [0, 0, 1, 0, 0, 0, 1]


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    assert {r.node: r.component for r in components.connected(edges).collect()} == {**dict.fromkeys(range(1, 41), 0), 101: 100}


def test_base_spans_equal_plain_patterns():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    rng = random.Random(2)
    for _ in range(5000):
        text = "".join(rng.choices("a@.1-+ 2(5_", k=rng.randint(0, 40)))
        found = collections.defaultdict(list)
        for kind, pattern in patterns.items():
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                if (kind == "email" or kind == "ip" and all(int(p) < 256 for p in m[0].split(".")) or kind == "phone" and 10 <= len(digits) <= 15
                        or kind == "card" and 14 <= len(digits) <= 19 and personal_data.passes_luhn(digits)):
                    found[kind].append(m.span())
        got = collections.defaultdict(list)
        for kind, *span in personal_data.base_spans(text):
            got[kind].append(tuple(span))
        assert got == found


def test_tagger_decodes_stretches_like_the_whole_and_spares_plain_text(spark):
    tagger = personal_data.train_tagger()
    rng = np.random.default_rng(3)
    common = np.array([4, 5, 6, 16, 20, 22, 23, 148, 151, 260])
    for _ in range(200):
        shapes = rng.choice(common, rng.integers(1, 12))
        whole = tagger._viterbi(tagger.scores(shapes)[None], np.array([False]), np.array([False]))[0]
        assert tagger.labels(shapes).tolist() == whole.tolist()
    # The credential and the numbers are made up for this test.
    texts = ['set token = "0123456789abcdef0123456789abcdef01234567" now', "write to a.b@example.org or +1 (499) 555-0103", "nothing to see here", None, ""]
    found = personal_data.find_personal_data(documents(spark, texts), tagger, masked=True).orderBy("doc_id").collect()
    assert [r.text for r in found] == ["set token = <SECRET> now", "write to <EMAIL> or <PHONE>", "nothing to see here", None, ""]


def test_learned_spans_stay_where_patterns_match_only_a_part():
    tagger = personal_data.train_tagger()
    # The credential is made up for this test; the digits in its middle pass as a card number.
    secret = '"abcdef0a1b2c3d' + "e4111111111111111f" + 'abcdef0a1b"'
    text = f"set token = {secret} now"
    card = text.index("4111")
    secret_at = text.index('"')
    base, spans = personal_data.all_spans(text, tagger)
    assert base == [("card", card, card + 16)]
    assert spans == [("secret", secret_at, secret_at + len(secret)), *base]
    assert personal_data.mask(text, spans) == "set token = <SECRET> now"


def test_quality_learns_from_document_labels(spark):
    rng = random.Random(4)
    good = [" ".join(rng.choices(["the", "river", "was", "calm", "and", "cold."], k=rng.randint(5, 300))) for _ in range(80)]
    texts = [g if k % 2 else g.upper().replace(" ", "!! ") for k, g in enumerate(good)] + [None, ""]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(k, k % 2) for k in range(60)] + [(999, 1), (61, None)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality.score_documents(docs, quality.fit(docs, labels)).collect()}
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[k] > 0.5) == (k % 2 == 1) for k in range(60, 80))
    assert quality.score_documents(docs, quality.fit(docs, labels.limit(0))).where("score < 0.99").count() == 0


def test_language_model_is_normalised_and_counts_are_exact(spark, monkeypatch):
    mass = np.random.default_rng(1).random(language_model.CLASSES) + 1
    model = language_model.LogBilinear.unigram(mass)
    model.target = np.random.default_rng(2).normal(size=model.target.shape)
    everything = np.arange(language_model.CLASSES)
    assert np.exp(model.log_probabilities(everything * 0 + 3, everything * 0 + 9, everything)).sum() == pytest.approx(1)
    monkeypatch.setattr(language_model, "HEAD_WORDS", 50)
    texts = made_up_texts()
    tokens = [[*(t or "").lower().split(), None] for t in texts]
    counts = collections.Counter(w for k, t in enumerate(tokens) if k % 3 for w in t)
    total = sum(counts.values())
    for r in language_model.score_texts(documents(spark, texts), F.col("doc_id") % 3 != 0).collect():
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))
        assert r.score < 0


def test_language_model_learns_from_texts_at_every_place(spark):
    texts = ["red green" if k % 800 < 100 else "up down over under" for k in range(8000)]
    rows = language_model.score_texts(documents(spark, texts).coalesce(1), F.lit(True)).where("doc_id in (0, 799)").collect()
    assert len(rows) == 2 and all(r.score > r.base_score + 1 for r in rows)


def test_neighbours_reach_recall_and_skip_unusable_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = [v.tolist() for v in rng.normal(size=(600, 16))]
    vectors[7] = vectors[3]
    rows = [*enumerate(vectors), (600, None), (601, [0.0] * 16), (602, [float("nan")] * 16), (603, [1.0]), (604, [None] * 16), (605, [])]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0).collect()
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 600, 20):
        scores = unit @ unit[query]
        scores[query] = -2
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in own] == [1, 2, 3, 4, 5] and [r.score for r in own] == pytest.approx(scores[[r.vec_id for r in own]])
        hits += len({r.vec_id for r in own} & set(np.argsort(-scores)[:5].tolist()))
    assert hits >= 0.9 * 150
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [-1.0, 0.0])], "vec_id long, embedding array<double>")
    assert [(r.rank, r.vec_id) for r in neighbours.nearest(few, F.col("vec_id") == 0).orderBy("rank").collect()] == [(1, 1), (2, 2)]
    for unusable in (few.limit(0), few.withColumn("embedding", F.lit(None).cast("array<double>"))):
        none = neighbours.nearest(unusable, F.col("vec_id") == 0)
        assert none.columns == ["query_id", "rank", "vec_id", "score"] and none.count() == 0


def test_neighbours_of_other_vectors_are_found_beside_groups_of_near_copies(spark):
    rng = np.random.default_rng(6)
    own, centres = rng.normal(size=(600, 16)), rng.normal(size=(3, 16))
    vectors = np.concatenate([own, np.repeat(centres, 400, axis=0) + rng.normal(0, 0.001, (1200, 16))])
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = collections.defaultdict(set)
    for r in neighbours.nearest(table, F.col("vec_id").isin(list(range(0, 600, 10)))).collect():
        found[r.query_id].add(r.vec_id)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 600, 10):
        scores = unit @ unit[query]
        scores[query] = -2
        hits += len(found[query] & set(np.argsort(-scores)[:5].tolist()))
    assert hits >= 0.9 * 300


def test_url_rules_and_reputation(spark):
    urls = ["https://a.net/x", "http://b.example.net/en/1", "https://net", "HTTP://X.ORG/fr/2?q#f", "nothing", None, "https://bad.io/1", "https://new.io/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame([("https://bad.io/2", True)] * 200 + [("https://fine.com/", False)] * 200 + [("https://fine.com/", None)], "url string, bad boolean")
    rules = [Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("allow", "org", "/fr/")]
    found = [(r.host, r.path, r.rule, r.verdict) for r in url_reputation.judge_urls(pages, outcomes, rules).orderBy("page_id").collect()]
    assert found == [("a.net", "/x", "net/", "block"), ("b.example.net", "/en/1", "example.net/en/", "allow"), ("net", "", None, "allow"),
                     ("x.org", "/fr/2", "org/fr/", "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("bad.io", "/1", None, "block"), ("new.io", "/1", None, "allow")]


def test_hosts_without_outcomes_are_judged_by_domain_then_suffix_then_all(spark):
    urls = ["https://new.bad.com/1", "https://new.fine.com/1", "https://other.top/1", "https://other.com/1", "https://x.unseen/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = [("https://www.bad.com/", True)] * 300 + [("https://fine.com/", False)] * 300 + [(f"https://d{k}.top/", True) for k in range(100)]
    outcomes += [(f"https://d{k}.org/", False) for k in range(100)]
    found = url_reputation.judge_urls(pages, spark.createDataFrame(outcomes, "url string, bad boolean"), []).orderBy("page_id").collect()
    assert [r.verdict for r in found] == ["block", "allow", "block", "allow", "allow"]
    assert found[4]["mean"] == pytest.approx(0.5)


def test_owners_below_a_two_label_suffix_do_not_answer_for_each_other(spark):
    outcomes = [("https://www.bad.co.uk/", True)] * 300 + [("https://good.co.uk/", False)] + [(f"https://d{k}.co.uk/", False) for k in range(20)]
    pages = ["https://new.bad.co.uk/", "https://good.co.uk:8080/x", "https://other.co.uk/", "https://www.good.co.uk/"]
    found = url_reputation.judge_urls(spark.createDataFrame(list(enumerate(pages)), "page_id int, url string"),
                                      spark.createDataFrame(outcomes, "url string, bad boolean"), []).orderBy("page_id").collect()
    assert [r.verdict for r in found] == ["block", "allow", "allow", "allow"]


def test_registered_domains_and_suffixes(spark):
    hosts = ["a.b.co.uk", "b.co.uk", "co.uk", "www.a.com", "me@a.com:80", "10.1.2.3:80", "localhost", ""]
    found = spark.createDataFrame([(h,) for h in hosts], "host string").select(
        url_reputation.domain_of(F.col("host")), url_reputation.suffix_of(F.col("host"))).collect()
    assert [tuple(r) for r in found] == [("b.co.uk", "co.uk"), ("b.co.uk", "co.uk"), ("co.uk", "co.uk"), ("a.com", "com"), ("a.com", "com"),
                                         ("10.1.2.3", ""), ("localhost", "localhost"), ("", "")]


def test_licences_are_named_confirmed_or_unknown(spark):
    docs = documents(spark, ["The river rose.\nReleased under the MIT License.", "Licensed under the Apache License, Version 2.0.", "a quiet day", None, "",
                             "This work is licensed under the Quiet Harbour Commercial License, version 3."])
    found = licences.find_licences(docs, licences.fit(docs)).orderBy("doc_id").collect()
    assert [(r.doc_id, r.number, r.family) for r in found] == [(0, 1, "mit"), (1, 0, "apache"), (5, 0, "unknown")]


def test_workers_give_memory_back_after_every_stage(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "one text")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "another text")], "item_id string, text string")
    wrapped = []
    for module in (quality, decontamination, personal_data):
        monkeypatch.setattr(module, "trimmed", lambda work, name=module.__name__: wrapped.append(name) or work)
    quality.score_documents(docs, None)
    decontamination.find_matches(docs, items)
    personal_data.find_personal_data(docs)
    assert len(set(wrapped)) == 3
