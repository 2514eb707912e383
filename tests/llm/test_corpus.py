"""The corpus operators against plain Python over small tables with odd rows. All texts are made up."""

import collections
import hashlib
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from hourcast.llm import (bpe, cross_entropy, language_mixture, license_scan, packing, personal_data, pivot_search,
                          quality_classifier, quality_rules, simhash)

LONG = "the quick brown fox jumps over a lazy dog while seven small birds sing in old trees near the river bank today " * 8
TEXTS = [None, "", "   \n\t ", "hello", "it's we'll 'tis x'", " \n\n  a\n b\t\t", "<|endoftext|> b<|endoftext|>", "日本語 ελληνικά 🎉 É",
         "a" * 5000, "!!'s \x1c\x85 \xa0 12 345", LONG, LONG, LONG.replace("today", "now", 1), LONG + " end",
         "mail a.b@c.de or x@y.z.w, host 10.0.0.1 not 1.2.3.999, card 4111 1111 1111 1111 pay, call +1 (555) 123-4567",
         "account DE89370400440532013000 and 4111111111111112", "a@b.c_x@d.ee 1.2.3.4.5.6.7.8 " + "9" * 40,
         "Licensed under CC BY-NC 4.0. All  rights-reserved; All rights reserved. GNU General Public License",
         "CCK by cc By", "### $$$ *** " * 40, "one two three\none two three\none two three four " * 30]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "en" if i % 2 else None, None if i % 5 == 0 else f"s{i % 2}", "x") for i, t in enumerate(TEXTS)]
    rows += [(10, LONG, "en", "s0", "x"), (None, "no id", "en", None, "y")]
    schema = "doc_id long, text string, lang string, source string, {} string"
    return spark.createDataFrame(rows, schema.format("score")).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(documents):
    return documents.where("false")


@pytest.fixture(scope="module")
def specification():
    return bpe.read_specification(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def random_text(random, size):
    signs = list("abcdeéß thing's  \n\t!?.,$0123") + ["the", " and", "ing", "　", "字", "'ll", "<|endoftext|>"]
    return "".join(random.choice(signs, size))


def test_tokens_equal_those_of_the_tokenizer(specification, tokenizer):
    random = np.random.default_rng(1)
    texts = TEXTS + [random_text(random, n) for n in random.integers(1, 300, 400)]
    ids, at = bpe.encoder(specification).encode(pa.array(texts))
    for i, text in enumerate(texts):
        assert ids[at[i] : at[i + 1]].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_token_digests(documents, empty, specification, tokenizer):
    got = documents.select("text", bpe.token_digests(F.col("text"), specification).alias("t")).select("text", "t.*").collect()
    for row in got:
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256((row.text or "").encode()).hexdigest()
    assert empty.select(bpe.token_ids(F.col("text"), specification)).count() == 0


def test_packing_places_every_token_once(documents, empty, specification, tokenizer):
    rows = packing.pack(documents, specification, 64).collect()
    held, sequences = collections.Counter(), collections.defaultdict(list)
    for r in rows:
        held[(r.doc_id, r.start, r.length, r.ids_crc32, r.doc_tokens)] += 1
        sequences[r.sequence_id].append((r.offset, r.length))
    want = collections.Counter()
    for row in documents.select("doc_id", "text").collect():
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 1], "<u4")
        for a in range(0, len(ids), 64):
            want[(row.doc_id, a, len(ids[a : a + 64]), zlib.crc32(ids[a : a + 64].tobytes()), len(ids))] += 1
    assert held == want
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    assert packing.pack(empty, specification, 64).count() == 0


def test_patterns_hold_the_histogram():
    random = np.random.default_rng(0)
    histogram = {int(n): int(c) for n, c in zip(random.permutation(200)[:90] + 1, random.integers(1, 1000, 90))}
    held = collections.Counter()
    for count, lengths in packing.pack_lengths(histogram, 200):
        assert sum(lengths) <= 200
        for n in lengths:
            held[n] += count
    assert held == histogram


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    group = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (a ^ b).bit_count() <= 4 and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_near_duplicates(documents, empty):
    rows = documents.select("doc_id", "text").collect()
    prints = {r.text: plain_fingerprint(r.text) for r in rows}
    group = plain_groups(set(prints.values()))
    first = {}
    for r in rows:
        if r.doc_id is not None:
            first[group[prints[r.text]]] = min(r.doc_id, first.get(group[prints[r.text]], r.doc_id))
    want = collections.Counter((r.doc_id, prints[r.text], first.get(group[prints[r.text]])) for r in rows)
    got = collections.Counter((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in simhash.near_duplicates(documents).collect())
    assert got == want
    assert simhash.near_duplicates(empty).count() == 0


def test_large_buckets_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 8)
    random = np.random.default_rng(2)
    centres = random.integers(0, 1 << 62, 6)
    prints = {int(c) ^ sum(1 << int(b) for b in random.choice(12, random.integers(0, 4), replace=False)) for c in centres for _ in range(60)}
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    got = {r.node: r.group for r in simhash.connected(simhash.close_links(df, 4)).collect()}
    assert {p: got.get(p, p) for p in prints} == plain_groups(prints)


def test_top_products(spark):
    random = np.random.default_rng(3)
    vectors = [(i, [float(x) for x in random.normal(0, 0.3, 8)]) for i in range(300)]
    vectors += [(300, None), (301, [None] * 8), (302, [float("nan")] * 8), (303, vectors[0][1]), (304, vectors[0][1]), (305, [1e9] * 8)]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>").select("vec_id", pivot_search.quantised(F.col("embedding")).alias("vector"))
    whole = {i: [int(np.floor(64 * x)) for x in v] for i, v in vectors if i not in (300, 301, 302)}
    got = collections.defaultdict(list)
    for r in pivot_search.top_products(df.where("vec_id % 20 = 0"), df, 7).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    for q in (i for i in whole if i % 20 == 0):
        scores = [(-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q]
        assert got[q] == [(i, -s) for s, i in sorted(scores)[:7]]
    assert pivot_search.top_products(df.where("false"), df).count() == pivot_search.top_products(df, df.where("false")).count() == 0


def test_more_products_than_are_tried_first(spark):
    rows = [(i, [i % 7, i]) for i in range(700)]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = pivot_search.top_products(df.where("vec_id = 3"), df, 600).orderBy("rank").collect()
    want = sorted((-(3 * (i % 7) + 3 * i), i) for i in range(700) if i != 3)[:600]
    assert [(-r.score, r.vec_id) for r in got] == want


def test_personal_data(documents, empty):
    found = documents.select("text", personal_data.find_spans(F.col("text")).alias("s")).select("text", personal_data.listed(F.col("s")).alias("spans"), personal_data.redacted(F.col("text"), F.col("s")).alias("hidden"))
    by = {r.text: r for r in found.collect()}
    parts = [(s.split(":")[0], TEXTS[14][int(s.split(":")[1]) : int(s.split(":")[2])]) for s in by[TEXTS[14]].spans.split(",")]
    assert parts == [("email", "a.b@c.de"), ("email", "x@y.z.w"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 123-4567")]
    assert by[TEXTS[14]].hidden == "mail <EMAIL> or <EMAIL>, host <IP> not 1.2.3.999, card <CARD> pay, call <PHONE>"
    assert [s.split(":")[0] for s in by[TEXTS[15]].spans.split(",")] == ["iban"]
    own = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+|[0-9]+(\.[0-9]+){3}")
    want = [(m.start(), m.end()) for m in own.finditer(TEXTS[16])]
    assert [(int(s.split(":")[1]), int(s.split(":")[2])) for s in by[TEXTS[16]].spans.split(",")] == want
    assert by[None].spans == "" and by[None].hidden is None and by[LONG].hidden == LONG
    assert empty.select(personal_data.find_spans(F.col("text"))).count() == 0


def test_licenses(documents, empty):
    by = {r.doc_id: r for r in license_scan.scan(documents).collect()}
    assert (by[17].n_words, by[17].n_base, by[17].first_word, by[17].last_word) == (17, 4, 2, 14)
    assert by[17].base_labels == "cc-by,gpl,reserved" and by[17].labels == "cc-by,cc-by-nc-4.0,gpl,reserved" and by[17].score == 1
    assert (by[18].n_base, by[18].first_word) == (1, 2) and by[0].n_words == 0 and by[10].labels == ""
    assert license_scan.scan(documents).count() == len(TEXTS) + 2 and license_scan.scan(empty).count() == 0


def test_notices_with_one_word_missing_or_changed(spark):
    texts = [("Licensed under the Apache License 2.0", "apache-2.0"), ("Licensed under the Apache License, v2.0", "apache-2.0"),
             ("Licensed under the Apache License, Version 1.1", ""), ("Released under the BSD license", ""),
             ("Licensed under the GNU Library General Public License", "gpl"), ("Licensed under CC BY-SA 4.0", "cc-by")]
    for notice, label, needed in license_scan.NOTICES:
        words = notice.split()
        for i in (i for i, word in enumerate(words) if word not in needed.split()):
            texts += [(" ".join(["see", *words[:i], *other, *words[i + 1 :], "here"]), label) for other in ([], ["other"])]
    df = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.labels.split(",") for r in license_scan.scan(df).collect()}
    assert [(text, got[i]) for i, (text, label) in enumerate(texts) if label not in got[i]] == []
    assert [got[i] for i in range(2, 6)] == [[""], [""], ["gpl"], ["cc-by"]]


def test_quality_rules(documents, empty):
    for r in quality_rules.measured(documents).collect():
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        often = collections.Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
    assert quality_rules.judge(documents).count() == len(TEXTS) + 2 and quality_rules.judge(empty).count() == 0


def test_limits_follow_their_group(spark):
    # Source b writes with many more signs than source a; only the outlier of each goes.
    rows = [(i, s, "en", (0.0 if s == "a" else 1.0) + (i % 10) / 100 + (5 if i == 7 else 0), 5.0, 0.0, 0.0) for s in "ab" for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, source string, lang string, symbols_per_word double, word_length double, repeated_lines double, repeated_words double")
    most = {r.source: r.most_symbols_per_word for r in quality_rules.limits(df, ["lang", "source"], 200, 3.0).collect()}
    assert 0.09 < most["a"] < 1.0 and 1.09 < most["b"] < 2.0


def test_small_groups_follow_their_language(spark):
    # Words of "zh" are long. Its small source b and the small language "fi" keep theirs.
    groups = [("en", "a", 5.0, 900), ("zh", "a", 30.0, 300), ("zh", "b", 30.0, 20), ("fi", "a", 12.0, 20)]
    rows = [(lang, source, 0.0, length + i % 3 / 10, 0.0, 0.0) for lang, source, length, n in groups for i in range(n)]
    df = spark.createDataFrame(rows, "lang string, source string, symbols_per_word double, word_length double, repeated_lines double, repeated_words double")
    got = {(r.lang, r.source): r for r in quality_rules.limits(df, ["lang", "source"], 200, 3.0).collect()}
    assert got["zh", "b"].least_word_length < 30 < got["zh", "b"].most_word_length < 40
    assert got["fi", "a"].least_word_length < 0 and got["fi", "a"].most_word_length > 24 and got["fi", "a"].most_repeated_words is not None


def test_limits_change_gradually_with_the_size_of_a_group(spark):
    def most(n):
        rows = [("en", "a", 0.0, 5.0, 0.0, 0.0)] * 900 + [("en", "b", 1.0, 5.0, 0.0, 0.0)] * n
        df = spark.createDataFrame(rows, "lang string, source string, symbols_per_word double, word_length double, repeated_lines double, repeated_words double")
        return quality_rules.limits(df, ["lang", "source"], 200, 3.0).where("source = 'b'").first().most_symbols_per_word

    steps = [most(n) for n in (20, 199, 200, 201, 800)]
    assert steps == sorted(steps) and steps[3] - steps[1] < 0.01 < steps[4] - steps[0]


def test_training_takes_one_text_of_each_id(spark, monkeypatch):
    monkeypatch.setattr(quality_classifier, "fit", lambda texts, labels: texts)
    df = spark.createDataFrame([(1, f"text {i}") for i in range(50)] + [(2, "other")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    assert quality_classifier.train(df, labels) == ["other", "text 0"]


def test_quality_network_learns_and_scores_anything(spark, documents, empty):
    random = np.random.default_rng(4)
    words = ["river", "stone", "light", "under", "garden"]
    good = [" ".join(random.choice(words, 40)) for _ in range(120)]
    rows = [(i, t if i % 2 else t.replace(" ", "$$ "), i % 2) for i, t in enumerate(good)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    network = quality_classifier.train(df.where("doc_id < 80").select("doc_id", "text"), df.select("doc_id", "quality"))
    scored = df.where("doc_id >= 80").select("quality", quality_classifier.quality_score(F.col("text"), network).alias("p")).collect()
    assert np.mean([(r.p >= 0.5) == (r.quality == 1) for r in scored]) > 0.95
    assert all(0 <= r[0] <= 1 for r in documents.select(quality_classifier.quality_score(F.col("text"), network)).collect())
    untrained = quality_classifier.train(empty, df.select("doc_id", "quality"))
    assert documents.select(quality_classifier.quality_score(F.col("text"), untrained).alias("p")).where("p = 0.5").count() == len(TEXTS) + 2


def test_language_mixtures(spark, documents, empty):
    english, german = "the river runs under the old stone bridge and over the hill ", "der alte Fluss fließt unter der Brücke und über den Hügel "
    df = spark.createDataFrame([("en", english * 20), ("de", german * 20), (None, "x")], "lang string, text string")
    models = language_mixture.train(df)
    texts = spark.createDataFrame([(english * 3,), (german * 3,), (english * 6 + german * 3,), ("12 !!",), (None,)], "text string")
    got = [r.f for r in texts.coalesce(1).select(language_mixture.language(F.col("text"), models).alias("f")).collect()]
    assert [g.lang for g in got] == ["en", "de", "en", "und", "und"]
    assert got[0].score == 1 and 0.5 < got[2].score < 0.8 and got[3].score == 0
    assert documents.select(language_mixture.language(F.col("text"), language_mixture.train(empty)).alias("f")).where("f.lang != 'und'").count() == 0


def plain_losses(texts, chosen, weight=5.0):
    """Each text's mean loss under the pairs of the other chosen texts."""
    split = [(t or "").lower().split() for t in texts]
    vocabulary, means = len({w for words in split for w in words}), []
    for i, words in enumerate(split):
        others = [x for j, x in enumerate(split) if j != i and j in chosen and x]
        single = collections.Counter(w for x in others for w in x)
        before = single + collections.Counter({None: len(others)})
        pairs = collections.Counter(p for x in others for p in zip([None, *x], x))
        alone = {w: (single[w] + 1) / (single.total() + vocabulary) for w in words}
        chances = [(pairs[v, w] + weight * alone[w]) / (before[v] + weight) for v, w in zip([None, *words], words)]
        means.append(-sum(map(np.log, chances)) / max(1, len(words)))
    return means


def test_cross_entropy_prefers_the_target(spark, documents, empty, monkeypatch):
    monkeypatch.setattr(cross_entropy, "BUCKET_WORDS", 64)
    texts = ["aba abab abba " * 30, "xyz zyx yzx " * 30, "xyz zzy " * 30, "abba aba", "zyx xyz", "", None, "abba Aba abab"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: r for r in cross_entropy.cross_entropy(df, df.where("doc_id in (0, 7)")).collect()}
    near, far, nothing, null = (got[i] for i in (3, 4, 5, 6))
    assert near.background_loss - near.target_loss > 0 > far.background_loss - far.target_loss
    assert nothing[1:] == null[1:] == (0, 0, 0) and near.n_tokens == 2
    assert np.allclose([got[i].target_loss for i in range(8)], plain_losses(texts, {0, 7}))
    assert np.allclose([got[i].background_loss for i in range(8)], plain_losses(texts, set(range(8))))
    assert cross_entropy.cross_entropy(documents, documents).count() == len(TEXTS) + 2
    assert cross_entropy.cross_entropy(empty, documents).count() == 0


def test_cross_entropy_tells_texts_of_a_rare_script_apart(spark):
    latin = [(i, "the quick brown fox jumps over a lazy dog 0123456789 .,;:!?()-+*/=%&#@ " * 40) for i in range(20)]
    rare = [(20, "河水流过古老的石桥"), (21, "春天股票市场上涨"), (22, "古老的石桥"), (23, "股票市场")]
    df = spark.createDataFrame(latin + rare, "doc_id long, text string")
    got = {r.doc_id: r.background_loss - r.target_loss for r in cross_entropy.cross_entropy(df, df.where("doc_id = 20")).collect()}
    assert got[22] > got[23] + 0.5
