"""Personal data and license phrases against plain Python, and whole license texts. All texts and numbers are made up."""

import re

import numpy as np
from pyspark.sql import functions as F

from hourcast.llm import license_scan, license_texts, personal_data

PIECES = ["a.b@c.de", "x@y", "@", "mail", " ", "  ", "-", ".", ".", "(", ")", "+", "+4", "10.0.0.1", "1.2.3.256", "007.1.1.1", "4111 1111 1111 1111",
          "4111-1111-1111-1112", "5500000000000004", "+1 (555) 123-4567", "+49 30 1234", "0", "7", "12", "345", "\n", "é", "🎉", "%", "_"]


def plain_personal_data(text):
    """Spans by the same patterns, tried from left to right."""

    def luhn(value):
        number = [int(c) for c in re.sub("[^0-9]", "", value)][::-1]
        return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(number)) % 10 == 0

    def size(value):
        return len(re.sub("[^0-9]", "", value))

    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(part) <= 255 for part in v.split("."))),
             ("card", r"[0-9]([ -]?[0-9])+", lambda v: 16 <= size(v) <= 19 and luhn(v)),
             ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 8 <= size(v) <= 15)]
    return [f"{kind}:{m.start()}:{m.end()}" for kind, pattern, confirmed in kinds for m in re.finditer(pattern, text) if confirmed(m[0])]


def test_personal_data_equals_a_plain_search(spark):
    random = np.random.default_rng(11)
    texts = ["".join(random.choice(PIECES, n)) for n in random.integers(1, 40, 1500)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(4)
    spans = F.filter(personal_data.find_spans(F.col("text")), lambda s: s["kind"].isin("email", "ip", "card", "phone"))
    got = {r.doc_id: r.spans for r in df.select("doc_id", personal_data.listed(spans).alias("spans")).collect()}
    assert [(t, got[i]) for i, t in enumerate(texts) if got[i] != ",".join(plain_personal_data(t))] == []


def test_license_phrases_equal_a_plain_search(spark):
    random = np.random.default_rng(12)
    pieces = ["cc", "by", "CC", "BY", "general", "public", "license", "all", "rights", "reserved", "Reserved", "é", "x1", "by_nc"]
    texts = ["".join(a + b for a, b in zip(random.choice(pieces, n), random.choice([" ", "-", ". ", "\n", " "], n, p=[0.6, 0.1, 0.1, 0.1, 0.1])))
             for n in random.integers(1, 60, 800)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: r for r in license_scan.scan(df).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        places = [(at, label) for phrase, label in license_scan.PHRASES for at in range(len(words)) if words[at : at + len(phrase.split())] == phrase.split()]
        starts = [at for at, _ in places]
        want = (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places})))
        assert (got[i].n_words, got[i].n_base, got[i].first_word, got[i].last_word, got[i].base_labels) == want, text


def test_whole_license_texts_are_placed(spark):
    owned = license_texts.BSD_3_CLAUSE.replace("the copyright holder nor", "the Example Society of River Walkers and Friends nor").replace("COPYRIGHT HOLDER OR", "SOCIETY OR")
    code = "int main(void) { return 0; } " * 30
    texts = [("mit", license_texts.MIT), ("bsd-3-clause", owned), ("isc", license_texts.ISC), ("zlib", license_texts.ZLIB.lower().replace(" ", "\n# "))]
    df = spark.createDataFrame([(i, f"{code}{text}{code}") for i, (_, text) in enumerate(texts)] + [(9, code)], "doc_id long, text string")
    found = license_scan.find_notices(df).where(F.col("end") - F.col("start") > license_scan.LONG).collect()
    assert {r.doc_id: r.label for r in found} == {i: label for i, (label, _) in enumerate(texts)} and len(found) == len(texts)
    for r in found:
        size = df.sparkSession.range(1).select(F.size(license_scan.words_of(F.lit(texts[r.doc_id][1])))).first()[0]
        assert r.start == 30 * 5 and r.end == 30 * 5 + size and r.coverage > 0.9


def test_further_notices_come_as_rows(spark, monkeypatch):
    df = spark.createDataFrame([(1, "Used under the Example River License, second edition."), (2, "all rights reserved"), (3, None)], "doc_id long, text string")
    own = spark.createDataFrame([("under the example river license", "river", "river", False), (None, None, None, None)], "notice string, label string, needed string, exact boolean")
    notices = license_scan.standard_notices(spark).unionByName(own)
    for few in (license_scan.FEW_HASHES, 0):  # beyond the limit the templates are joined without a broadcast
        monkeypatch.setattr(license_scan, "FEW_HASHES", few)
        assert {r.doc_id: r.labels for r in license_scan.scan(df, notices).collect()} == {1: "river", 2: "reserved", 3: ""}
