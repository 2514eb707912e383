"""The stages of the corpus pipeline on small tables. All texts are made up."""

import numpy as np

import corpus_pipeline

ENGLISH = "the river runs under the old stone bridge and over the hill "
GERMAN = "der alte Fluss fließt unter der Brücke und über den Hügel "
SPANISH = "el viejo puente de piedra cruza sobre aquel arroyo cerca del pueblo "


def test_texts_in_three_languages_stay(spark):
    rows = [(i, lang, text * 20) for i, (lang, text) in enumerate([("en", ENGLISH), ("de", GERMAN), ("es", SPANISH)])]
    rows += [(3, None, ENGLISH * 4 + GERMAN * 4 + SPANISH * 4), (4, None, "12 !!"), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3]


def test_one_row_of_each_near_duplicate_group_stays(spark):
    other = "seven small birds sing in old trees while a lazy dog sleeps near the warm kitchen door today "
    rows = [(1, ENGLISH * 5), (1, ENGLISH * 5), (2, ENGLISH * 5), (2, other * 5), (None, GERMAN * 5), (None, GERMAN * 5), (None, ENGLISH * 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(1, ENGLISH * 5), (2, other * 5), (None, GERMAN * 5)} and kept.count() == 3


def test_texts_stay_when_no_language_is_given(spark):
    docs = spark.createDataFrame([(1, None, ENGLISH), (2, None, "12 !!"), (3, None, None)], "doc_id long, lang string, text string")
    assert [r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()] == [1]


def test_personal_data_is_hidden_and_other_columns_stay(spark):
    docs = spark.createDataFrame([(1, "write to a.b@c.de", 17, "x"), (2, None, None, "y")], "doc_id long, text string, n_chars int, spans string")
    hidden = corpus_pipeline.hide_personal_data(spark, docs, "")
    assert hidden.schema == docs.schema
    assert sorted(hidden.collect()) == [(1, "write to <EMAIL>", 16, "x"), (2, None, None, "y")]
    assert corpus_pipeline.hide_personal_data(spark, docs.drop("n_chars"), "").columns == ["doc_id", "text", "spans"]


def test_all_stages_in_order(spark, tmp_path):
    """Good texts end up packed; bad ones, copies and texts without letters do not."""
    random = np.random.default_rng(7)
    good = [" ".join(random.permutation((ENGLISH + "seven small birds sing in tall green trees beside a warm kitchen door ").split()).tolist() * 3) for _ in range(80)]
    rows = [(i, text if i % 2 else text.replace(" ", "$$ ## "), "en") for i, text in enumerate(good)]
    rows += [(100, good[1], "en"), (101, "12 !!", None), (102, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, i % 2) for i in range(80)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in packed}
    assert 100 not in kept and kept <= set(range(1, 80, 2)) and len(kept) >= 38
    assert all(sum(r.length for r in packed if r.doc_id == i) == next(r.doc_tokens for r in packed if r.doc_id == i) for i in kept)
