"""The corpus pipeline from end to end."""

from collections import Counter

import corpus_pipeline


def run_stages(spark, docs, folder, until=None):
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        if name == until:
            break
    return docs


def test_odd_rows_pass_every_stage(spark, tmp_path):
    # Texts and the token are made up for this test.
    story = "The quick brown fox jumps over the lazy dog while twelve curious children watch from the old wooden bridge. " * 3
    rows = [
        (1, story, "en"), (2, story, "en"), (2, story, "en"), (None, story, None), (3, "", "en"), (4, None, "fr"), (5, "12 34 !", None),
        (6, "Ein ganz anderer Text über das Wetter und die Berge im Winter, mit token = \"abcdef123456\" darin.", "de"),
        (7, "word " * 40_000, "en"),
    ]
    docs = spark.createDataFrame([(i, t, lang, "s", len(t or ""), "x") for i, t, lang in rows],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint, piece string")
    clean = run_stages(spark, docs, str(tmp_path), until="secrets")
    assert clean.columns == docs.columns
    found = {r["doc_id"]: r for r in clean.collect()}
    # The copy without an id sorts first and stands for its group.
    assert set(found) == {None, 6, 7}
    assert "abcdef123456" not in found[6]["text"] and found[6]["n_chars"] == len(found[6]["text"])
    packed = run_stages(spark, docs, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == {None, 6, 7}
    assert max(Counter((r["sequence_id"], r["offset"]) for r in packed).values()) == 1


def test_run_on_a_folder_and_on_an_empty_table(spark, tiny, tmp_path):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    packed = corpus_pipeline.run(spark, tiny)
    assert 0 < packed.select("doc_id").distinct().count() <= docs.count()
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(spark, tmp_path):
    # Made-up texts; the first two groups have no ids, the last two share one.
    texts = [" ".join(f"{word}{i}" for i in range(60)) for word in ("ash", "birch", "cedar", "elm")]
    rows = [(None, texts[0]), (None, texts[0]), (None, texts[1]), (5, texts[1]), (7, texts[2]), (7, texts[3]), (7, texts[3])]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), str(tmp_path))
    assert Counter(map(tuple, kept.collect())) == Counter([(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3])])


def test_unlabelled_texts_stay(spark, tmp_path):
    for label in (None, "und"):
        docs = spark.createDataFrame([(1, "Some text.", label), (2, "12 !", label), (3, None, label), (4, "Ünï", label)], "doc_id bigint, text string, lang string")
        assert {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path)).collect()} == {1, 4}
