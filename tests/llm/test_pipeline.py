"""Every stage of the corpus pipeline on odd rows: columns stay, decisions take effect, clean rows stay."""

import corpus_pipeline


def test_stages(spark, tmp_path):
    body = " ".join(f"word{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(200))
    item = " ".join(f"exam{chr(97 + k)}" for k in range(26))
    rows = [(1, f"{body} one"), (2, f"{body} two"), (3, "a text of its own with words enough to be a shingle"),
            (3, "a text of its own with words enough to be a shingle"), (4, f"some words before {item} and behind"),
            (5, None), (6, "12345 !!"), (None, "no id but a text"), (None, "no id but a text"),
            (8, "please write to someone@mail.example.com")]
    docs = spark.createDataFrame([(i, t, "en", "s", "kept") for i, t in rows],
                                 "doc_id long, text string, lang string, source string, size string")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        empty = stage(spark, docs.limit(0), str(tmp_path))
        assert empty.count() == 0
        columns = docs.columns
        docs = corpus_pipeline.written(stage(spark, docs, str(tmp_path)), name)
        left[name] = sorted((r.doc_id or 0) for r in docs.collect())
        if name != "mixing":
            assert docs.columns == columns
    assert left["language"] == [0, 0, 1, 2, 3, 3, 4, 8]
    assert left["near_duplicates"] == [0, 1, 3, 4, 8]
    assert left["decontamination"] == left["personal_data"] == [0, 1, 3, 8]
    assert "<email>" in docs.where("doc_id = 8").first().text


def test_texts_stay_when_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, None)], "doc_id long, text string, lang string")
    assert corpus_pipeline.known_language(spark, docs, "").collect() == docs.collect()
