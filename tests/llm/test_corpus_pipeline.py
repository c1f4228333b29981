"""The pipeline from raw documents to token ids, on a small table whose texts are made up for the test."""

import corpus_pipeline


def story(name, size=120):
    return " ".join(f"{name}{i}" for i in range(size))


def test_each_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    item = story("question", 30)
    texts = {1: story("clean"), 2: story("twin"), 3: story("twin"), 4: f"{story('leak')} {item}",
             5: f"{story('mail')} ada@host.example", 6: "too short", 7: None, 8: ""}
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    rows = [(i, text, "en", None, len(text or "")) for i, text in texts.items()]
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    encoded = {row.doc_id: row for row in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(encoded) == {1, 2, 5}
    assert all(row.decodes_exactly and row.n_tokens == len(row.ids) > 100 for row in encoded.values())

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    masked = {row.doc_id: row.text for row in docs.collect()}
    assert masked[5] == f"{story('mail')} [EMAIL]" and masked[1] == texts[1]
