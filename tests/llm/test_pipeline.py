"""The corpus pipeline from raw documents to a mixture."""

import random

import corpus_pipeline


def test_documents_without_any_language_label_are_kept(spark, tmp_path):
    # The texts are made up for the test.
    draw = random.Random(6)
    texts = [" ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(40)) for _ in range(12)]
    rows = [(i, t, None, "web") for i, t in enumerate([*texts, None, "", "123 !?"])]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("a", "words of no document")], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()) == list(range(12))
