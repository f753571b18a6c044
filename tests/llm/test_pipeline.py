"""The stages from documents to training sequences; texts, labels and the credential are made up for the test."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, component long, digest string"


def write(spark, folder, rows):
    spark.createDataFrame([(i, t, None, None, None, 7, "mine") for i, t in rows], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i < 40)) for i in range(80)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_every_stage_takes_effect_and_keeps_the_rest(spark, tmp_path):
    story = " ".join(f"word{i}" for i in range(100))
    rows = [(i, f"you scoundrel {'abcdefghij'[i % 10] * 3} {i}") for i in range(40)] + [(i, f"a fine day {i} by the sea") for i in range(40, 80)]
    rows += [(100, story), (101, story.replace(" ", "  ")), (102, story + " more"), (103, "password = abcdefgh1 was here"),
             (104, None), (105, ""), (None, "a text without id"), (106, "x" * 300_000)]
    folder = write(spark, tmp_path, rows)
    docs, ids = corpus_pipeline.table(spark, folder, "documents"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns
        ids[name] = {r["doc_id"] for r in docs.collect()}
    assert ids["toxicity"] == {i for i, _ in rows if i is None or i >= 40}
    assert ids["toxicity"] - ids["exact_dedup"] == {101, 105}
    assert ids["exact_dedup"] - ids["near_dedup"] == {102} and ids["secrets"] == ids["near_dedup"]
    left = {r["doc_id"]: r for r in docs.collect()}
    assert left[103]["text"] == "[removed] was here" and left[100]["text"] == story and left[100]["digest"] == "mine"
    packed = corpus_pipeline.run(spark, folder)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == ids["secrets"]


def test_empty_tables_give_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write(spark, tmp_path, [])).count() == 0
