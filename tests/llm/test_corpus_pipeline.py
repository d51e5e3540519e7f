"""The whole pipeline on a small stored corpus made up here."""

from __future__ import annotations

import random

import corpus_pipeline


def test_pipeline_keeps_clean_documents_once(spark, tmp_path):
    rng = random.Random(8)
    prose = ["the", "old", "house", "stands", "by", "a", "quiet", "river", "and", "waits", "for", "rain", "or", "snow"]

    def text(n=90):
        return " ".join(rng.choice(prose) + rng.choice(["", "s", "ed"]) for _ in range(n))

    item = text(30)
    rows = [(i, text(), "s0" if i % 3 else None, "en") for i in range(90)]
    rows += [(100 + i, "".join(rng.choice("$#%&!x9 ") for _ in range(400)), "s0", "en") for i in range(60)]
    rows += [(200 + i, rows[i][1], "s1", None) for i in range(10)]
    rows += [(300, f"{text()} {item} {text()}", "s1", None)]
    columns = "doc_id long, text string, source string, lang string"
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 100), 0) for i in range(160)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    good = corpus_pipeline.keep_good(spark, docs, str(tmp_path))
    assert {r.doc_id for r in good.collect()} == {r[0] for r in rows if not 100 <= r[0] < 200}
    once = corpus_pipeline.keep_one_of_each(spark, good.union(good.limit(5)), str(tmp_path))
    assert sorted(r.doc_id for r in once.collect()) == [*range(90), 300]
    clean = corpus_pipeline.drop_benchmark(spark, once, str(tmp_path))
    assert sorted(r.doc_id for r in clean.collect()) == [*range(90)]
    assert clean.columns == docs.columns

    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [*docs.columns, "shard", "slot"]
    assert {r.doc_id for r in result.collect()} <= set(range(90)) and 50 < result.count() < 130


def test_all_documents_stay_without_labels_of_both_kinds(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(5)], "doc_id long, text string")
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.keep_good(spark, docs, str(tmp_path)).count() == 5


def test_rows_that_share_an_id_are_judged_by_their_text(spark, tmp_path):
    rows = [(1, "one text of its own here"), (2, "one text of its own here"), (2, "quite another text under that id"),
            (2, "quite another text under that id"), (None, "no id"), (None, "no id")]
    once = corpus_pipeline.keep_one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path))
    assert sorted(map(tuple, once.collect()), key=str) == sorted([rows[0], rows[2], *rows[4:]], key=str)


def test_columns_named_like_a_stage_s_own_are_kept(spark, tmp_path):
    rows = [(i, ("good plain words " if i % 2 else "$#% x9 !! ") * 20 + str(i), "s", f"score {i}", f"copy {i}") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, Score string, copy string")
    spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    for stage in (corpus_pipeline.keep_good, corpus_pipeline.mix_sources):
        done = stage(spark, docs, str(tmp_path))
        assert done.columns == docs.columns
        assert all((r.Score, r.copy) == (f"score {r.doc_id}", f"copy {r.doc_id}") for r in done.collect())
