"""Inputs at which limits of the training-data operators used to show; all texts and vectors are made up here."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from strata.llm import queries
from strata.llm.decontamination import contained_items
from strata.llm.language_id import train, with_language
from strata.llm.line_dedup import near_copies
from strata.llm.mixing import poisson_mix
from strata.llm.near_dedup import _block_links
from strata.llm.vector_search import top_inner_products, quantised


@pytest.mark.parametrize("families", [1, 5])
def test_a_block_writes_fewer_links_than_it_has_documents(families):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 60, (families, 300))
    sets = [np.unique(np.where(rng.random(300) < 0.03, rng.integers(0, 1 << 60, 300), base[i % families])) for i in range(400)]
    ids = np.arange(400)
    block = pa.table({"id": ids, "component": ids, "shingles": pa.array(sets, pa.list_(pa.int64()))})
    links = _block_links(block, 80).to_pydict()
    assert len(links["a"]) == 400 - families
    root = list(range(400))
    for a, b in zip(links["a"], links["b"], strict=True):
        old, new = root[a], root[b]
        root = [new if r == old else r for r in root]
    assert len(set(root)) == families and all(root[i] == root[i % families] for i in range(400))


def test_one_document_may_be_repeated_thousands_of_times(spark):
    docs = spark.createDataFrame([(i, "big" if i else "lone") for i in range(200)], "doc_id long, source string")
    rates = spark.createDataFrame([("lone", 40_000.0), ("big", 600.0)], "source string, rate double")
    counts = {r.doc_id: r["count"] for r in poisson_mix(docs, rates).groupBy("doc_id").count().collect()}
    others = np.array([counts[i] for i in range(1, 200)])
    assert abs(counts[0] - 40_000) < 1_000  # five deviations
    assert abs(others.mean() - 600) < 10 and abs(others.var() / 600 - 1) < 0.5


def test_short_benchmark_items_inside_long_documents(spark):
    docs = spark.createDataFrame([(1, "x " * 500 + "What is the Capital? " + "y " * 500), (2, "what is the capital"), (3, "what is capital the"), (4, None)],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(7, "what is the capital"), (8, "capital!"), (9, "")], "item_id long, text string")
    got = contained_items(docs, items).select("doc_id", "item_id").collect()
    assert sorted(map(tuple, got)) == [(1, 7), (1, 8), (2, 7), (2, 8), (3, 8)]


def test_vectors_without_entries_and_very_long_ones(spark):
    rows = [(1, []), (2, []), (3, [400_000.0, 1.0]), (4, [400_000.0, 2.0]), (5, [1.0, 1.0]), (6, [1e12, 0.0]), (7, [-1e12, 0.0])]
    table = quantised(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in top_inner_products(table, table, 2).collect()}
    big = 400_000 * 256
    assert got[1, 1] == (2, 0) and got[3, 2] == (4, big * big + 512 * 256)
    assert got[3, 1] == (6, big * 256 * 10 ** 12) if big * 256 * 10 ** 12 < 1 << 63 else got[3, 1] == (6, (1 << 63) - 1)
    assert got[7, 2][0] in (3, 4) and (5, 1) in got


def test_number_signs_are_no_letters(spark):
    network = train([b"plain words here", b"andere worte hier"] * 4, ["en", "de"] * 4)
    docs = spark.createDataFrame([(1, "\u00bd \u00b2"), (2, "12 _"), (3, "\u00e9")], "doc_id long, text string")
    assert [r.lang_pred == "und" for r in with_language(docs, network).orderBy("doc_id").collect()] == [True, True, False]


def test_every_byte_of_the_pseudonym_key_counts(spark, tmp_path):
    spark.createDataFrame([(1, "call 4111 1111 1111 1111")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    seen = set()
    for key in ("k" * 100, "k" * 99 + "j", None, None):
        spark.conf.set(queries.PSEUDONYM_KEY, key) if key else spark.conf.unset(queries.PSEUDONYM_KEY)
        seen.add(queries.pseudonymised_documents(spark, str(tmp_path)).first().text)
    assert len(seen) == 4


def test_near_copies_are_found(spark):
    """Recall of the search for near copies among pairs that are alike by 0.86 and more."""
    rng = random.Random(6)
    texts = []
    for i in range(300):
        words = [f"w{rng.randrange(9000)}" for _ in range(200)]
        texts.append((2 * i, " ".join(words)))
        for _ in range(2):
            words[rng.randrange(200)] = "changed"
        texts.append((2 * i + 1, " ".join(words)))
    families = {r.source: r.family for r in near_copies(spark.createDataFrame(texts, "source long, text string")).collect()}
    assert sum(families.get(2 * i, -1) == families.get(2 * i + 1, -2) for i in range(300)) >= 297
