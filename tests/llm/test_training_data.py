"""Training-data operators against brute force, round trips and held-out rows, all made up here."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm.decontamination import contained_items, decontaminated
from strata.llm.language_id import fit_language, with_language
from strata.llm.licenses import NOTICES, Notice, NoticeFinder, license_summary, scan_notices
from strata.llm.line_dedup import without_recurring_lines
from strata.llm.mixing import poisson_mix, target_rates, tempered_rates
from strata.llm.near_dedup import near_duplicates
from strata.llm.pseudonyms import Pseudonyms, luhn_digit, pseudonymised
from strata.llm.quality_model import fit_quality, with_quality
from strata.llm.sharding import stratified_shards
from strata.llm.tables import connected_components
from strata.llm.vector_search import quantised, top_inner_products

DOCS = "doc_id long, text string, source string, score string, shard string, component string"


def docs_of(spark, texts, source=lambda i: f"s{i % 3}"):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, source(i), "x", "y", "z") for i, t in enumerate(texts)], DOCS)


def words(rng, n, vocabulary=5000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


# -- vectors


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(120, 6)).round(1)
    vectors[40:60] = vectors[0]  # many equal vectors
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [None] * 6), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (0, rows[0][1])]
    table = quantised(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"))
    got = top_inner_products(table.where("vec_id % 10 = 0"), table, 4)
    codes = np.floor(256 * vectors.astype(np.float32).astype(float)).astype(int)
    want = []
    for q in range(0, 120, 10):
        scores = codes @ codes[q]
        best = [i for i in np.lexsort((np.arange(120), -scores)) if i != q][:4]
        want += [(q, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)]
    assert sorted(map(tuple, got.collect())) == want


def test_search_with_few_or_no_partners(spark):
    table = quantised(spark.createDataFrame([(1, [1.0]), (2, [2.0])], "vec_id long, embedding array<float>"))
    assert [tuple(r) for r in top_inner_products(table.where("vec_id = 1"), table, 5).collect()] == [(1, 1, 2, 131072)]
    assert top_inner_products(table.limit(0), table.limit(0), 5).count() == 0


# -- licences


def test_license_places_and_edits(spark):
    texts = ["MIT License, mit-license! The Apache License", "Relased under teh MIT Licence", None, "", "permit licensee",
             "licensed under the mozilla", "x " * 3000 + "General Public License"]
    got = license_summary(scan_notices(docs_of(spark, texts))).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in got] == [
        (7, 3, 0, 5, "apache,mit", "apache,mit"), (5, 0, None, None, "", "mit"), (0, 0, None, None, "", ""),
        (0, 0, None, None, "", ""), (2, 0, None, None, "", ""), (4, 0, None, None, "", ""),
        (3003, 1, 3000, 3000, "gpl", "gpl")]
    assert got[1].score == 1 - got[1].notices[0].edits / 20
    assert (got[1].notices[0].first_word, got[1].notices[0].last_word) == (0, 4)


def test_letters_beyond_ascii_do_not_split_words():
    assert NoticeFinder(NOTICES).find("x releàsed under the mit license now".encode()) == (7, [("mit", 1, 5, 2)])


def test_an_edited_notice_before_a_clean_one_is_found():
    text = b"releasd under the mit license and released under the mit license released under the mit licence"
    assert NoticeFinder(NOTICES).find(text) == (16, [("mit", 0, 4, 1), ("mit", 6, 10, 0), ("mit", 11, 15, 1)])


def test_every_notice_within_its_edits_is_found(spark):
    rng, notice = random.Random(3), Notice("permission to use copy and modify this", "isc", 3)
    texts = []
    for _ in range(60):
        chars = list(notice.words)
        for _ in range(rng.randrange(4)):
            chars[rng.randrange(len(chars))] = rng.choice(["", "q", "zz"[:1]])
        texts.append(" ".join([*words(rng, 20), "".join(chars), *words(rng, 20)]))
    got = scan_notices(docs_of(spark, texts), (), (notice,))
    assert got.where("size(notices) = 1").count() == 60


# -- shards and mixtures


def test_shards_match_the_mixture(spark):
    docs = docs_of(spark, ["t"] * 997, lambda i: "hot" if i % 3 else (None if i % 2 else f"s{i % 5}"))
    rows = stratified_shards(docs.drop("shard"), 7).collect()
    shards = Counter(r.shard for r in rows)
    assert sorted(r.doc_id for r in rows) == list(range(997)) and max(shards.values()) - min(shards.values()) <= 1
    for shard, n in shards.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    for source in {r.source for r in rows}:
        held = [sum(r.source == source for r in rows if r.shard == s) for s in range(7)]
        assert max(held) - min(held) <= 2


def test_shards_of_repeated_and_missing_rows(spark):
    docs = docs_of(spark, [None, "", "a"])
    again = stratified_shards(docs.union(docs), 4)
    assert again.count() == 6 and again.where("slot >= 2").count() == 0
    assert stratified_shards(docs.limit(0), 4).count() == 0


def test_mixture_follows_the_rates(spark):
    docs = docs_of(spark, ["t"] * 6000, lambda i: None if i % 3 == 0 else "big" if i % 5 else "small")
    mixed = poisson_mix(docs, target_rates(docs, {"big": 1.0, "small": 3.0}, 8000)).collect()
    count = Counter(r.source for r in mixed)
    assert set(count) == {"big", "small"}
    assert abs(count["big"] - 2000) < 200 and abs(count["small"] - 6000) < 350
    copies = Counter(r.doc_id for r in mixed)
    assert all(r.copy < copies[r.doc_id] for r in mixed)
    small = [copies[r.doc_id] for r in docs.where("source = 'small'").collect()]
    assert abs(np.var(small) / np.mean(small) - 1) < 0.35  # Poisson: the variance is the mean


def test_tempered_rates_keep_the_size_and_null_sources(spark):
    docs = docs_of(spark, ["t"] * 3000, lambda i: None if i % 10 == 0 else "big")
    assert poisson_mix(docs, tempered_rates(docs, 1.0)).groupBy("source").count().count() == 2
    sizes = {r.source: r["count"] for r in poisson_mix(docs, tempered_rates(docs, 0.0)).groupBy("source").count().collect()}
    assert abs(sizes[None] - sizes["big"]) < 300
    assert poisson_mix(docs.limit(0), tempered_rates(docs.limit(0))).count() == 0


# -- near duplicates


def brute_components(texts, width, percent=80):
    sets = []
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(found[i:i + width]) for i in range(max(len(found) - width + 1, 1))} if found else set())
    root = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j in range(i):
                if root[i] != root[j] and a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    return [(len(s), r) for s, r in zip(sets, root, strict=True)]


def test_near_duplicates_equal_brute_force(spark):
    rng, texts = random.Random(5), [None, "", " \n", "one two", "One  two", "É a b c", "é a b c"]
    for _ in range(12):
        base = words(rng, rng.choice([8, 60, 150]))
        for _ in range(rng.choice([1, 3, 12])):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(base) // 12)):
                copy[rng.randrange(len(copy))] = f"new{rng.random()}"
            texts.append(" ".join(copy))
    texts += texts[10:13] * 5
    got = near_duplicates(docs_of(spark, texts), width=4).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in got] == brute_components(texts, 4)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_near_duplicates_of_repeated_ids_and_no_rows(spark):
    docs = docs_of(spark, ["a b c d e f", "a b c d e f"])
    lost = docs.union(docs).union(docs.withColumn("doc_id", F.lit(None).cast("long")))
    got = near_duplicates(lost).collect()
    assert len(got) == 6 and {r.component_id for r in got} == {0}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    chain = [(i + 1, i) for i in range(40)] + [(100, 101), (7, 7)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(chain, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100}


# -- personal data (all values made up)


def test_pseudonyms_keep_format_and_links(spark):
    card = "411111111111111" + luhn_digit("411111111111111")
    text = (f"card {card}, again {card[:4]} {card[4:8]} {card[8:12]} {card[12:]}; call +1 (212) 555-0100 by 2024-02-29, "
            "from 10.0.0.1 or ann.b@example.com; id 078-05-1120")
    clean = "order 4111111111111112, room 12, 2024-02-30, 999.1.1.1"
    rows = pseudonymised(docs_of(spark, [text, text, clean, None, ""]), b"k").orderBy("doc_id").collect()
    new = rows[0].text
    assert [r.n_replaced for r in rows] == [7, 7, 0, 0, 0] and rows[1].text == new
    assert [r.text for r in rows[2:]] == [clean, None, ""] and rows[0].score == "x"
    assert re.sub("[0-9a-z]", "9", new) == re.sub("[0-9a-z]", "9", text) or len(new) >= len(text) - 9
    one, other = re.search(r"card (\d+), again ([\d ]+);", new).groups()
    assert one == other.replace(" ", "") != card and luhn_digit(one[:-1]) == one[-1]
    back = pseudonymised(docs_of(spark, [new]), b"k", inverse=True).first()
    assert back.text == text


@pytest.mark.parametrize("text, count", [
    ("1990-01-02 1991-03-04", 2), ("123-45-6789 234-56-7890", 2), ("4111111111111111 123", 1), ("123 4111111111111111", 1),
    ("4111 1111 1111 1111 123", 1), ("17 4111-1111-1111-1111, 3782 822463 10005", 2), ("born 05/31/1990 or 31.05.1990", 2),
    ("1990-02-30 4111111111111111 1990-01-02", 2), ("41111 11111 11111 1", 1)])
def test_neighbouring_values_are_each_replaced(text, count):
    new, n = Pseudonyms(b"k").rewrite(text)
    assert n == count and re.sub("[0-9]", "9", new) == re.sub("[0-9]", "9", text)
    assert not {v for v in re.split("[ ,]+", text) if len(v) > 9 and v != "1990-02-30"} & set(re.split("[ ,]+", new))
    assert Pseudonyms(b"k", inverse=True).rewrite(new) == (text, count)


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_permutations_are_one_to_one(size):
    there, back = Pseudonyms(b"k"), Pseudonyms(b"k", inverse=True)
    image = [there.permute(i, size, "x") for i in range(size)]
    assert sorted(image) == list(range(size)) and [back.permute(i, size, "x") for i in image] == list(range(size))


# -- models


def test_quality_on_held_out_rows(spark):
    rng = random.Random(2)
    good = [" ".join(rng.choice(["the", "house", "stands", "by", "a", "quiet", "river"]) for _ in range(80)) for _ in range(90)]
    bad = ["".join(rng.choice("$#%&!x9 ") for _ in range(300)) for _ in range(90)]
    docs = docs_of(spark, [t for pair in zip(good, bad) for t in pair] + [None, ""])
    labels = docs.withColumn("quality", (F.col("doc_id") % 2 == 0).cast("int"))
    model = fit_quality(docs, labels.where("doc_id < 120"))
    rows = with_quality(docs, model).where("doc_id >= 120").collect()
    assert all((r.score >= 0.7) == (r.doc_id % 2 == 0) for r in rows if r.text)
    assert [r.score for r in rows if not r.text] == [0.5, 0.5]
    nothing = fit_quality(docs, labels.limit(0))
    assert {r.score for r in with_quality(docs, nothing).collect()} == {0.5}


def test_quality_scores_follow_the_share_of_good_labels(spark):
    rng = random.Random(3)
    docs = docs_of(spark, [" ".join(words(rng, 40, 50)) for _ in range(800)])  # nothing tells good from bad
    labels = docs.withColumn("quality", (F.col("doc_id") % 10 > 0).cast("int"))
    mean = with_quality(docs.where("doc_id >= 400"), fit_quality(docs, labels.where("doc_id < 400"))).agg(F.avg("score")).first()[0]
    assert abs(mean - 0.9) < 0.05


def test_languages_on_held_out_rows(spark):
    rng = random.Random(4)
    letters = {"xx": "abcde", "yy": "fghij", "zz": "éèçà"}
    texts = [" ".join("".join(rng.choices(chars, k=5)) for _ in range(40)) for _ in range(30) for chars in letters.values()]
    docs = docs_of(spark, [*texts, None, "", "12 34!", "a" * 100_000]).withColumn(
        "lang", F.element_at(F.array(*map(F.lit, letters)), (F.col("doc_id") % 3 + 1).cast("int")))
    network = fit_language(docs.where("doc_id < 60"))
    rows = with_language(docs, network).where("doc_id >= 60").orderBy("doc_id").collect()
    assert all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in rows[:30])
    assert [r.lang_pred for r in rows[30:]] == ["und", "und", "und", "xx"]
    assert {r.lang_pred for r in with_language(docs, fit_language(docs.limit(0))).collect()} == {"und"}


# -- benchmark items and recurring lines


def test_contained_items_equal_brute_force(spark):
    rng = random.Random(6)
    items = [words(rng, n) for n in (6, 14, 30, 70, 200)]
    texts = [None, "", "short"]
    for item in items * 8:
        cut = item[rng.randrange(1 + len(item) // 3):]
        texts.append(" ".join([*words(rng, rng.choice([0, 50, 2000])), *cut, *words(rng, 30)]))
    table = spark.createDataFrame([(i, " ".join(w), "x") for i, w in enumerate(items)] + [(None, "a", "x"), (9, None, "x")],
                                  "item_id long, text string, n_item string")
    docs = docs_of(spark, texts)

    def runs(text):
        found = (text or "").split()
        return {tuple(found[i:i + 5]) for i in range(len(found) - 4)}

    want = {(d, i) for d, t in enumerate(texts) for i, w in enumerate(items)
            if 100 * len(runs(t) & runs(" ".join(w))) >= 80 * len(runs(" ".join(w)))}
    got = contained_items(docs.union(docs), table).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want and len(got) == len(want)
    left = decontaminated(docs, table)
    assert {r.doc_id for r in left.collect()} == set(range(len(texts))) - {d for d, _ in want}
    assert left.columns == docs.columns and decontaminated(docs, table.limit(0)).count() == len(texts)


def test_recurring_templates_are_dropped(spark):
    rng = random.Random(7)
    own = [" ".join(words(rng, 9)) for _ in range(12)]
    texts = [f"{own[i]}\nPage viewed {i * 37} times by {rng.choice(['us', 'them'])} so far\nshort one\n" for i in range(12)]
    copies = ["the same text in each of these\nsecond line of the same text"] * 20  # one text, however often
    rows = without_recurring_lines(docs_of(spark, [*texts, *copies, None, ""]), min_docs=10).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [f"{o}\nshort one\n" for o in own] + copies + [None, ""]
    assert [(r.n_lines, r.n_dropped) for r in rows[11:13]] == [(4, 1), (2, 0)]
    assert [(r.n_lines, r.n_dropped) for r in rows[-2:]] == [(0, 0), (1, 0)]


def test_recurring_lines_with_the_same_start_are_all_dropped(spark):
    lines = ["Click here to read more news", "Click here to see our offers", "Click here to leave this page"]
    texts = [f"own{i}\n{lines[i % 3]}" for i in range(36)]
    # One text with many lines of its own that begin alike has one vote.
    texts.append("\n".join(f"Click here to get {chr(97 + i % 26)}x{chr(97 + i // 26)} now" for i in range(200)))
    rows = without_recurring_lines(docs_of(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [t.split("\n")[0] for t in texts[:36]] + texts[36:]


def test_numbers_in_recurring_lines_do_not_count_against_them(spark):
    texts = [f"own{i}\nPage {i} of {i + 7}\n{i} {i + 1} {i * 2} total" for i in range(12)]
    rows = without_recurring_lines(docs_of(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [f"own{i}\n{i} {i + 1} {i * 2} total" for i in range(12)]


def test_long_lines_are_dropped_from_two_texts_but_not_from_near_copies(spark):
    rng = random.Random(9)
    passage, own = " ".join(words(rng, 60)), [" ".join(words(rng, 70)) for _ in range(2)]
    base = [words(rng, 80) for _ in range(4)]
    copies = ["\n".join(" ".join(w) for w in [*base, [f"copy{i}"]]) for i in range(12)]
    texts = [f"{o}\n{passage}" for o in own]
    rows = without_recurring_lines(docs_of(spark, texts + copies)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == own + copies
