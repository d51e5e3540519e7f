"""Collocations and count transducers against plain counting, over made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from strata.llm import collocations
from strata.llm.collocations import CountTransducer, association, united


def plain_collocations(rows, least, top):
    """The same result by counting every phrase in a dictionary."""
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            counts[lang or "und"].update(tuple(found[i:i + k]) for k in range(1, 6) for i in range(len(found) - k + 1))
    rows = []
    for lang, known in counts.items():
        phrases = {p: a for p, a in known.items() if len(p) > 1 and a >= least}
        inner = {p[i:i + k] for p, a in phrases.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if phrases[p[i:i + k]] == a}
        ranked = []
        for p, a in phrases.items():
            score, k = min((1000 * a * words[lang] // (known[p[:k]] * known[p[k:]]), k) for k in range(1, len(p)))
            if p not in inner:
                ranked.append((-score, -a, " ".join(p).encode(), known[p[:k]], known[p[k:]]))
        rows += [(lang, i, p.decode(), -a, left, right, words[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(rows)


@pytest.mark.parametrize("range_windows", [2_000_000, 40])
def test_collocations_equal_plain_counting(spark, monkeypatch, range_windows):
    monkeypatch.setattr(collocations, "RANGE_WINDOWS", range_windows)
    monkeypatch.setattr(collocations, "LOOKUP_PHRASES", 50)
    rng = random.Random(4)
    texts = [" ".join(rng.choice(["A", "b", "c\t", "d.", "É", "é", "\x01", "new york", "x"]) for _ in range(rng.randrange(60))) for _ in range(150)]
    rows = [*((t, rng.choice(["en", "en", "de", None])) for t in texts), (None, "en"), ("", None), ("lone", "fr"), *[("b b b b b b b", "en")] * 30]
    docs = spark.createDataFrame([(*r, "p", "q") for r in rows], "text string, lang string, phrase string, n string")
    got = sorted(map(tuple, collocations.collocations(docs, 12, 100).collect()))
    assert got == plain_collocations(rows, 12, 100) and len(got) > 50


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def test_transducers_keep_unite_and_sum():
    rng = random.Random(1)
    parts = []
    for _ in range(4):
        phrases = {tuple(rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randrange(6))) for _ in range(80)}
        parts.append({p: rng.randrange(1, 9) for p in phrases})
    whole = sum(map(Counter, parts), Counter())
    union = united([CountTransducer(sorted(p.items())) for p in parts])
    assert list(union.items()) == sorted(whole.items())
    assert all(union.count(p) == n for p, n in whole.items()) and union.count((b"a",) * 9) == union.count((b"z",)) == 0
    sums = Counter()
    for phrase, n in whole.items():
        sums.update({phrase[:k]: n for k in range(len(phrase) + 1)})
    assert dict(union.beginnings(20, ((), ()))) == {p: n for p, n in sums.items() if n >= 20}
    alike = CountTransducer(sorted(((a, b), 1) for a in (b"x", b"y", b"z") for b in (b"1", b"2")))
    assert len(alike.states) == 3  # the three words lead to one shared state


def test_scores_are_exact_beyond_64_bits(spark):
    counts = (10 ** 15 + 7, 10 ** 16 + 3, 10 ** 15 + 9, 10 ** 15 + 11)
    row = spark.createDataFrame([counts], "a long, n long, l long, r long").select(association("a", "n", "l", "r")).first()
    assert row[0] == 1000 * counts[0] * counts[1] // (counts[2] * counts[3])
