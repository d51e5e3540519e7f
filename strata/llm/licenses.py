"""Search for licence notices in whole texts, exact phrases and notices with small edits alike.

Each notice is split into one piece more than it may have edits, so at least one piece of every match is
unedited.  One automaton finds all pieces; around each, the regex library's bounded-error
matching confirms the notice and counts its edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Notice(NamedTuple):
    """Words to look for, the licence they name and the edits (characters) a match may have."""

    words: str
    label: str
    edits: int = 0


PHRASES = (
    Notice("mit license", "mit"),
    Notice("apache license", "apache"),
    Notice("general public license", "gpl"),
)

NOTICES = (
    Notice("released under the mit license", "mit", 4),
    Notice("permission is hereby granted free of charge to any person obtaining a copy", "mit", 7),
    Notice("licensed under the apache license version 2 0", "apache", 4),
    Notice("licensed under the gnu general public license version", "gpl", 5),
    Notice("gnu lesser general public license", "lgpl", 2),
    Notice("gnu affero general public license", "agpl", 2),
    Notice("redistribution and use in source and binary forms", "bsd", 5),
    Notice("subject to the terms of the mozilla public license", "mpl", 5),
    Notice("licensed under cc by nc 4 0", "cc-by-nc", 1),
    Notice("licensed under cc by sa 4 0", "cc-by-sa", 1),
    Notice("licensed under cc by 4 0", "cc-by", 1),
    Notice("all rights reserved", "reserved", 1),
)

HIT = "struct<label:string,first_word:long,last_word:long,edits:int>"
# A-Z become a-z; every other ASCII character but letters and digits separates words.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


class NoticeFinder:
    """Finds notices in one text after another."""

    def __init__(self, notices: tuple[Notice, ...]):
        self.notices = [(f" {n.words} ", n) for n in notices]
        self.patterns = [regex.compile(f"(?b)(?:{regex.escape(words, literal_spaces=True)}){{e<={n.edits}}}")
                         for words, n in self.notices]
        self.pieces = ahocorasick.Automaton()
        for i, (words, notice) in enumerate(self.notices):
            cuts = [round(j * len(words) / (notice.edits + 1)) for j in range(notice.edits + 2)]
            for start, end in zip(cuts, cuts[1:]):
                piece = words[start:end]
                # Where the piece ends in the notice leads from its place in a text to the notice's.
                self.pieces.add_word(piece, [*self.pieces.get(piece, []), (i, end)])
        self.pieces.make_automaton()

    def find(self, text: bytes | None) -> tuple[int, list[tuple[str, int, int, int]]]:
        """The number of words, and (label, first word, last word, edits) of each notice, in order."""
        words = (text or b"").translate(_FOLD).split()
        line = (b" " + b" ".join(words) + b" ").decode("latin-1")
        starts: dict[int, set[int]] = {}
        for last, uses in self.pieces.iter(line) if self.notices else ():
            for i, end in uses:
                starts.setdefault(i, set()).add(last + 1 - end)
        spots = []
        for i, found in starts.items():
            full, notice = self.notices[i]
            if not notice.edits:
                spots += [(at, at + len(full), 0, notice.label) for at in found]
                continue
            windows: list[list[int]] = []
            for at in sorted(found):
                low, high = max(at - notice.edits, 0), at + len(full) + notice.edits
                if windows and low <= windows[-1][1]:
                    windows[-1][1] = high
                else:
                    windows.append([low, high])
            spots += [(m.start(), m.end(), sum(m.fuzzy_counts), notice.label)
                      for low, high in windows for m in _all_matches(self.patterns[i], line, low, high)]
        hits, at, word = [], 0, 0
        for start, end, edits, label in sorted(spots):
            word += line.count(" ", at, start)
            at = start
            # A match that begins inside a word counts from that word.
            first = word - (line[start] != " " and start > 0)
            hits.append((label, first, first + line[start:end].strip(" ").count(" "), edits))
        return len(words), hits


def _all_matches(pattern: regex.Pattern, line: str, low: int, high: int) -> Iterator[regex.Match]:
    """The best match between two places, and those before and after it; neighbours may share a space."""
    parts = [(low, high)]
    while parts:
        low, high = parts.pop()
        if match := pattern.search(line, low, high):
            yield match
            parts += [(low, match.start() + 1), (match.end() - 1, high)]


def scan_notices(docs: DataFrame, phrases: tuple[Notice, ...] = PHRASES,
                 notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """(doc_id, n_words, phrases, notices) for every row of ``docs`` (doc_id, text, ...).

    ``phrases`` holds every place of an exact phrase and ``notices`` every place of a notice within its
    edits, both as arrays of (label, first_word, last_word, edits) with words counted from 0.  Words are runs of
    letters and digits after A-Z are lower-cased; characters beyond ASCII count as letters.  Null
    and empty texts have no words and no places.  Rows are independent, so repeated rows repeat
    their result; other columns are ignored.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        exact, fuzzy = NoticeFinder(phrases), NoticeFinder(notices)
        hit = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()),
                                  ("last_word", pa.int64()), ("edits", pa.int32())]))
        names = [f.name for f in hit.value_type]
        for batch in batches:
            counts, found = [], ([], [])
            for text in batch["text"].cast(pa.binary()):
                text = text.as_py()
                for finder, places in zip((exact, fuzzy), found, strict=True):
                    n, hits = finder.find(text)
                    places.append([dict(zip(names, h, strict=True)) for h in hits])
                counts.append(n)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), *(pa.array(p, hit) for p in found)],
                ["doc_id", "n_words", "phrases", "notices"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, "
              f"phrases array<{HIT}>, notices array<{HIT}>")


def license_summary(scanned: DataFrame) -> DataFrame:
    """One line per document of :func:`scan_notices`: counts, first and last phrase, labels, score.

    ``score`` is 1 with an exact phrase, else the best notice's share of unedited characters
    (an edit counts as a twentieth), and 0 without any.
    """
    def labels(places):
        return F.array_join(F.array_sort(F.array_distinct(places)), ",")

    return scanned.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first_word").alias("first_word"),
        F.array_max("phrases.first_word").alias("last_word"),
        labels(F.col("phrases.label")).alias("base_labels"),
        labels(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0)
        .otherwise(F.coalesce(1 - F.array_min("notices.edits") / 20, F.lit(0.0))).alias("score"),
        "notices")
