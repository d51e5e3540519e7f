"""Phrases whose words belong together, counted with weighted acyclic automata.

Every word starts a window: the words from there on, at most ``LONGEST``, as far as each pair of neighbours is frequent.
A phrase's count is then the sum of the counts of the windows that begin with it.  Each task sorts the windows of its texts and builds
minimal automata from them that give each window its count (:class:`CountTransducer`).  The automata are cut at the same places of the
sorted order everywhere, so the ones of one range can be united, and their counts summed, in one task.

Frequent words and pairs are known beforehand from counts of their hashes, kept in a table of bits of fixed size.  Two hashes under one bit only make a window longer
than it had to be, so all counts are exact.
"""

from __future__ import annotations

import heapq
import pickle
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.tables import saved, small_side

LONGEST = 5
BITS = 27
# Words that a task holds at once, windows that a range should hold, documents that the cuts between ranges are taken from,
# and phrases looked up together.
CHUNK_WORDS, RANGE_WINDOWS, CUT_DOCS, LOOKUP_PHRASES = 2_000_000, 2_000_000, 5_000, 200_000

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
# The signs that end a piece become full stops, tabs become spaces.
_SIGNS = bytes.maketrans(b",;:!?\n\v\f\r\t", b"......... ")

Phrase = tuple[bytes, ...]


class CountTransducer:
    """A minimal acyclic automaton over words that gives each phrase it accepts a count.

    A state is (accepts, words, targets, skipped): ``skipped`` holds, for each word, how many phrases sort before those that go on with it.  The
    sum of these along a path is a phrase's place in the sorted order, under which its count is kept.  Phrases with a common
    beginning stand together, so their counts are summed by two look-ups in the running ``totals``.
    """

    def __init__(self, items: Iterable[tuple[Phrase, int]]):
        """Built step by step from sorted, different phrases: what no later phrase can change is frozen and shared."""
        self.states: list[tuple] = []
        self.accepted: list[int] = []
        known: dict[tuple, int] = {}
        path: list[list] = [[False, [], []]]
        before: Phrase = ()
        totals = [0]

        def freeze(depth: int) -> int:
            state = 0
            while len(path) > depth:
                accepts, words, targets = path.pop()
                key = (accepts, tuple(words), tuple(targets))
                state = known.get(key, -1)
                if state < 0:
                    skipped, at = [], int(accepts)
                    for target in targets:
                        skipped.append(at)
                        at += self.accepted[target]
                    state = known[key] = len(self.states)
                    self.states.append((*key, tuple(skipped)))
                    self.accepted.append(at)
                if path:
                    path[-1][2].append(state)
            return state

        for phrase, count in items:
            shared = 0
            while shared < len(before) and shared < len(phrase) and before[shared] == phrase[shared]:
                shared += 1
            freeze(shared + 1)
            for word in phrase[shared:]:
                path[-1][1].append(word)
                path.append([False, [], []])
            path[-1][0] = True
            totals.append(totals[-1] + count)
            before = phrase
        self.root, self.totals = freeze(0), totals

    def items(self) -> Iterator[tuple[Phrase, int]]:
        """All accepted phrases in order, with their counts."""
        stack, at = [((), self.root)], 0
        while stack:
            phrase, state = stack.pop()
            accepts, words, targets, _ = self.states[state]
            if accepts:
                yield phrase, self.totals[at + 1] - self.totals[at]
                at += 1
            stack += [((*phrase, w), t) for w, t in zip(reversed(words), reversed(targets))]

    def beginnings(self, least: int, edges: tuple[Phrase, Phrase]) -> Iterator[tuple[Phrase, int]]:
        """Each beginning of a phrase with the sum of counts under it, where that is ``least`` or an edge begins so too."""
        stack = [((), self.root, 0)]
        while stack:
            phrase, state, at = stack.pop()
            count = self.totals[at + self.accepted[state]] - self.totals[at]
            if count >= least or any(edge[:len(phrase)] == phrase for edge in edges):
                yield phrase, count
                _, words, targets, skipped = self.states[state]
                stack += [((*phrase, w), t, at + s) for w, t, s in zip(words, targets, skipped)]

    def count(self, phrase: Phrase) -> int:
        """The count of one accepted phrase, 0 for others."""
        state, at = self.root, 0
        for word in phrase:
            _, words, targets, skipped = self.states[state]
            place = bisect_left(words, word)
            if place == len(words) or words[place] != word:
                return 0
            state, at = targets[place], at + skipped[place]
        return self.totals[at + 1] - self.totals[at] if self.states[state][0] else 0


def united(parts: list[CountTransducer]) -> CountTransducer:
    """One transducer for all phrases of ``parts``, with their counts summed."""
    merged = heapq.merge(*(part.items() for part in parts), key=itemgetter(0))
    return CountTransducer((phrase, sum(count for _, count in same)) for phrase, same in groupby(merged, itemgetter(0)))


class _Numbers(dict):
    """Words numbered from 1 as they come; 0 stands for the end of a piece."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, list[bytes], np.ndarray]]:
    """(language, words by number, numbers of the words in order) for the texts of each language, ``CHUNK_WORDS`` at a time."""
    numbers, texts, size = _Numbers({b".": 0}), defaultdict(list), 0

    def held() -> Iterator[tuple[bytes, list[bytes], np.ndarray]]:
        listed = list(numbers)
        for lang, parts in texts.items():
            yield lang, listed, np.concatenate(parts)

    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary()), strict=True):
            words = ((text.as_py() or b"").lower().translate(_SIGNS) + b".").replace(b".", b" . ").split()
            texts[lang.encode()].append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
            size += len(words)
            if size >= CHUNK_WORDS:
                yield from held()
                numbers, texts, size = _Numbers({b".": 0}), defaultdict(list), 0
    yield from held()


def _hashes(lang: bytes, words: list[bytes], numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word of a language and of each word with the next."""
    of_word = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)) ^ np.uint64(xxhash.xxh3_64_intdigest(lang))
    one = of_word[numbers]
    two = (one[:-1] ^ (one[:-1] >> np.uint64(29))) * _ODD[0] + one[1:] * _ODD[1]
    return one, two ^ (two >> np.uint64(32))


def _frequent_bits(docs: DataFrame, least: int) -> tuple[np.ndarray, int]:
    """A table of bits that holds every word and pair found ``least`` times, and how often they occur in all."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, numbers in _chunks(batches):
            one, two = _hashes(lang, words, numbers)
            inside = numbers > 0
            found, counts = np.unique(np.concatenate([one[inside], two[inside[:-1] & inside[1:]]]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["mark", "n"])

    marks = docs.mapInArrow(counted, "mark long, n long").groupBy("mark").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    place = F.pmod("mark", F.lit(1 << BITS)) + 1  # parts and their places count from 1
    rows = marks.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"), F.sum("n").alias("n")).collect()
    table = np.zeros((1 << BITS) // 8, np.uint8)
    for row in rows:
        table[(row["part"] - 1) * 4096:][:4096] = np.frombuffer(row["bits"], np.uint8)
    return table, sum(row["n"] for row in rows)


def _sorted_windows(lang: bytes, words: list[bytes], numbers: np.ndarray, table: np.ndarray) -> tuple[list[Phrase], np.ndarray]:
    """The different windows of a chunk in order, each led by the language, and how often they occur.

    A word that is not frequent leaves a window of the language alone, so these sum up to the number of all words.
    """
    def known(hashes: np.ndarray) -> np.ndarray:
        places = hashes & np.uint64((1 << BITS) - 1)
        return (table[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1 > 0

    one, two = _hashes(lang, words, numbers)
    order = sorted(range(1, len(words)), key=words.__getitem__)
    ranks = np.zeros(len(words), np.int64)
    ranks[order] = np.arange(1, len(words))
    inside = numbers > 0
    on, pair = inside & known(one), np.append(inside[:-1] & inside[1:] & known(two), False)
    columns, ranked = [np.where(on, ranks[numbers], 0)], ranks[numbers]
    for _ in range(LONGEST - 1):
        on, pair, ranked = on & pair, np.append(pair[1:], False), np.append(ranked[1:], 0)
        columns.append(np.where(on, ranked, 0))
    # Single words are counted first; only longer windows need sorting.
    short = inside & (columns[1] == 0)
    alone = np.bincount(columns[0][short], minlength=len(words))
    firsts = np.flatnonzero(alone)
    longer = [c[columns[1] > 0] for c in columns]
    rows = np.stack([np.concatenate([c, firsts if i == 0 else np.zeros_like(firsts)]) for i, c in enumerate(longer)])
    counts = np.concatenate([np.ones(len(longer[0]), np.int64), alone[firsts]])
    if not rows.shape[1]:
        return [], counts
    sorting = np.lexsort((rows[4], rows[2] << 32 | rows[3], rows[0] << 32 | rows[1]))
    rows = rows[:, sorting]
    starts = np.flatnonzero(np.append(True, (rows[:, 1:] != rows[:, :-1]).any(axis=0)))
    by_rank = [b"", *(words[i] for i in order)]
    windows = [(lang, *(by_rank[r] for r in row if r)) for row in rows[:, starts].T.tolist()]
    return windows, np.add.reduceat(counts[sorting], starts)


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """(lang, phrase, n): all phrases of up to ``LONGEST`` words that occur ``least`` times, and the number of all words under ``''``.

    ``docs`` holds (text, lang).  Words are separated by spaces and tabs, A-Z are lower-cased, and no phrase reaches over ``.,;:!?`` or a line end.
    """
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    table, found = _frequent_bits(docs, least)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            windows, _ = _sorted_windows(*chunk, table)
            yield pa.RecordBatch.from_arrays([pa.array([list(w) for w in windows[::len(windows) // 1000 + 1]], pa.list_(pa.binary()))], ["window"])

    sample = docs.sample(min(1.0, CUT_DOCS / max(1, docs.count())), 7).repartition(8).mapInArrow(spread, "window array<binary>")
    windows = sorted({tuple(map(bytes, row.window)) for row in sample.collect()})
    ranges = min(found // RANGE_WINDOWS + 1, len(windows) + 1)
    cuts: list[Phrase] = [(), *(windows[len(windows) * i // ranges] for i in range(1, ranges)), (b"\xff",)]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            windows, counts = _sorted_windows(*chunk, table)
            places = [bisect_left(windows, cut) for cut in cuts]
            held = [i for i in range(ranges) if places[i] < places[i + 1]]
            blobs = [pickle.dumps(CountTransducer(zip(windows[a:b], counts[a:b].tolist(), strict=True)))
                     for a, b in ((places[i], places[i + 1]) for i in held)]
            yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(blobs, pa.binary())], ["range", "counts"])

    def summed(part: pa.Table) -> pa.Table:
        at = part["range"][0].as_py()
        whole = united([pickle.loads(blob.as_py()) for blob in part["counts"]])
        rows = [(phrase[0], b" ".join(phrase[1:]), n) for phrase, n in whole.beginnings(least, (cuts[at], cuts[at + 1], ())) if phrase]
        lang, phrases, n = zip(*rows) if rows else ((), (), ())
        return pa.table([pa.array(lang, pa.binary()).cast(pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(n, pa.int64())],
                        ["lang", "phrase", "n"])

    parts = docs.mapInArrow(counted, "range int, counts binary").groupBy("range").applyInArrow(summed, "lang string, phrase string, n long")
    # A phrase at the edge of a range is counted on both sides of it.
    return parts.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("phrase") == ""))


def _looked_up(asked: DataFrame, counts: DataFrame) -> DataFrame:
    """``asked`` (lang, part, ...) with the count ``n`` of each part, read from a transducer of the phrases that begin alike.

    A group of phrases that many parts ask for is copied, so that no task holds more than a block of them.
    """
    groups = counts.count() // LOOKUP_PHRASES + 1

    def group(phrase: str) -> Column:
        return F.pmod(F.xxhash64("lang", F.substring_index(phrase, " ", 1)), F.lit(groups)).alias("group")

    asked = asked.select("*", group("part"))
    copies = small_side(asked.groupBy("group").agg(F.ceil(F.count("*") / LOOKUP_PHRASES).cast("int").alias("copies")))
    asked = asked.join(copies, "group").select("*", F.pmod(F.xxhash64("lang", "phrase", "cut"), "copies").cast("int").alias("copy"))
    held = counts.select(F.col("lang").alias("in"), F.col("phrase").alias("known"), F.col("n").alias("count"), group("phrase")).join(
        copies, "group").select("group", "in", "known", "count", F.explode(F.expr("sequence(0, copies - 1)")).alias("copy"))

    def read(questions: pa.Table, phrases: pa.Table) -> pa.Table:
        def keys(table: pa.Table, *columns: str) -> list[Phrase]:
            return [(a, *b.split(b" ")) for a, b in zip(*(table[c].cast(pa.binary()).to_pylist() for c in columns), strict=True)]

        known = CountTransducer(sorted(zip(keys(phrases, "in", "known"), phrases["count"].to_pylist(), strict=True)))
        found = pa.array(map(known.count, keys(questions, "lang", "part")), pa.int64())
        return questions.select(["lang", "phrase", "a", "cut", "side"]).append_column("n", found)

    return asked.groupBy("group", "copy").cogroup(held.groupBy("group", "copy")).applyInArrow(
        read, "lang string, phrase string, a long, cut int, side string, n long")


def association(a: str, n: str, left: str, right: str) -> Column:
    """floor(1000 * a * n / (left * right)), exact for counts of up to 17 digits."""
    a, n, left, right = (f"cast({c} as decimal(17, 0))" for c in (a, n, left, right))
    return F.expr(f"cast((1000 * {a} * {n}) div ({left} * {right}) as long)")


def collocations(docs: DataFrame, least: int = 100, top: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language whose words belong together most.

    ``docs`` holds (text, lang, ...).  A phrase has 2 to ``LONGEST`` words and occurs ``a`` >= ``least`` times among ``n`` words.  Its score is
    how much more often it occurs than its two parts, found ``l`` and ``r`` times, would meet by chance, in thousandths, at the cut where that is
    least (the first of several).  A phrase that only occurs inside one longer phrase is left out.  Equal scores rank by ``a``, then by phrase.

    A null language is ``und``; null and empty texts hold no words; every repeated row counts; other columns are ignored.
    """
    counts = saved(phrase_counts(docs, least))
    words, size = F.split("phrase", " "), F.size(F.split("phrase", " "))
    phrases = counts.where(F.col("phrase").contains(" ")).withColumnRenamed("n", "a")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    sides = F.explode(F.array(F.struct(F.lit("l").alias("side"), F.array_join(F.slice(words, F.lit(1), F.col("cut")), " ").alias("part")),
                              F.struct(F.lit("r").alias("side"), F.array_join(F.slice(words, F.col("cut") + 1, size), " ").alias("part"))))
    known = _looked_up(cuts.select("lang", "phrase", "a", "cut", sides.alias("of")).select("lang", "phrase", "a", "cut", "of.*"),
                       counts.where("phrase != ''"))
    totals = small_side(counts.where("phrase = ''").select("lang", F.col("n").alias("words")))
    scored = (known.groupBy("lang", "phrase", "a", "cut").agg(F.max(F.when(F.col("side") == "l", F.col("n"))).alias("l"),
                                                              F.max(F.when(F.col("side") == "r", F.col("n"))).alias("r"))
              .join(totals, "lang").withColumn("score", association("a", "words", "l", "r"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r", "words")).alias("best")))
    # (place, length) of every shorter run of words within a phrase.
    inner = F.expr(f"flatten(transform(sequence(2, {LONGEST - 1}), k -> transform(sequence(1, greatest(size(split(phrase, ' ')) - k + 1, 1)), "
                   "i -> array_join(slice(split(phrase, ' '), i, k), ' '))))")
    within = (phrases.where(size > 2).select("lang", "a", "phrase", F.explode(F.array_distinct(inner)).alias("inner")).where("inner != phrase")
              .groupBy("lang", F.col("inner").alias("phrase")).agg(F.max("a").alias("longer")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return (scored.join(within, ["lang", "phrase"], "left").where("longer is null or longer < a")
            .select("lang", "phrase", "a", "best.l", "best.r", F.col("best.words").alias("n"), "best.score")
            .withColumn("rank", place).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
