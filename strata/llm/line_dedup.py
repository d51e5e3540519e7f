"""Removing lines that recur across documents, also where they differ in variable fields.

Lines are sorted into leaves by their number of tokens and their first ``DEPTH`` tokens, with a token
that holds a digit counting as a variable field.  Within a leaf, a line's template keeps the tokens that many texts have at
their position and makes the others variable fields.  What many means is tried from the wanted number of texts upwards
in doublings, so a leaf holds as many templates as its lines need, however full it gets.  Lines whose template is found in enough
different texts are dropped, and so are lines that recur word for word in as many.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.tables import connected_components, saved, small_side

DEPTH = 3
# Tokens are compared by their hashes; this one stands for every token that holds a digit.
VARIABLE = 0
# A template says something from so many fixed tokens on.
MIN_FIXED = 2
# How near copies of a text are told: words in a run, share of equal runs, hashes kept and hashes searched.
RUN, COPY, SKETCH, KEYS = 5, 0.8, 256, 16
# The lines to drop are sent to all tasks up to so many, in all texts together; beyond that they are joined to the texts.
BROADCAST_LINES = 4_000_000


def without_recurring_lines(docs: DataFrame, min_docs: int = 10, min_tokens: int = 4, alike: float = 0.7,
                            long_tokens: int = 50, min_docs_long: int = 2) -> DataFrame:
    """(doc_id, text, n_lines, n_dropped) for every row of ``docs`` (doc_id, text, ...).

    A line is dropped when it occurs in ``min_docs`` different texts, or when lines of its template do and at least ``alike``
    of its tokens without digits, and ``MIN_FIXED`` of them, are the template's fixed ones; for lines of ``long_tokens`` and more
    tokens, ``min_docs_long`` texts are enough.  Copies and near copies of a text (:func:`near_copies`) count once.  Lines of fewer than ``min_tokens``
    tokens stay, as do all others, in their order.  A null text stays null with no lines; an empty one has one empty line.
    Repeated rows repeat their result; other columns are ignored.
    """
    def hashed(words: Column) -> Column:
        return F.transform(words, lambda t: F.when(t.rlike("[0-9]"), F.lit(VARIABLE).cast("long")).otherwise(F.xxhash64(t)))

    def lines_of(rows: DataFrame) -> DataFrame:
        # Lines are split within the array, so that the filter on their words does not split them a second time.
        line = F.transform(F.split("text", "\n"), lambda t: F.struct(
            F.xxhash64(t).alias("line_key"), F.split(F.trim(t), r"\s+").alias("words")))
        return (rows.select("source", F.inline(line)).where(F.size("words") >= min_tokens)
                .withColumn("leaf", F.xxhash64(F.size("words"), hashed(F.slice("words", 1, DEPTH))))
                .withColumn("wanted", F.when(F.size("words") >= long_tokens, min_docs_long).otherwise(min_docs)))

    texts = docs.select("doc_id", "text").withColumn("source", F.xxhash64("text"))
    lines = saved(lines_of(texts).select("leaf", "line_key", "source", "wanted").distinct())

    def in_enough(rows: DataFrame, key: str) -> DataFrame:
        return (rows.select(key, "source", "wanted").distinct().groupBy(key, "wanted").agg(F.count("*").alias("n"))
                .where("n >= wanted").select(key))

    leaves = small_side(in_enough(lines, "leaf"))
    lines = saved(lines.join(leaves, "leaf"))
    # The tokens of each different line are read once, from one of the texts that have it.
    tellers = small_side(lines.groupBy("line_key").agg(F.min("source").alias("source")).select("source").distinct())
    told = saved(lines_of(texts.join(tellers, "source", "left_semi")).join(leaves, "leaf")
                 .select("leaf", "wanted", "line_key", hashed(F.col("words")).alias("tokens"))
                 .withColumn("pattern", F.xxhash64("tokens")).dropDuplicates(["line_key"]))
    kinds = saved(told.drop("line_key").dropDuplicates(["pattern"]))
    lines = saved(lines.join(small_side(told.select("line_key", "pattern")), "line_key"))
    holders = small_side(lines.select("source").distinct())
    family = small_side(near_copies(texts.join(holders, "source", "left_semi")))

    def by_family(rows: DataFrame) -> DataFrame:
        return rows.join(family, "source", "left").withColumn("source", F.coalesce("family", "source")).drop("family")

    # A text with one pattern in a leaf is counted with the pattern; only one with several there votes by itself, once a token.
    full = saved(by_family(lines.select("leaf", "pattern", "source", "wanted")).distinct())
    several = F.when(F.count("*").over(Window.partitionBy("leaf", "source")) > 1, F.col("source"))
    place = ["leaf", "at", "token"]
    votes = (full.select("pattern", several.alias("several")).groupBy("pattern", "several").agg(F.count("*").alias("n"))
             .join(kinds, "pattern").select("leaf", "wanted", "several", "n", F.posexplode("tokens").alias("at", "token"))
             .where(F.col("token") != VARIABLE).groupBy(*place, "wanted", "several")
             .agg(F.when(F.col("several").isNull(), F.sum("n")).otherwise(1).alias("n"))
             .groupBy(*place, "wanted").agg(F.sum("n").alias("n")).where("n >= wanted").drop("wanted"))
    known = (kinds.select("leaf", "pattern", F.posexplode("tokens").alias("at", "token")).join(votes, place)
             .groupBy("leaf", "pattern").agg(F.sort_array(F.collect_list(F.struct("at", "token", "n"))).alias("known")))
    least = F.explode(F.expr("transform(sequence(0, int(log2(array_max(known.n) / wanted))), k -> wanted * shiftleft(1L, k))"))
    fixed = F.filter("known", lambda t: t["n"] >= F.col("least"))
    templates = (known.join(kinds.select("leaf", "pattern", "wanted", F.size(F.filter("tokens", lambda t: t != VARIABLE)).alias("words")), ["leaf", "pattern"])
                 .select("leaf", "pattern", "words", "known", least.alias("least")).withColumn("fixed", fixed)
                 .where(F.size("fixed") >= F.greatest(F.lit(MIN_FIXED), alike * F.col("words")))
                 .select("pattern", F.xxhash64("leaf", "fixed.at", "fixed.token").alias("template")).distinct())
    templates = small_side(templates)
    recurring = in_enough(full.join(templates, "pattern"), "template")
    patterns = small_side(templates.join(recurring, "template", "left_semi").select("pattern").distinct())
    dropped = small_side(lines.join(patterns, "pattern", "left_semi").select("line_key")
                         .union(in_enough(by_family(lines), "line_key")).distinct())
    by_text = saved(lines.join(dropped, "line_key").groupBy("source").agg(F.collect_set("line_key").alias("dropped")))
    if (by_text.agg(F.sum(F.size("dropped"))).first()[0] or 0) <= BROADCAST_LINES:
        by_text = F.broadcast(by_text)

    cut = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("dropped", F.xxhash64(line)))
    cleaned = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(cut, "\n"))
    n_lines = F.coalesce(F.size(F.split("text", "\n")), F.lit(0))
    n_left = F.when(F.col("dropped").isNull(), n_lines).otherwise(F.size(cut))
    return texts.join(by_text, "source", "left").select(
        "doc_id", cleaned.alias("text"), F.greatest(n_lines, F.lit(0)).alias("n_lines"),
        (n_lines - n_left).alias("n_dropped"))


def near_copies(texts: DataFrame) -> DataFrame:
    """(source, family) of the texts (source, text) that have near copies among the others.

    Texts are near copies when their runs of ``RUN`` words are ``COPY`` alike (intersection by union), judged on the
    ``SKETCH`` smallest hashes of both, which are all runs of a shorter text; chains of near copies are one family.
    Each text is held against the first one under each of its ``KEYS`` smallest hashes, so the work grows with the texts alone.
    """
    words = F.transform(F.split(F.lower(F.trim("text")), r"\s+"), lambda word: F.xxhash64(word))
    runs = F.transform("words", lambda word, i: F.xxhash64(word, *(F.get("words", i + k) for k in range(1, RUN))))
    whole = F.slice(runs, 1, F.greatest(F.size("words") - (RUN - 1), F.lit(1)))
    sketches = saved(texts.select("source", words.alias("words")).select(
        "source", F.slice(F.sort_array(F.array_distinct(whole)), 1, SKETCH).alias("sketch")).dropDuplicates(["source"]))
    posts = sketches.select("source", F.size("sketch").alias("keys"), F.explode(F.slice("sketch", 1, KEYS)).alias("value"))
    firsts = small_side(posts.groupBy("value").agg(F.min("source").alias("first"), F.count("*").alias("n")).where("n > 1"))
    # Near copies share most of their smallest hashes, so a pair that meets under only one of several is passed over.
    pairs = (posts.join(firsts, "value").where("source != first").groupBy("source", "first")
             .agg(F.count("*").alias("met"), F.max("keys").alias("keys")).where("met > 1 or keys = 1"))
    both = (pairs.join(sketches, "source").withColumnRenamed("sketch", "a")
            .join(sketches.select(F.col("source").alias("first"), F.col("sketch").alias("b")), "first"))
    least = F.slice(F.array_sort(F.array_union("a", "b")), 1, SKETCH)
    shared = F.array_intersect(F.array_intersect("a", "b"), "least")
    links = both.withColumn("least", least).where(F.size(shared) >= COPY * F.size("least"))
    groups = connected_components(links.select(F.col("source").alias("a"), F.col("first").alias("b")))
    return groups.select(F.col("node").alias("source"), F.col("component").alias("family"))
