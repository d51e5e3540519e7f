"""Type 2 history: versions with a day-grained validity range and a current flag.

Rules kept by every operator here:

* a version is current when its flag is true (a NULL flag is not current);
* end dates are inclusive: a version closed because of a change on day ``d``
  ends on ``d - 1``, so a second change on the same day leaves a version that
  ends before it starts and matches no date;
* a key absent from the source stays current: absence is not deletion;
* content is compared column by column, NULL equal to NULL and ``''``
  different from NULL.  The hash test (:func:`strata.functions.text.row_fingerprint`)
  is an option; it cannot tell ``('ab', 'c')`` from ``('a', 'bc')``.

Closed versions never take part in a shuffle: only current versions meet the
source, so a merge's shuffle grows with the live set, not the whole history.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.text import row_fingerprint

VALID_FROM, VALID_TO, IS_CURRENT = "valid_from_uda", "valid_to_uda", "is_current_uda"
VALIDITY = [VALID_FROM, VALID_TO, IS_CURRENT]


def is_current(flag: str = IS_CURRENT) -> Column:
    return F.coalesce(F.col(flag), F.lit(False))


def current_rows(history: DataFrame) -> DataFrame:
    return history.where(is_current())


def closed_rows(history: DataFrame) -> DataFrame:
    return history.where(~is_current())


def content_columns(history: DataFrame, keys: Sequence[str]) -> list[str]:
    return [c for c in history.columns if c not in keys and c not in VALIDITY]


def check_source(history: DataFrame, source: DataFrame, keys: Sequence[str]) -> list[str]:
    """The content columns to compare; raises when the source brings a column the
    history does not have (the history's schema is fixed at its first load)."""
    missing_keys = [k for k in keys if k not in source.columns]
    if missing_keys:
        raise ValueError(f"source lacks merge key columns {missing_keys}")
    unknown = [c for c in source.columns if c not in history.columns]
    if unknown:
        raise ValueError(f"source columns unknown to the history: {unknown}")
    return [c for c in content_columns(history, keys) if c in source.columns]


def check_merge_date(history: DataFrame, as_of: _dt.date) -> None:
    """Reject a merge day earlier than the newest version start in the history."""
    latest = history.agg(F.max(VALID_FROM).alias("m")).first()["m"]
    if latest is not None and as_of < latest:
        raise ValueError(f"merge day {as_of} is earlier than the stored history ({latest})")


def _differs(h: str, s: str, cols: Sequence[str], compare: str) -> Column:
    if not cols:
        return F.lit(False)
    if compare == "hash":
        return (row_fingerprint(*[F.col(f"{h}.{c}") for c in cols])
                != row_fingerprint(*[F.col(f"{s}.{c}") for c in cols]))
    return reduce(lambda a, b: a | b,
                  [~F.col(f"{h}.{c}").eqNullSafe(F.col(f"{s}.{c}")) for c in cols])


def initial_history(source: DataFrame, as_of: _dt.date) -> DataFrame:
    """First load: every source row opens on ``as_of``, open-ended and current."""
    return source.withColumns({
        VALID_FROM: F.lit(as_of).cast("date"),
        VALID_TO: F.lit(None).cast("date"),
        IS_CURRENT: F.lit(True),
    })


def changed_keys(history: DataFrame, source: DataFrame, keys: Sequence[str],
                 compare: str = "columns") -> DataFrame:
    """Source keys with at least one current version whose content differs."""
    cols = check_source(history, source, keys)
    s = source.alias("_src_rows")
    h = current_rows(history).alias("_cur_rows")
    cond = reduce(lambda a, b: a & b,
                  [F.col(f"_src_rows.{k}") == F.col(f"_cur_rows.{k}") for k in keys])
    return (s.join(h, cond & _differs("_cur_rows", "_src_rows", cols, compare), "left_semi")
            .select(*[F.col(f"_src_rows.{k}").alias(k) for k in keys]))


def unmatched_rows(history: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows whose key has no current version (closed-only keys count)."""
    return source.join(current_rows(history).select(*keys), list(keys), "left_anti")


def expire_changed(history: DataFrame, source: DataFrame, keys: Sequence[str],
                   as_of: _dt.date, compare: str = "columns") -> DataFrame:
    """The current versions of changed keys, closed on ``as_of - 1``."""
    changed = changed_keys(history, source, keys, compare)
    return (current_rows(history).join(changed, list(keys), "left_semi")
            .withColumns({VALID_TO: F.date_sub(F.lit(as_of), 1), IS_CURRENT: F.lit(False)})
            .select(*history.columns))


def _merge_frame(history: DataFrame, source: DataFrame, keys: Sequence[str],
                 compare: str) -> DataFrame:
    """Current versions and source rows side by side, grouped by key in one shuffle.

    The two inputs are unioned (a current version in ``_h``, a source row in
    ``_s``) and windows over the key, all on that single exchange, attach to
    every row the key's source row (``_src``), whether the key has a current
    version (``_has_h``) and whether any of them differs from the source
    (``_changed``).  A join would shuffle both sides and then, because a full
    outer join's output partitioning is unknown to Spark, shuffle again for
    the per-key window.
    """
    cols = check_source(history, source, keys)
    keys = list(keys)
    h_struct = F.struct(*history.columns)
    s_struct = F.struct(*source.columns)
    h_type = T.StructType(list(history.schema.fields))
    s_type = T.StructType(list(source.schema.fields))
    current = current_rows(history).select(*keys, h_struct.alias("_h"),
                                           F.lit(None).cast(s_type).alias("_s"))
    incoming = source.select(*keys, F.lit(None).cast(h_type).alias("_h"), s_struct.alias("_s"))
    per_key = Window.partitionBy(*keys)
    both = current.unionByName(incoming).select(
        *keys, "_h", "_s", F.first("_s", ignorenulls=True).over(per_key).alias("_src"),
        (F.max(F.col("_h").isNotNull().cast("int")).over(per_key) == 1).alias("_has_h"))
    differs = F.when(F.col("_h").isNotNull() & F.col("_src").isNotNull(),
                     _differs("_h", "_src", cols, compare))
    return both.select(
        "*", (F.max(F.coalesce(differs, F.lit(False)).cast("int")).over(per_key) == 1)
        .alias("_changed"))


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _differs_sql(h: str, s: str, cols: Sequence[str], compare: str) -> str:
    if not cols:
        return "false"
    if compare == "hash":
        def fp(side):
            return "md5(concat(" + ", ".join(
                f"coalesce(CAST({side}.{_q(c)} AS STRING), '')" for c in cols) + "))"
        return f"{fp(h)} <> {fp(s)}"
    return " OR ".join(f"NOT ({h}.{_q(c)} <=> {s}.{_q(c)})" for c in cols)


def merge(history: DataFrame, source: DataFrame, keys: Sequence[str], as_of: _dt.date,
          compare: str = "columns") -> DataFrame:
    """The whole history after merging ``source`` (unique, non-NULL keys) on ``as_of``."""
    return closed_rows(history).unionByName(merge_current(history, source, keys, as_of, compare))


def merge_current(history: DataFrame, source: DataFrame, keys: Sequence[str], as_of: _dt.date,
                  compare: str = "columns") -> DataFrame:
    """The versions that are current after merging ``source`` on ``as_of``, and those that the merge closes.

    Current versions and source rows are unioned and grouped by key in one
    shuffle; windows over the key attach the key's source row, whether it
    has a current version and whether any current version differs.  A
    current version is closed on ``as_of - 1`` when its key changed; the
    source row opens a version when its key changed or had no current
    version.  Versions closed earlier take no part.  (A
    full outer join would shuffle both sides and then again for the window,
    since its output partitioning is unknown to Spark.)  The plan is one
    SQL statement over the two DataFrames, so building it costs one call
    rather than one per column expression.
    """
    cols = check_source(history, source, keys)
    keys = list(keys)
    hist_cols = history.columns
    key_list = ", ".join(_q(k) for k in keys)
    h_type = T.StructType(list(history.schema.fields)).simpleString()
    s_type = T.StructType(list(source.schema.fields)).simpleString()
    day = f"DATE'{as_of.isoformat()}'"
    content = [c for c in hist_cols if c not in VALIDITY]

    def value(c):
        if c in source.columns:
            return f"_s.{_q(c)}"
        return f"CAST(NULL AS {history.schema[c].dataType.simpleString()})"

    old_fields = ", ".join(
        [f"_h.{_q(c)} AS {_q(c)}" for c in content]
        + [f"_h.{VALID_FROM} AS {VALID_FROM}",
           f"CASE WHEN _changed THEN date_sub({day}, 1) ELSE _h.{VALID_TO} END AS {VALID_TO}",
           f"CASE WHEN _changed THEN false ELSE _h.{IS_CURRENT} END AS {IS_CURRENT}"])
    new_fields = ", ".join(
        [f"{value(c)} AS {_q(c)}" for c in content]
        + [f"{day} AS {VALID_FROM}", f"CAST(NULL AS DATE) AS {VALID_TO}",
           f"true AS {IS_CURRENT}"])
    sql = f"""
    WITH _u AS (
      SELECT {key_list}, struct({", ".join(_q(c) for c in hist_cols)}) AS _h,
             CAST(NULL AS {s_type}) AS _s
      FROM {{hist}} WHERE coalesce({IS_CURRENT}, false)
      UNION ALL
      SELECT {key_list}, CAST(NULL AS {h_type}) AS _h,
             struct({", ".join(_q(c) for c in source.columns)}) AS _s
      FROM {{src}}),
    _w1 AS (
      SELECT *, first(_s, true) OVER (PARTITION BY {key_list}) AS _src,
             max(CAST(_h IS NOT NULL AS INT)) OVER (PARTITION BY {key_list}) = 1 AS _has_h
      FROM _u),
    _w2 AS (
      SELECT *, max(CAST(coalesce(CASE WHEN _h IS NOT NULL AND _src IS NOT NULL
                                       THEN {_differs_sql("_h", "_src", cols, compare)} END,
                                  false) AS INT)) OVER (PARTITION BY {key_list}) = 1 AS _changed
      FROM _w1),
    _vs AS (
      SELECT CASE WHEN _h IS NOT NULL THEN struct({old_fields})
                  WHEN _changed OR NOT _has_h THEN struct({new_fields}) END AS _v
      FROM _w2)
    SELECT {", ".join(f"_v.{_q(c)}" for c in hist_cols)} FROM _vs WHERE _v IS NOT NULL
    """
    return history.sparkSession.sql(sql, hist=history, src=source)


def merge_stats(history: DataFrame, source: DataFrame, keys: Sequence[str],
                compare: str = "columns") -> DataFrame:
    """One row of what a merge of ``source`` does: changed, new, unchanged and
    absent keys, and the number of current rows after it, from the same
    grouping the merge uses.  Source rows are unique per key, so counting
    source rows counts keys."""
    keys = list(keys)
    j = _merge_frame(history, source, keys, compare)
    has_h, has_s = F.col("_has_h"), F.col("_s").isNotNull()
    changed = F.col("_changed")
    absent_key = F.when(F.col("_h").isNotNull() & F.col("_src").isNull(),
                        F.struct(*[F.col(f"_h.{k}") for k in keys]))
    return j.agg(
        F.count_if(has_s & has_h & changed).cast("long").alias("changed_keys"),
        F.count_if(has_s & ~has_h).cast("long").alias("new_keys"),
        F.count_if(has_s & has_h & ~changed).cast("long").alias("unchanged_keys"),
        F.countDistinct(absent_key).cast("long").alias("absent_keys"),
        (F.count_if(F.col("_h").isNotNull() & ~changed) + F.count_if(has_s & (changed | ~has_h)))
        .cast("long").alias("current_after"),
    )


def as_of_date(history: DataFrame, t: _dt.date) -> DataFrame:
    """Versions valid on day ``t`` (inclusive ends; inverted ranges match nothing)."""
    day = F.lit(t).cast("date")
    return history.where((F.col(VALID_FROM) <= day)
                         & (F.col(VALID_TO).isNull() | (F.col(VALID_TO) >= day)))


def newest_by_day(history: DataFrame, keys: Sequence[str], content: Sequence[str]) -> DataFrame:
    """Per key, the longest runs of days on which its newest version shows the same ``content``, with their first and last day.

    On each day the holding version with the latest start counts, ties to the greatest ``content``, NULL lowest; the current flag
    is ignored.  A run without end has no last day, and days on which nothing holds are left out, as are rows without a key.

    What is shown can change only when a version starts or on the day after one ended.  An older version is laid out only on
    days of the second kind on which none starts, so a history that keeps the rules gains no rows.
    """
    keys, content = list(keys), list(content)
    start, end, day, until = F.col(VALID_FROM), F.col(VALID_TO), F.col("_day"), F.col("_until")
    spans = (history.dropna(subset=keys).where(start.isNotNull() & (end.isNull() | (end >= start)))
             .groupBy(*keys, VALID_FROM, *content).agg(F.when(~F.bool_or(end.isNull()), F.max(end)).alias("_until")))
    after_ends = spans.groupBy(*keys).agg(
        F.array_except(F.collect_set(F.date_add(until, 1)), F.collect_set(start)).alias("_after_ends"))
    own = F.filter("_after_ends", lambda d: (d > start) & (until.isNull() | (d <= F.date_add(until, 1))))
    shown = F.when(until.isNull() | (day <= until), F.struct(VALID_FROM, *content))
    newest = (spans.join(after_ends, keys).withColumn("_day", F.explode(F.array_append(own, start)))
              .groupBy(*keys, "_day").agg(F.max(shown).alias("_shown")))
    by_day = Window.partitionBy(*keys).orderBy("_day")
    now = F.when(F.col("_shown").isNotNull(), F.struct(*(F.col(f"_shown.{c}") for c in content)))
    turns = newest.withColumn("_now", now).withColumn("_before", F.lag("_now").over(by_day)).where("not _now <=> _before")
    return (turns.withColumn(VALID_TO, F.date_sub(F.lead("_day").over(by_day), 1)).where("_now is not null")
            .select(*keys, "_now.*", day.alias(VALID_FROM), VALID_TO))


def repaired(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The history with at most one version per key and day: see :func:`newest_by_day` for which one stays."""
    runs = newest_by_day(history, keys, content_columns(history, keys))
    return runs.withColumn(IS_CURRENT, F.col(VALID_TO).isNull()).select(*history.columns)


def integrity_report(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the counts of Type 2 rule breaks; only keys with a break.

    ``overlap_pairs`` counts unordered pairs of versions sharing a day without
    forming the pairs: two non-empty ranges either overlap or one ends before
    the other starts, so overlaps = C(n, 2) - #(i, j with end_i < start_j).
    The second term is a sweep over start and end events sorted per key, a
    running sum of ends seen before each start.
    """
    keys = list(keys)
    start, end = F.col(VALID_FROM), F.col(VALID_TO)
    inverted = end.isNotNull() & (end < start)
    spans = history.where(start.isNotNull() & ~F.coalesce(inverted, F.lit(False)))
    events = (spans.select(*keys, start.alias("_day"), F.lit(0).alias("_kind"))
              .unionByName(spans.where(end.isNotNull())
                           .select(*keys, end.alias("_day"), F.lit(1).alias("_kind"))))
    w = (Window.partitionBy(*keys).orderBy("_day", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ended_before = (events.withColumn("_ends", F.sum("_kind").over(w))
                    .where(F.col("_kind") == 0)
                    .groupBy(*keys)
                    .agg(F.count(F.lit(1)).alias("_n"), F.sum("_ends").alias("_apart")))
    pairs = ended_before.select(
        *keys, ((F.col("_n") * (F.col("_n") - 1)) / 2 - F.col("_apart")).cast("long")
        .alias("overlap_pairs"))
    counts = history.groupBy(*keys).agg(
        F.count_if(is_current()).cast("long").alias("current_rows"),
        F.count_if(F.coalesce(inverted, F.lit(False))).cast("long").alias("inverted_rows"),
        F.count_if(~F.col(IS_CURRENT).eqNullSafe(end.isNull())).cast("long")
        .alias("flag_mismatches"))
    out = (counts.join(pairs, keys, "left")
           .select(*keys, "current_rows", "inverted_rows",
                   F.coalesce("overlap_pairs", F.lit(0)).cast("long").alias("overlap_pairs"),
                   "flag_mismatches"))
    return out.where((F.col("current_rows") > 1) | (F.col("inverted_rows") > 0)
                     | (F.col("overlap_pairs") > 0) | (F.col("flag_mismatches") > 0))


OPENED, NEXT_OPEN, FIRST_OPEN = "_opened", "_next_open", "_first_open"


def _replay_status(initial: DataFrame, sources: DataFrame, keys: list[str], day_col: str,
                   cols: list[str], compare: str) -> DataFrame:
    """Status per (day, key) of a replay, from one pass over ``sources``.

    Of a key's current versions only the least and the greatest content are
    kept: all of them equal a source row exactly when these two do.
    """
    by_day = Window.partitionBy(*keys).orderBy(day_col)
    src = sources.select(day_col, *keys, F.struct(*cols).alias("_c"))
    src = src.select("*", F.lag("_c").over(by_day).alias("_p"),
                     (F.row_number().over(by_day) == 1).alias("_first"))
    rank = [row_fingerprint(*cols).alias("_rank")] if compare == "hash" and cols else []
    held = F.struct(*rank, *cols)
    known = current_rows(initial).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n0"), F.min(held).alias("_least"), F.max(held).alias("_greatest"))
    differs = _differs("_least", "_c", cols, compare) | _differs("_greatest", "_c", cols, compare)
    return (src.join(known, keys, "left")
            .select(day_col, *keys, "_c", F.coalesce("_n0", F.lit(0)).alias("_n0"),
                    F.when(F.col("_first") & F.col("_n0").isNull(), F.lit("new"))
                    .when(F.col("_first") & differs, F.lit("changed"))
                    .when(F.col("_first"), F.lit("unchanged"))
                    .when(_differs("_p", "_c", cols, compare), F.lit("changed"))
                    .otherwise(F.lit("unchanged")).alias("_status")))


def replay_versions(initial: DataFrame, sources: DataFrame, keys: Sequence[str], day_col: str,
                    compare: str = "columns") -> tuple[DataFrame, DataFrame]:
    """Every row that the history holds on any replayed day, with the days bounding it.

    ``sources`` holds one row per (day, key).  Per key, only its own days
    matter: on its first day it is new (no current version), changed (some
    current version differs) or unchanged; afterwards it is changed exactly
    when its content differs from its previous day's (a lag over the key's
    days).  Each change or first appearance opens a version (``_opened``),
    which the key's next opening (``_next_open``, a lead) closes; the initial
    current versions close the day before the key's first opening
    (``_first_open``).  Returns (versions, status per day and key); use
    :func:`history_on` for the history after a given day.
    """
    keys = list(keys)
    cols = check_source(initial, sources.drop(day_col), keys)
    hist_cols = initial.columns
    status = _replay_status(initial, sources, keys, day_col, cols, compare).checkpoint(eager=True)
    opens = status.where(F.col("_status") != "unchanged")
    next_open = F.lead(day_col).over(Window.partitionBy(*keys).orderBy(day_col))
    content = [c for c in hist_cols if c not in VALIDITY]
    opened = opens.select(
        *[F.col(f"_c.{c}").cast(initial.schema[c].dataType).alias(c) if c in cols
          else (F.col(c) if c in keys else F.lit(None).cast(initial.schema[c].dataType).alias(c))
          for c in content],
        F.col(day_col).cast("date").alias(VALID_FROM), F.lit(None).cast("date").alias(VALID_TO),
        F.lit(True).alias(IS_CURRENT), F.col(day_col).cast("date").alias(OPENED),
        next_open.cast("date").alias(NEXT_OPEN), F.lit(None).cast("date").alias(FIRST_OPEN))
    first_open = opens.groupBy(*keys).agg(F.min(day_col).cast("date").alias(FIRST_OPEN))
    initial_current = (current_rows(initial).join(first_open, keys, "left")
                       .select(*hist_cols, F.lit(None).cast("date").alias(OPENED),
                               F.lit(None).cast("date").alias(NEXT_OPEN), FIRST_OPEN))
    initial_closed = closed_rows(initial).select(
        *hist_cols, F.lit(None).cast("date").alias(OPENED),
        F.lit(None).cast("date").alias(NEXT_OPEN), F.lit(None).cast("date").alias(FIRST_OPEN))
    versions = (initial_closed.unionByName(initial_current)
                .unionByName(opened.select(*hist_cols, OPENED, NEXT_OPEN, FIRST_OPEN)))
    return versions, status


def history_on(versions: DataFrame, day: _dt.date) -> DataFrame:
    """The history after every replayed day up to ``day``: a filter and a
    projection of :func:`replay_versions`' rows, no shuffle."""
    d = F.lit(day).cast("date")
    hist_cols = [c for c in versions.columns if c not in (OPENED, NEXT_OPEN, FIRST_OPEN)]
    closes = (F.when(F.col(NEXT_OPEN).isNotNull() & (F.col(NEXT_OPEN) <= d), F.col(NEXT_OPEN))
              .when(F.col(FIRST_OPEN).isNotNull() & (F.col(FIRST_OPEN) <= d), F.col(FIRST_OPEN)))
    return (versions.where(F.col(OPENED).isNull() | (F.col(OPENED) <= d))
            .withColumns({
                VALID_TO: F.when(closes.isNotNull(), F.date_sub(closes, 1))
                .otherwise(F.col(VALID_TO)),
                IS_CURRENT: F.when(closes.isNotNull(), F.lit(False)).otherwise(F.col(IS_CURRENT))})
            .select(*hist_cols))


def merged_on(versions: DataFrame, day: _dt.date) -> DataFrame:
    """The part of :func:`history_on` that the merge of ``day`` leaves current or closes."""
    ends = F.coalesce(NEXT_OPEN, FIRST_OPEN)
    return history_on(versions.where((ends >= F.lit(day)) | (ends.isNull() & is_current())), day)


def replay(initial: DataFrame, sources: DataFrame, keys: Sequence[str], day_col: str,
           compare: str = "columns") -> tuple[DataFrame, DataFrame]:
    """Merging every day of ``sources`` in day order, computed in one pass.

    Returns (history after the last day, one statistics row per day), equal to
    merging day by day with :func:`merge` and :func:`merge_stats`, at the
    cost of a few shuffles instead of one job per day.  The per-day counts
    come from running sums over the per-day totals, whose size is the number
    of days, not rows.
    """
    keys = list(keys)
    versions, status = replay_versions(initial, sources, keys, day_col, compare)
    last_day = status.agg(F.max(day_col)).first()[0]
    history = versions.select(*initial.columns) if last_day is None else history_on(versions,
                                                                                   last_day)
    cur = current_rows(initial)
    t0 = cur.count()
    n0 = cur.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n0"))
    k0 = n0.count()
    opens = status.where(F.col("_status") != "unchanged")
    first_open = opens.groupBy(*keys).agg(F.min(day_col).alias("_first_day"))
    increments = (opens.join(first_open, keys, "inner").where(F.col(day_col) == F.col("_first_day"))
                  .groupBy(day_col).agg(F.sum(1 - F.col("_n0")).alias("_inc")))
    per_day = (status.groupBy(day_col).agg(
        F.count_if(F.col("_status") == "changed").cast("long").alias("changed_keys"),
        F.count_if(F.col("_status") == "new").cast("long").alias("new_keys"),
        F.count_if(F.col("_status") == "unchanged").cast("long").alias("unchanged_keys"))
        .join(increments, day_col, "left"))
    running = Window.orderBy(day_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.orderBy(day_col).rowsBetween(Window.unboundedPreceding, -1)
    stats = per_day.select(
        day_col, "changed_keys", "new_keys", "unchanged_keys",
        (F.lit(k0) + F.coalesce(F.sum("new_keys").over(before), F.lit(0))
         - F.col("changed_keys") - F.col("unchanged_keys")).cast("long").alias("absent_keys"),
        (F.lit(t0) + F.sum(F.coalesce("_inc", F.lit(0))).over(running)).cast("long")
        .alias("current_after"))
    return history, stats
