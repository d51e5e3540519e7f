"""Landing ingest: stored calendar pages to landing release rows.

Per page: extract the first embedded payload, parse it once, explode
``groups[].entries[]`` with their positions, read and clean each entry's
fields.  Everything is narrow (no shuffle) until duplicate pages are removed
at the entry level: copies of a page share their ``page_id`` and give
identical entries, so de-duplicating small entry rows replaces shuffling
whole pages.  A bad page or entry only loses its own rows: invalid JSON
parses to NULL, and an unexpected field type reads as NULL.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.dates import utc_date
from strata.functions.lists import join_items, join_non_empty, strip_unicode
from strata.functions.payload import (credit_names, entry_field, extract_payload, group_entries,
                                      normalise_release_date, parse_payload, payload_groups,
                                      resolve_title, title_is_object)
from strata.functions.text import has_url, release_key
from strata.operators.latest import first_per_key, greatest_per_key
from strata.plans.history import LANDING_LAYER, LANDING_TABLE, MERGE_KEY, history_table, replayed_into
from strata.plans.inputs import Inputs, work_store
from strata.sources.schemas import LANDING_COLUMNS
from strata.sources.tables import TableStore

ENTRY_KEY = ["page_id", "group_index", "entry_index"]
# What an entry keeps of the page that it stands on.
PAGE_FIELDS = ["region", "fetched_at"]


def page_payloads(pages: DataFrame) -> DataFrame:
    """Pages with ``payload`` (text) and ``parsed`` (VARIANT); the html is dropped.

    A payload that repeats a key is valid JSON, so the session is told to accept it (the last value counts).
    """
    pages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return (pages.select("page_id", "url", "http_status", *PAGE_FIELDS,
                         F.col("html").isNull().alias("no_html"),
                         extract_payload("html").alias("payload"))
            .withColumn("parsed", parse_payload("payload")))


def entry_rows(payloads: DataFrame) -> DataFrame:
    """One row per ``groups[].entries[]`` element: key and the entry as VARIANT."""
    groups = payloads.select(
        "page_id", *PAGE_FIELDS, F.posexplode(payload_groups("parsed")).alias("group_index", "group"))
    entries = groups.select(
        "page_id", *PAGE_FIELDS, F.col("group_index").cast("int"),
        F.posexplode(group_entries("group")).alias("entry_index", "entry"))
    return entries.select("page_id", *PAGE_FIELDS, "group_index", F.col("entry_index").cast("int"), "entry")


def entry_fields(entries: DataFrame) -> DataFrame:
    """Every field the ingest reads, cleaned, once per entry.

    Copies of a page are collapsed here, so that only the fields in use are shuffled.
    """
    release_date, date_form = normalise_release_date("entry")
    return entries.select(
        *ENTRY_KEY, *PAGE_FIELDS,
        entry_field("entry", "entry_id").alias("entry_id"),
        title_is_object("entry").alias("has_title_object"),
        resolve_title("entry").alias("movie_title"),
        release_date.alias("release_date"),
        date_form.alias("date_form"),
        entry_field("entry", "poster_url").alias("poster_url"),
        join_items(entry_field("entry", "genres")).alias("genres"),
        join_non_empty(credit_names("entry")).alias("cast_members"),
    ).dropDuplicates(ENTRY_KEY)


def drop_reason(as_of: _dt.date | Column) -> Column:
    """Why the ingest of day ``as_of`` drops an entry, first failing rule first; NULL when kept."""
    entry_id, title, day = F.col("entry_id"), F.col("movie_title"), F.col("release_date")
    return (F.when(entry_id.isNull() | (entry_id == ""), F.lit("no_id"))
            .when(title.isNull() | (title == ""), F.lit("no_title"))
            .when(day.isNull(), F.lit("no_date"))
            .when(day < F.lit(as_of), F.lit("past_date")))


def landing_rows(fields: DataFrame, as_of: _dt.date | Column, carry: tuple[str, ...] = ()) -> DataFrame:
    """Kept entries as landing rows: key columns, ``carry`` and the seven landing columns."""
    kept = fields.where(drop_reason(as_of).isNull())
    return kept.select(
        *ENTRY_KEY, *carry,
        release_key("entry_id", "release_date").alias("uk_release_id"),
        "movie_title", "release_date", F.col("entry_id").alias("imdb_id_ref"),
        "poster_url", "genres", "cast_members")


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return entry_fields(entry_rows(page_payloads(Inputs(spark, data_dir).pages)))


def page_payload_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct page: the first embedded payload and whether it parses."""
    p = page_payloads(Inputs(spark, data_dir).pages)
    return (p.select("page_id", "payload", F.col("parsed").isNotNull().alias("has_valid_json"))
            .dropDuplicates(["page_id"]))


def release_entries_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per calendar entry: position, id, title form and poster link."""
    return _entries(spark, data_dir).select(*ENTRY_KEY, "entry_id", "has_title_object",
                                            "poster_url")


def title_text_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entry's title, from an object's ``text`` or a plain string."""
    return _entries(spark, data_dir).select(*ENTRY_KEY, "movie_title")


def release_date_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entry's release date and the form it was given in."""
    return _entries(spark, data_dir).select(*ENTRY_KEY, "release_date", "date_form")


def genre_list_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entry's genres joined with ', ' (NULL when none)."""
    return _entries(spark, data_dir).select(*ENTRY_KEY, "genres")


def cast_credit_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entry's non-empty credit names joined with ', ' (NULL when none)."""
    return _entries(spark, data_dir).select(*ENTRY_KEY, "cast_members")


def dated_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fields of every entry with an id and a valid date, past dates included."""
    return _entries(spark, data_dir).where("entry_id != '' and release_date is not null")


def release_id_compose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge key ``<id>_<yyyy-MM-dd>`` of entries with an id and a valid date."""
    return dated_listings(spark, data_dir).select(*ENTRY_KEY, release_key("entry_id", "release_date").alias("uk_release_id"))


def regional_release_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film and region that lists it: the latest announced date, and how many days after the film's first region it comes.

    A film's date in a region is the one on the region's newest page that lists it, the earliest if there are several.
    """
    listings = dated_listings(spark, data_dir).select(F.col("entry_id").alias("imdb_id_ref"), "region", "fetched_at", "release_date")
    latest = first_per_key(listings, ["imdb_id_ref", "region"], [F.desc("fetched_at"), F.asc("release_date")])
    film = Window.partitionBy("imdb_id_ref")
    return latest.select("imdb_id_ref", "region", "release_date",
                         F.datediff("release_date", F.min("release_date").over(film)).alias("days_after_first"),
                         F.count("*").over(film).alias("region_count"))


def history_from_page_archive(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """The release history rebuilt from the stored pages alone, as if each day's pages had been ingested and merged that day.

    The day is a column here: every page is read once, and each entry is judged by the date rule of the day its page was fetched.
    """
    inputs, store = Inputs(spark, data_dir), store or work_store(spark, "archive")
    fetched_on = utc_date("fetched_at")
    rows = landing_rows(entry_fields(entry_rows(page_payloads(inputs.pages))), fetched_on, ("fetched_at",)).withColumn("snapshot_date", fetched_on)
    sources = greatest_per_key(rows, ["snapshot_date", MERGE_KEY], ["fetched_at", *ENTRY_KEY], LANDING_COLUMNS[1:]).select(
        "snapshot_date", *LANDING_COLUMNS)
    return replayed_into(history_table(store), sources, [MERGE_KEY])


def ingest_pages(pages: DataFrame, as_of: _dt.date, store: TableStore) -> DataFrame:
    """Landing rows of ``pages`` with their page's fetch time; replaces the landing table unless empty.

    The rows are materialised once so that the written table and the
    returned rows are the same extraction.
    """
    rows = landing_rows(entry_fields(entry_rows(page_payloads(pages))), as_of, ("fetched_at",)).checkpoint(eager=True)
    store.replace_if_rows(rows.select(*LANDING_COLUMNS), LANDING_LAYER, LANDING_TABLE)
    return rows


def release_ingest(spark: SparkSession, data_dir: str, as_of: _dt.date | None = None,
                   store: TableStore | None = None) -> DataFrame:
    """Stored pages to landing rows of upcoming releases; the landing table is replaced."""
    inputs = Inputs(spark, data_dir)
    as_of = as_of or inputs.pages_run_day()
    return ingest_pages(inputs.pages, as_of, store or work_store(spark, "ingest")).drop("fetched_at")


def page_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct pages that yield no entries, with the first reason that applies."""
    payloads = page_payloads(Inputs(spark, data_dir).pages)
    has_entries = F.exists(payload_groups("parsed"), lambda group: F.size(group_entries(group)) > 0)
    reason = (F.when(F.col("no_html"), F.lit("no_html"))
              .when(F.col("payload").isNull(), F.lit("no_payload"))
              .when(F.col("parsed").isNull(), F.lit("bad_json"))
              .otherwise(F.lit("no_entries")))
    out = (payloads.where(~F.coalesce(has_entries, F.lit(False)))
           .select("page_id", "url", "http_status", reason.alias("reason")).dropDuplicates(["page_id"]))
    store = work_store(spark, "quarantine")
    store.replace(out, "quarantine", "release_pages")
    return store.read("quarantine", "release_pages").select("page_id", "url", "http_status",
                                                            "reason")


def entry_quarantine(spark: SparkSession, data_dir: str, as_of: _dt.date | None = None) -> DataFrame:
    """Entries the ingest drops, with the first rule they fail."""
    inputs = Inputs(spark, data_dir)
    as_of = as_of or inputs.pages_run_day()
    fields = entry_fields(entry_rows(page_payloads(inputs.pages)))
    out = fields.select(*ENTRY_KEY, drop_reason(as_of).alias("reason")).where(
        F.col("reason").isNotNull())
    store = work_store(spark, "quarantine")
    store.replace(out, "quarantine", "release_entries")
    return store.read("quarantine", "release_entries").select(*ENTRY_KEY, "reason")


_URL_PARTS = r"^([A-Za-z][A-Za-z0-9+.\-]*://)([^/?#]*)(.*)$"


def normalise_url(url) -> Column:
    """Trim edge whitespace; lower-case scheme and host; keep path and query."""
    u = strip_unicode(url)
    return F.when(u.rlike(_URL_PARTS), F.concat(
        F.lower(F.regexp_extract(u, _URL_PARTS, 1)), F.lower(F.regexp_extract(u, _URL_PARTS, 2)),
        F.regexp_extract(u, _URL_PARTS, 3))).otherwise(u)


def latest_page_per_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalised address: the latest successful fetch and the number of fetches.

    A grouped aggregate, so even the busiest address is reduced on each task
    before the shuffle.
    """
    pages = (Inputs(spark, data_dir).pages
             .where((F.col("http_status") == 200) & F.col("html").isNotNull())
             .select("page_id", "url", "fetched_at").dropDuplicates(["page_id"]))
    latest = F.max(F.struct("fetched_at", "page_id"))
    return (pages.groupBy(normalise_url("url").alias("url_norm"))
            .agg(latest.alias("_l"), F.count(F.lit(1)).cast("long").alias("fetch_count"))
            .select("url_norm", F.col("_l.page_id").alias("page_id"),
                    F.col("_l.fetched_at").alias("fetched_at"), "fetch_count"))


def page_url_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per distinct page: whether its address is a usable link."""
    return (Inputs(spark, data_dir).pages.select("page_id", has_url("url").alias("has_url"))
            .dropDuplicates(["page_id"]))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_TAG = '<script id="__NEXT_DATA__" type="application/json">'
_MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"

PAGE_ENTRIES_CTE = f"""
pages AS (SELECT DISTINCT ON (page_id) * FROM release_pages),
x AS (SELECT page_id, url, http_status, html,
             CASE WHEN instr(html, '{_TAG}') > 0
                  THEN substr(html, instr(html, '{_TAG}') + {len(_TAG)}) END AS rest
      FROM pages),
p AS (SELECT page_id, url, http_status, html,
             CASE WHEN instr(rest, '</script>') > 0
                  THEN substr(rest, 1, instr(rest, '</script>') - 1) END AS payload
      FROM x),
g AS (SELECT page_id, payload,
             unnest(range(CAST(json_array_length(payload, '$.props.pageProps.groups') AS BIGINT)))
               AS gi
      FROM p WHERE json_valid(payload)
               AND json_type(payload, '$.props.pageProps.groups') = 'ARRAY'),
gg AS (SELECT page_id, gi, json_extract(payload, '$.props.pageProps.groups[' || gi || ']') AS grp
       FROM g),
e AS (SELECT page_id, gi, grp,
             unnest(range(CAST(json_array_length(grp, '$.entries') AS BIGINT))) AS ei
      FROM gg WHERE json_type(grp, '$.entries') = 'ARRAY'),
en AS (SELECT page_id, CAST(gi AS INTEGER) AS group_index, CAST(ei AS INTEGER) AS entry_index,
              json_extract(grp, '$.entries[' || ei || ']') AS entry
       FROM e),
parts AS (
  SELECT page_id, group_index, entry_index, entry,
         json_extract_string(entry, '$.id') AS entry_id,
         coalesce(json_type(entry, '$.titleText') = 'OBJECT', false) AS has_title_object,
         CASE json_type(entry, '$.titleText')
              WHEN 'OBJECT' THEN json_extract_string(entry, '$.titleText.text')
              WHEN 'VARCHAR' THEN json_extract_string(entry, '$.titleText') END AS movie_title,
         json_extract_string(entry, '$.imageModel.url') AS poster_url,
         CASE WHEN json_type(entry, '$.releaseDate') = 'OBJECT'
               AND json_type(entry, '$.releaseDate.year') IN ('UBIGINT', 'BIGINT')
               AND json_type(entry, '$.releaseDate.month') IN ('UBIGINT', 'BIGINT')
               AND json_type(entry, '$.releaseDate.day') IN ('UBIGINT', 'BIGINT')
              THEN CAST(try_strptime(json_extract_string(entry, '$.releaseDate.year') || '-' ||
                                     json_extract_string(entry, '$.releaseDate.month') || '-' ||
                                     json_extract_string(entry, '$.releaseDate.day'), '%Y-%m-%d')
                        AS DATE) END AS object_date,
         CASE WHEN json_type(entry, '$.releaseDate') = 'VARCHAR'
              THEN json_extract_string(entry, '$.releaseDate') END AS date_text,
         CASE WHEN json_type(entry, '$.genres') = 'ARRAY'
              THEN list_filter(json_extract_string(entry, '$.genres[*]'),
                               lambda v: v IS NOT NULL) END AS genre_list,
         CASE WHEN json_type(entry, '$.principalCredits') = 'ARRAY'
              THEN list_filter(json_extract_string(entry, '$.principalCredits[*].text'),
                               lambda v: v IS NOT NULL AND v <> '') END AS credit_list
  FROM en),
fields AS (
  SELECT *,
         coalesce(object_date,
           CASE WHEN regexp_full_match(date_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                THEN CAST(try_strptime(date_text, '%Y-%m-%d') AS DATE)
                WHEN regexp_full_match(date_text, '[0-9]{{1,2}} ({_MONTHS}) [0-9]{{4}}')
                THEN CAST(try_strptime(date_text, '%d %b %Y') AS DATE) END) AS release_date,
         CASE WHEN len(genre_list) > 0 THEN array_to_string(genre_list, ', ') END AS genres,
         CASE WHEN len(credit_list) > 0 THEN array_to_string(credit_list, ', ') END
           AS cast_members
  FROM parts)
"""

PAGE_PAYLOAD_EXTRACT_SQL = f"""
WITH {PAGE_ENTRIES_CTE}
SELECT page_id, payload, coalesce(json_valid(payload), false) AS has_valid_json FROM p
"""

RELEASE_ENTRIES_FLATTEN_SQL = f"""
WITH {PAGE_ENTRIES_CTE}
SELECT page_id, group_index, entry_index, entry_id, has_title_object, poster_url FROM fields
"""

TITLE_TEXT_RESOLVE_SQL = f"""
WITH {PAGE_ENTRIES_CTE}
SELECT page_id, group_index, entry_index, movie_title FROM fields
"""

RELEASE_DATE_NORMALISE_SQL = f"""
WITH {PAGE_ENTRIES_CTE}
SELECT page_id, group_index, entry_index, release_date,
       CASE WHEN object_date IS NOT NULL THEN 'object'
            WHEN release_date IS NOT NULL THEN 'text' END AS date_form
FROM fields
"""

GENRE_LIST_JOIN_SQL = f"""
WITH {PAGE_ENTRIES_CTE}
SELECT page_id, group_index, entry_index, genres FROM fields
"""

CAST_CREDIT_JOIN_SQL = f"""
WITH {PAGE_ENTRIES_CTE}
SELECT page_id, group_index, entry_index, cast_members FROM fields
"""

RELEASE_ID_COMPOSE_SQL = f"""
WITH {PAGE_ENTRIES_CTE}
SELECT page_id, group_index, entry_index,
       entry_id || '_' || strftime(release_date, '%Y-%m-%d') AS uk_release_id
FROM fields WHERE entry_id IS NOT NULL AND entry_id <> '' AND release_date IS NOT NULL
"""

PAGES_RUN_DAY_SQL = "(SELECT CAST(max(fetched_at) AS DATE) FROM release_pages)"

RELEASE_INGEST_SQL = f"""
WITH {PAGE_ENTRIES_CTE}
SELECT page_id, group_index, entry_index,
       entry_id || '_' || strftime(release_date, '%Y-%m-%d') AS uk_release_id,
       movie_title, release_date, entry_id AS imdb_id_ref, poster_url, genres, cast_members
FROM fields
WHERE entry_id IS NOT NULL AND entry_id <> '' AND movie_title IS NOT NULL AND movie_title <> ''
  AND release_date IS NOT NULL AND release_date >= {PAGES_RUN_DAY_SQL}
"""

ENTRY_QUARANTINE_SQL = f"""
WITH {PAGE_ENTRIES_CTE}
SELECT * FROM (
  SELECT page_id, group_index, entry_index,
         CASE WHEN entry_id IS NULL OR entry_id = '' THEN 'no_id'
              WHEN movie_title IS NULL OR movie_title = '' THEN 'no_title'
              WHEN release_date IS NULL THEN 'no_date'
              WHEN release_date < {PAGES_RUN_DAY_SQL} THEN 'past_date' END AS reason
  FROM fields) AS q
WHERE reason IS NOT NULL
"""

PAGE_QUARANTINE_SQL = f"""
WITH {PAGE_ENTRIES_CTE}
SELECT page_id, url, http_status,
       CASE WHEN html IS NULL THEN 'no_html' WHEN payload IS NULL THEN 'no_payload'
            WHEN NOT json_valid(payload) THEN 'bad_json' ELSE 'no_entries' END AS reason
FROM p WHERE page_id NOT IN (SELECT page_id FROM fields)
"""

LATEST_PAGE_PER_URL_SQL = r"""
WITH pages AS (SELECT DISTINCT ON (page_id) * FROM release_pages
               WHERE http_status = 200 AND html IS NOT NULL),
t AS (SELECT page_id, fetched_at,
             regexp_replace(url, '^[\s\p{Z}\x{0085}\x{000B}]+|[\s\p{Z}\x{0085}\x{000B}]+$', '', 'g')
               AS u FROM pages),
n AS (SELECT page_id, fetched_at,
             CASE WHEN regexp_full_match(u, '([A-Za-z][A-Za-z0-9+.\-]*://)([^/?#]*)(.*)')
                  THEN lower(regexp_extract(u, '^([A-Za-z][A-Za-z0-9+.\-]*://)([^/?#]*)(.*)$', 1))
                    || lower(regexp_extract(u, '^([A-Za-z][A-Za-z0-9+.\-]*://)([^/?#]*)(.*)$', 2))
                    || regexp_extract(u, '^([A-Za-z][A-Za-z0-9+.\-]*://)([^/?#]*)(.*)$', 3)
                  ELSE u END AS url_norm
      FROM t)
SELECT url_norm, arg_max(page_id, (fetched_at, page_id)) AS page_id,
       max(fetched_at) AS fetched_at, CAST(count(*) AS BIGINT) AS fetch_count
FROM n GROUP BY url_norm
"""

PAGE_URL_FLAG_SQL = """
SELECT DISTINCT page_id, coalesce(starts_with(url, 'http'), false) AS has_url FROM release_pages
"""
