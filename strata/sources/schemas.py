"""Explicit schemas of the warehouse's stored tables.

Reading with a fixed schema means no footer inference at plan time and a
clear error when a producer changes a column type.
"""

from pyspark.sql import types as T

S, D, TS, B, L, I = (T.StringType(), T.DateType(), T.TimestampType(),
                     T.BooleanType(), T.LongType(), T.IntegerType())


def _schema(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LANDING_COLUMNS = ["uk_release_id", "movie_title", "release_date", "imdb_id_ref",
                   "poster_url", "genres", "cast_members"]
CONTENT_COLUMNS = LANDING_COLUMNS[1:]
VALIDITY_COLUMNS = ["valid_from_uda", "valid_to_uda", "is_current_uda"]
HISTORY_COLUMNS = LANDING_COLUMNS + VALIDITY_COLUMNS

LANDING = _schema(("uk_release_id", S), ("movie_title", S), ("release_date", D),
                  ("imdb_id_ref", S), ("poster_url", S), ("genres", S), ("cast_members", S))

RELEASE_SNAPSHOTS = _schema(("snapshot_date", D), *[(f.name, f.dataType) for f in LANDING],
                            ("loaded_at", TS))
SNAPSHOT_COLUMNS = RELEASE_SNAPSHOTS.fieldNames()

RELEASE_HISTORY = _schema(*[(f.name, f.dataType) for f in LANDING], ("valid_from_uda", D),
                          ("valid_to_uda", D), ("is_current_uda", B))

RELEASE_PAGES = _schema(("page_id", L), ("url", S), ("region", S), ("fetched_at", TS),
                        ("http_status", I), ("html", S))

FILM_DIM = _schema(("imdb_id_ref", S), ("movie_title", S), ("poster_url", S), ("genres", S),
                   ("cast_members", S), ("sk_film_release", L))

ACTOR_KEYS = _schema(("actor_name", S), ("sk_actor", L))

QUALITY_LOG = _schema(("run_time", TS), ("job_name", S), ("check_name", S), ("stage", S),
                      ("target_table_name", S), ("source_table_name", S), ("check_status", S),
                      ("actual_1", L), ("actual_2", L), ("threshold", L), ("log_message", S))
QUALITY_LOG_COLUMNS = QUALITY_LOG.fieldNames()

JOB_SCHEDULE = _schema(("step_id", L), ("notebook_path", S), ("description", S),
                       ("job_frequency", S), ("schedule_number", I), ("is_active", B),
                       ("layer", S))

MERGE_RULES = _schema(("source_schema", S), ("source_table", S), ("target_schema", S),
                      ("target_table", S), ("merge_key", S), ("merge_pattern", S))

VIEW_SPECS = _schema(("target_view_name", S), ("source_schema", S), ("source_table", S),
                     ("source_columns", S), ("target_columns", S), ("filter_condition", S))

BY_NAME = {
    "release_snapshots": RELEASE_SNAPSHOTS,
    "release_history": RELEASE_HISTORY,
    "release_pages": RELEASE_PAGES,
    "film_dim_prior": FILM_DIM,
    "actor_keys": ACTOR_KEYS,
    "quality_log": QUALITY_LOG,
    "job_schedule": JOB_SCHEDULE,
    "merge_rules": MERGE_RULES,
    "view_specs": VIEW_SPECS,
}
