"""Helpers shared by the tests: where the stored tables are, and DuckDB views over them."""

from __future__ import annotations

import os

import duckdb

TABLES = ["release_pages", "release_snapshots", "release_history", "film_dim_prior",
          "actor_keys", "quality_log", "job_schedule", "merge_rules", "view_specs"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
