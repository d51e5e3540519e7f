"""Small warehouse tables written for a test; all films and pages in them are made up."""

from __future__ import annotations

import datetime as dt
import json

from strata.functions.payload import PAYLOAD_TAG
from strata.sources import schemas

DAY = dt.date.fromisoformat


def write_snapshots(spark, folder, rows):
    """``rows`` of (snapshot day, film, release date, title, cast), each loaded on its day."""
    full = [(DAY(day), f"{film}_{release}", title, DAY(release), film, None, None, cast, dt.datetime.fromisoformat(f"{day}T08:00:00"))
            for day, film, release, title, cast in rows]
    spark.createDataFrame(full, schemas.RELEASE_SNAPSHOTS).write.parquet(f"{folder}/release_snapshots.parquet")


def write_pages(spark, folder, pages):
    """``pages`` of (page id, region, fetch time, [(film, release date), ...]); a string in place of the list is the payload itself."""
    rows = []
    for page_id, region, fetched_at, listed in pages:
        payload = listed if isinstance(listed, str) else json.dumps({"props": {"pageProps": {"groups": [{"entries": [
            {"id": film, "titleText": f"Title {film}", "releaseDate": release} for film, release in listed]}]}}})
        rows.append((page_id, f"https://films.example.test/{page_id}", region, dt.datetime.fromisoformat(fetched_at), 200,
                     f"<html>{PAYLOAD_TAG}{payload}</script></html>"))
    spark.createDataFrame(rows, schemas.RELEASE_PAGES).write.parquet(f"{folder}/release_pages.parquet")


def as_text(df):
    """Rows as tuples of text, sorted, for comparison with rows written by hand."""
    return sorted(tuple(str(v) for v in row) for row in df.collect())
