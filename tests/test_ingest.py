"""Page ingest over hand-made pages: payload extraction, field forms, drops and quarantine."""

from __future__ import annotations

import datetime as dt
import json

from strata.plans.ingest import (entry_fields, entry_rows, landing_rows, page_payloads)
from strata.functions.payload import PAYLOAD_TAG

AS_OF = dt.date(2025, 12, 26)


def page(entries, tag=PAYLOAD_TAG):
    # made-up calendar page wrapping a payload of the given entries
    payload = json.dumps({"props": {"pageProps": {"groups": [{"entries": entries}]}}})
    return f"<html><body>{tag}{payload}</script></body></html>"


def pages_df(spark, htmls):
    rows = [(i + 1, f"https://films.example.test/p{i}", "GB", dt.datetime(2025, 12, 26), 200, h)
            for i, h in enumerate(htmls)]
    return spark.createDataFrame(
        rows, "page_id long, url string, region string, fetched_at timestamp, http_status int, "
              "html string")


def fields_of(spark, htmls):
    return entry_fields(entry_rows(page_payloads(pages_df(spark, htmls))))


def test_entry_forms_and_cleaning(spark):
    entries = [
        {"id": "t1", "titleText": {"text": "Obj"}, "releaseDate": {"year": 2026, "month": 1, "day": 2},
         "genres": [], "principalCredits": [{"text": "A"}, {"text": ""}, {"text": "B"}]},
        {"id": "t2", "titleText": "Plain", "releaseDate": "2026-01-02", "imageModel": None,
         "genres": ["Drama", None, "War"]},
        {"id": "t3", "titleText": "Day", "releaseDate": "2 Sep 2026",
         "imageModel": {"url": "https://img/x.jpg"}},
        {"id": "t4", "titleText": "Today", "releaseDate": "2025-12-26"},
        {"id": "t5", "titleText": "Yesterday", "releaseDate": "2025-12-25"},
        {"id": "t6", "releaseDate": "2026-01-02"},
        {"id": "t7", "titleText": "No day", "releaseDate": {"year": 2026, "month": 1}},
        {"id": "t8", "titleText": "Bad day", "releaseDate": {"year": 2026, "month": 2, "day": 31}},
        {"titleText": "No id", "releaseDate": "2026-01-02"},
        {"id": "t9", "titleText": "Lower month", "releaseDate": "2 sep 2026"},
        {"id": "t10", "titleText": "TBA", "releaseDate": "TBA"},
    ]
    f = fields_of(spark, [page(entries)])
    got = {r["entry_id"]: r for r in f.collect()}
    assert got["t1"]["movie_title"] == "Obj" and got["t1"]["has_title_object"]
    assert got["t1"]["release_date"] == dt.date(2026, 1, 2) and got["t1"]["date_form"] == "object"
    assert got["t1"]["genres"] is None and got["t1"]["cast_members"] == "A, B"
    assert got["t2"]["date_form"] == "text" and got["t2"]["poster_url"] is None
    assert got["t2"]["genres"] == "Drama, War"
    assert got["t3"]["release_date"] == dt.date(2026, 9, 2) and got["t3"]["poster_url"] == "https://img/x.jpg"
    for bad in ("t7", "t8", "t9", "t10"):
        assert got[bad]["release_date"] is None and got[bad]["date_form"] is None
    kept = {r["imdb_id_ref"]: r["uk_release_id"] for r in landing_rows(f, AS_OF).collect()}
    assert kept == {"t1": "t1_2026-01-02", "t2": "t2_2026-01-02", "t3": "t3_2026-09-02",
                    "t4": "t4_2025-12-26"}


def test_bad_pages_cost_only_their_own_rows(spark):
    good = page([{"id": "g", "titleText": "Good", "releaseDate": "2026-03-01"}])
    swapped = page([{"id": "s", "titleText": "S", "releaseDate": "2026-03-01"}],
                   tag='<script type="application/json" id="__NEXT_DATA__">')
    truncated = good[: good.index("Good")]
    two_tags = PAYLOAD_TAG + "</script>" + good
    f = fields_of(spark, [good, swapped, truncated, None, two_tags, page([])])
    assert [r["entry_id"] for r in f.collect()] == ["g"]
    payloads = {r["page_id"]: (r["payload"], r["parsed"] is not None)
                for r in page_payloads(pages_df(spark, [good, swapped, truncated, None, two_tags]))
                .collect()}
    assert payloads[2] == (None, False) and payloads[4] == (None, False)
    assert payloads[5] == ("", False)
    assert payloads[3][1] is False


def test_escapes_and_pretty_printing(spark):
    payload = '{\n  "props": {"pageProps": {"groups": [{"entries": [\n' \
              '    {"id": "e1", "titleText": "Caf\\u00e9", "releaseDate": "2026-05-05"}]}]}}\n}'
    html = f"<p>{PAYLOAD_TAG}{payload}</script>"
    r = fields_of(spark, [html]).collect()[0]
    assert r["movie_title"] == "Café"


def test_copies_of_a_page_count_once(spark):
    html = page([{"id": "c", "titleText": "Copy", "releaseDate": "2026-03-01"}])
    df = pages_df(spark, [html]).unionByName(pages_df(spark, [html]))
    assert entry_fields(entry_rows(page_payloads(df))).count() == 1
