"""Embedded JSON payloads of stored calendar pages, as column expressions.

A page carries its data in one script element whose body is JSON.  The body
is parsed once per page into Spark's VARIANT type; every field below is read
with ``try_variant_get``, so a field of an unexpected type becomes NULL for
that entry only and never fails the page or the batch.

Payload shape read here (everything else in the payload is ignored)::

    props.pageProps.groups[]            array of groups
        .entries[]                      array of entries
            .id                         film id, any scalar read as text
            .titleText                  "Title" or {"text": "Title"}
            .releaseDate                {"year", "month", "day"} integers,
                                        or "yyyy-MM-dd", or "d MMM yyyy"
            .imageModel.url             poster link
            .genres[]                   strings
            .principalCredits[].text    names
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Opening tag of the payload element, matched exactly and case-sensitively.
PAYLOAD_TAG = '<script id="__NEXT_DATA__" type="application/json">'
CLOSING_TAG = "</script>"

# Typed paths of the payload, the explicit schema the flattening reads.
GROUPS_PATH = ("$.props.pageProps.groups", "array<variant>")
ENTRIES_PATH = ("$.entries", "array<variant>")
ENTRY_FIELDS = {
    "entry_id": ("$.id", "string"),
    "poster_url": ("$.imageModel.url", "string"),
    "genres": ("$.genres", "array<string>"),
}

# English month abbreviations accepted in 'd MMM yyyy' dates, as written.
MONTH_ABBREVIATIONS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DAY_MONTH_YEAR_TEXT = rf"^[0-9]{{1,2}} ({MONTH_ABBREVIATIONS}) [0-9]{{4}}$"


END_MARKER = "#end"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def extract_payload(html, tag: str = PAYLOAD_TAG, closing: str = CLOSING_TAG) -> Column:
    """Text between the first ``tag`` and the next ``closing`` after it, across
    newlines, unchanged; NULL when html is NULL or either is missing.

    Plain position arithmetic (``instr``/``substr``), no regular expression,
    so a long page costs one linear scan.
    """
    html = col_of(html)
    start = F.instr(html, tag)
    rest = html.substr(start + F.lit(len(tag)), F.length(html) + F.lit(1))
    end = F.instr(rest, closing)
    return F.when((start > 0) & (end > 0), rest.substr(F.lit(1), end - F.lit(1)))


def parse_payload(payload) -> Column:
    """VARIANT of the payload; NULL when it is NULL or not exactly one JSON value.

    The parser stops after a first value and ignores what follows.  Inside a list that ends in a
    marker, text after the value is an error and a second value moves the marker.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), col_of(payload), F.lit(f',"{END_MARKER}"]')))
    marker = F.try_variant_get(listed, "$[1]", "string") == END_MARKER
    return F.when(marker & F.try_variant_get(listed, "$[2]", "variant").isNull(),
                  F.try_variant_get(listed, "$[0]", "variant"))


def payload_groups(parsed) -> Column:
    return F.try_variant_get(col_of(parsed), *GROUPS_PATH)


def group_entries(group) -> Column:
    return F.try_variant_get(col_of(group), *ENTRIES_PATH)


def entry_field(entry, name: str) -> Column:
    path, typ = ENTRY_FIELDS[name]
    return F.try_variant_get(col_of(entry), path, typ)


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def title_is_object(entry) -> Column:
    t = F.try_variant_get(col_of(entry), "$.titleText", "variant")
    return F.coalesce(_kind(t).startswith("OBJECT"), F.lit(False))


def resolve_title(entry) -> Column:
    """``titleText.text`` for an object, the string itself for a string, else NULL."""
    t = F.try_variant_get(col_of(entry), "$.titleText", "variant")
    kind = _kind(t)
    return (F.when(kind.startswith("OBJECT"), F.try_variant_get(t, "$.text", "string"))
            .when(kind == "STRING", F.try_variant_get(t, "$", "string")))


def _integer_part(node: Column, field: str) -> Column:
    part = F.try_variant_get(node, f"$.{field}", "variant")
    return F.when(_kind(part) == "BIGINT", F.try_variant_get(part, "$", "bigint"))


def _date_from_parts(y: Column, m: Column, d: Column) -> Column:
    ok = y.between(1, 9999) & m.between(1, 12) & d.between(1, 31)
    text = F.concat(F.lpad(y.cast("string"), 4, "0"), F.lit("-"),
                    F.lpad(m.cast("string"), 2, "0"), F.lit("-"),
                    F.lpad(d.cast("string"), 2, "0"))
    return F.when(ok, F.try_to_date(text, "yyyy-MM-dd"))


def normalise_release_date(entry) -> tuple[Column, Column]:
    """(release_date, date_form) of an entry's ``releaseDate``.

    An object of three integers forming a real date gives form ``object``; a
    string ``yyyy-MM-dd`` or ``d MMM yyyy`` (month abbreviation as written)
    forming a real date gives ``text``; anything else gives (NULL, NULL).
    Impossible dates such as 31 February fail strict parsing and give NULL.
    """
    node = F.try_variant_get(col_of(entry), "$.releaseDate", "variant")
    kind = _kind(node)
    from_object = F.when(kind.startswith("OBJECT"), _date_from_parts(
        _integer_part(node, "year"), _integer_part(node, "month"), _integer_part(node, "day")))
    s = F.when(kind == "STRING", F.try_variant_get(node, "$", "string"))
    from_text = (F.when(s.rlike(ISO_DATE_TEXT), F.try_to_date(s, "yyyy-MM-dd"))
                 .when(s.rlike(DAY_MONTH_YEAR_TEXT), F.try_to_date(s, "d MMM yyyy")))
    release_date = F.coalesce(from_object, from_text)
    form = (F.when(from_object.isNotNull(), F.lit("object"))
            .when(from_text.isNotNull(), F.lit("text")))
    return release_date, form


def credit_names(entry) -> Column:
    """Array of ``principalCredits[].text`` in order (NULL elements kept)."""
    credits = F.try_variant_get(col_of(entry), "$.principalCredits", "array<variant>")
    return F.transform(credits, lambda c: F.try_variant_get(c, "$.text", "string"))
