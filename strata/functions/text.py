"""Text column expressions: display labels, link flags, keys and fingerprints."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters kept in a display label: Unicode letters and numbers, space, '-' and '_'.
UNICODE_LABEL_DROP = r"[^\p{L}\p{N} _-]"
UNICODE_LABEL_LENGTH = 31
# The ranked label keeps ASCII letters, digits, space, '-' and '_' only.
ASCII_LABEL_DROP = r"[^A-Za-z0-9 _-]"
ASCII_LABEL_LENGTH = 25


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_label(c) -> Column:
    """Keep letters, digits, space, '-' and '_' of any script; first 31 code points."""
    return F.substring(F.regexp_replace(col_of(c), UNICODE_LABEL_DROP, ""), 1, UNICODE_LABEL_LENGTH)


def ranked_label(rank, title) -> Column:
    """``<rank>_`` followed by the ASCII-only title cut to 25 characters."""
    cleaned = F.substring(F.regexp_replace(col_of(title), ASCII_LABEL_DROP, ""), 1, ASCII_LABEL_LENGTH)
    return F.concat(col_of(rank).cast("string"), F.lit("_"), cleaned)


def has_url(c) -> Column:
    """True when the value is not NULL and begins with ``http`` exactly."""
    return F.coalesce(col_of(c).startswith("http"), F.lit(False))


def release_key(film_id, release_date) -> Column:
    """Merge key ``<film id>_<yyyy-MM-dd>``."""
    return F.concat(col_of(film_id), F.lit("_"), F.date_format(col_of(release_date), "yyyy-MM-dd"))


def row_fingerprint(*cols) -> Column:
    """Lower-case hex MD5 of the columns rendered as text and concatenated with no
    separator, NULL taken as ``''``; dates render as ``yyyy-MM-dd``.

    It is the optional, hash-based change test.  Because there is no
    separator, ``('ab', 'c')`` and ``('a', 'bc')`` collide, and NULL equals
    ``''``; the default change test compares columns directly instead.
    """
    parts = [F.coalesce(col_of(c).cast("string"), F.lit("")) for c in cols]
    return F.md5(F.concat(*parts))
