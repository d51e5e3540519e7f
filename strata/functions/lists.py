"""Multi-valued attributes: lists stored as one string joined with ``", "``.

Splitting uses the exact two-character delimiter (``"a,b"`` stays one item
and ``"Sam Lee, Jr."`` becomes two), strips leading and trailing Unicode
whitespace from each item, tabs and no-break spaces included, and drops
empty items.  Spark's ``trim`` only strips the ASCII space, hence the
regular expression in Unicode mode.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

LIST_DELIMITER = ", "
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c) -> Column:
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def split_items(c, delimiter: str = LIST_DELIMITER) -> Column:
    """Array of stripped, non-empty items of a joined list; NULL stays NULL."""
    parts = F.split(col_of(c), re.escape(delimiter), -1)
    return F.filter(F.transform(parts, strip_unicode), lambda x: x != "")


def join_items(arr) -> Column:
    """Join an array of strings with ``", "``, leaving out NULL items.

    NULL when the array is NULL, empty or holds only NULLs, so the result is
    never ``''``.
    """
    kept = F.filter(col_of(arr), lambda x: x.isNotNull())
    return F.when(F.size(kept) > 0, F.array_join(kept, LIST_DELIMITER))


def join_non_empty(arr) -> Column:
    """As :func:`join_items`, but also leaving out ``''`` items."""
    kept = F.filter(col_of(arr), lambda x: x.isNotNull() & (x != ""))
    return F.when(F.size(kept) > 0, F.array_join(kept, LIST_DELIMITER))
