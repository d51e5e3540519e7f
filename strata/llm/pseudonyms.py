"""Pseudonyms for personal numbers and dates that keep their format.

Every checked value is a number below some size: a card number without its check digit, a day since
1900, an address of 32 bits.  A keyed Feistel network permutes the numbers below that size, so
equal values get equal pseudonyms in all documents, different values different ones, and the key's holder can go back.
"""

from __future__ import annotations

import datetime
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import blake2b
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame

ROUNDS = 8
_DAY_0 = datetime.date(1900, 1, 1).toordinal()
_DAYS = datetime.date(2100, 1, 1).toordinal() - _DAY_0
_LOCAL = "0123456789abcdefghijklmnopqrstuvwxyz"

# +1 phone numbers; social security numbers; days; cards of 13 to 19 digits in one run or in the groups printed on them; IPv4
# addresses; mail addresses; keys of 32 and more hexadecimal digits.
PERSONAL = re.compile(
    r"(?P<phone>(?<!\w)(?:\+\d{1,2}[ .-]?)?\(?\b\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?!\w))"
    r"|(?P<social>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))"
    r"|(?P<day>(?<![\w-])(?:19|20)\d\d-\d\d-\d\d(?![\w-])|(?<![\w/.])\d\d(?P<dot>[/.])\d\d(?P=dot)(?:19|20)\d\d(?![\w/]))"
    r"|(?P<card>(?<![\w.-])(?:\d{13,19}|\d{4}(?P<gap>[ -])(?:\d{4}(?P=gap)\d{4}(?P=gap)\d{4}(?:(?P=gap)\d{3})?"
    r"|\d{6}(?P=gap)\d{4,5}))(?![\w-]))"
    r"|(?P<address>(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d))"
    r"|(?P<mail>(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+)"
    r"|(?P<secret>(?<!\w)[0-9A-Fa-f]{32,}(?!\w))")

# Cards in any other groups, looked for in what the values above leave.
_OTHER_CARD = re.compile(r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-])")
_FIRST_GROUP = re.compile(r"\W*\w+")

# No value spans lines, and all but a key of letters alone hold one of these.
_HINT = re.compile(r"[\d@]|[A-Fa-f]{32}")


def luhn_digit(digits: str) -> str:
    """The check digit that completes ``digits``."""
    total = sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


class Pseudonyms:
    """The keyed permutations, and the formats they are applied to."""

    def __init__(self, key: bytes, inverse: bool = False):
        self.key, self.inverse = key, inverse
        self.replace: Callable[[str, str], str | None] = lru_cache(200_000)(self._replace)

    def permute(self, value: int, size: int, kind: str) -> int:
        """A permutation of the numbers below ``size``, another for each kind and size."""
        side = isqrt(size - 1) + 1 if size > 1 else 1
        while True:  # a value outside goes through again until it is inside
            left, right = divmod(value, side)
            for turn in reversed(range(ROUNDS)) if self.inverse else range(ROUNDS):
                if self.inverse:
                    left, right = (right - self._mix(left, turn, side, size, kind)) % side, left
                else:
                    left, right = right, (left + self._mix(right, turn, side, size, kind)) % side
            value = left * side + right
            if value < size:
                return value

    def _mix(self, half: int, turn: int, side: int, size: int, kind: str) -> int:
        said = blake2b(f"{kind}|{size}|{turn}|{half}".encode(), key=self.key, digest_size=32)
        return int.from_bytes(said.digest(), "big") % side

    def _digits(self, text: str, kind: str) -> str:
        return str(self.permute(int(text), 10 ** len(text), kind)).zfill(len(text))

    def rewrite(self, line: str) -> tuple[str, int]:
        """``line`` with its values replaced, and their number.

        Where something that looks like a value fails its check, the search goes on with its next group of digits.
        """
        found, at = [], 0
        while match := PERSONAL.search(line, at):
            kind, text = match.lastgroup, match[0]
            new = self.replace(kind, text)
            if new is None and kind == "card" and len(text) == 23:  # four groups of four, and another number after them
                text = text[:19]
                new = self.replace(kind, text)
            if new is None:
                at = _FIRST_GROUP.match(line, match.start()).end()
            else:
                at = match.start() + len(text)
                found.append((match.start(), at, new))
        parts, count, at = [], len(found), 0
        for start, end, new in [*found, (len(line), len(line), "")]:
            for match in _OTHER_CARD.finditer(line, at, start):
                if (card := self.replace("card", match[0])) is not None:
                    parts += [line[at:match.start()], card]
                    at, count = match.end(), count + 1
            parts += [line[at:start], new]
            at = end
        return "".join(parts), count

    def _replace(self, kind: str, text: str) -> str | None:
        """The pseudonym of one value, or None where it isn't valid."""
        digits = re.sub(r"\D", "", text)
        if kind == "card":
            if luhn_digit(digits[:-1]) != digits[-1] or not digits.strip("0"):
                return None
            own = self._digits(digits[:-1], kind)
            while not own.strip("0"):
                own = self._digits(own, kind)
            return _refill(text, own + luhn_digit(own))
        if kind == "phone":
            return _refill(text, digits[:-10] + self._digits(digits[-10:], kind))
        if kind == "social":
            if not _social(digits):
                return None
            digits = self._digits(digits, kind)
            while not _social(digits):
                digits = self._digits(digits, kind)
            return _refill(text, digits)
        if kind == "day":
            gap = text[2]
            for form in ("%Y-%m-%d",) if text[4] == "-" else (f"%d{gap}%m{gap}%Y", f"%m{gap}%d{gap}%Y"):
                if (day := _day(text, form)) is None:
                    continue
                new = self.permute(day, _DAYS, kind)
                # A date that can only be read month first gets another such date, so that the way back is clear.
                while form.startswith("%m") and datetime.date.fromordinal(_DAY_0 + new).day <= 12:
                    new = self.permute(new, _DAYS, kind)
                return datetime.date.fromordinal(_DAY_0 + new).strftime(form)
            return None
        if kind == "address":
            parts = [int(p) for p in text.split(".")]
            if max(parts) > 255:
                return None
            return ".".join(map(str, self.permute(int.from_bytes(bytes(parts)), 1 << 32, kind).to_bytes(4)))
        if kind == "mail":
            local, _, domain = text.partition("@")
            own = "".join(c for c in local.lower() if c in _LOCAL)
            if not own:
                return None
            number = self.permute(int(own, 36), 36 ** len(own), kind)
            new = iter([_LOCAL[number // 36 ** i % 36] for i in reversed(range(len(own)))])
            return "".join(next(new) if c in _LOCAL else c for c in local.lower()) + "@" + domain
        new = f"{self.permute(int(text, 16), 16 ** len(text), kind):0{len(text)}x}"
        return new.upper() if text.isupper() else new


def _day(text: str, form: str) -> int | None:
    try:
        return datetime.datetime.strptime(text, form).date().toordinal() - _DAY_0
    except ValueError:
        return None


def _social(digits: str) -> bool:
    return digits[:3] not in ("000", "666") and digits[0] != "9" and digits[3:5] != "00" and digits[5:] != "0000"


def _refill(text: str, digits: str) -> str:
    left = iter(digits)
    return re.sub(r"\d", lambda _: next(left), text)


def pseudonymised(docs: DataFrame, key: bytes, inverse: bool = False) -> DataFrame:
    """``docs`` with the personal values in ``text`` replaced, and their number in ``n_replaced``.

    Numbers and dates that fail their check (check digit, calendar, range) stay as they are, as does
    everything else.  ``inverse`` with the same key restores digits, dates, addresses and keys, and mail addresses in lower case.  Null
    texts stay null and empty ones empty, with 0 replaced.  All rows and columns are kept; a column named n_replaced is replaced.
    """
    docs = docs.drop("n_replaced")
    place = docs.columns.index("text")

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = Pseudonyms(key, inverse)
        for batch in batches:
            texts, counts = [], []
            for text in batch.column(place):
                text = text.as_py()
                lines = [names.rewrite(line) if _HINT.search(line) else (line, 0) for line in (text or "").split("\n")]
                texts.append(text and "\n".join(line for line, _ in lines))
                counts.append(sum(n for _, n in lines))
            columns = batch.columns
            columns[place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64())],
                                             [*batch.schema.names, "n_replaced"])

    schema = docs.limit(0).selectExpr("*", "0L n_replaced").schema
    return docs.mapInArrow(replace, schema)
