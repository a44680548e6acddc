"""Format-preserving pseudonyms for personal numbers, dates and addresses in text.

A value is validated (check digits, calendar, ranges), numbered among all valid
values of its kind, moved to another number by a keyed Feistel permutation and
written back in the layout it had. The pseudonym is therefore valid too, equal
values get equal pseudonyms in every document, different values never share
one, and whoever holds the key can undo it.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from datetime import date, timedelta
from functools import lru_cache
from hashlib import blake2b
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

C = F.col
ROUNDS = 10


class Permutation:
    """A keyed permutation of the numbers below any ``size``, by an alternating Feistel network.

    Numbers split into two halves of about the square root of ``size``; results
    past the end are permuted again until they fall inside.
    """

    def __init__(self, key: bytes):
        self.key = key

    def _round(self, kind: str, number: int, value: int, size: int) -> int:
        message = f"{kind}/{size}/{number}/{value}".encode()
        return int.from_bytes(blake2b(message, key=self.key, digest_size=64).digest(), "big")

    def apply(self, kind: str, value: int, size: int, back: bool = False) -> int:
        rows = isqrt(size - 1) + 1
        columns = -(-size // rows)
        while True:
            a, b = divmod(value, columns)
            for i in reversed(range(ROUNDS)) if back else range(ROUNDS):
                sign = -1 if back else 1
                if i % 2:
                    a = (a + sign * self._round(kind, i, b, size)) % rows
                else:
                    b = (b + sign * self._round(kind, i, a, size)) % columns
            value = a * columns + b
            if value < size:
                return value


def luhn_digit(digits: str) -> str:
    """Check digit that completes ``digits`` to a valid card number."""
    total = sum(sum(divmod(int(d) * (2 if i % 2 == 0 else 1), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


#: A function from a matched text to its replacement, given ``move(number, size)``; None if the text is not valid.
#: A replacement shorter than the match stands for the start of the match only, except for addresses.
Handler = Callable[[re.Match, Callable[[int, int], int]], str | None]


def _fill(layout: str, digits: str) -> str:
    """``layout`` with its digits replaced in order."""
    rest = iter(digits)
    return "".join(next(rest) if c.isdigit() else c for c in layout)


def _card(m: re.Match, move) -> str | None:
    """Card numbers; what follows after a space or hyphen may be another number."""
    text = m[0]
    for end in [len(text), *(i for i in range(len(text) - 1, 12, -1) if text[i] in " -")]:
        digits = re.sub(r"\D", "", text[:end])
        if len(digits) >= 13 and luhn_digit(digits[:-1]) == digits[-1] and len(set(digits)) > 1:
            body = f"{move(int(digits[:-1]), 10 ** (len(digits) - 1)):0{len(digits) - 1}d}"
            return _fill(text[:end], body + luhn_digit(body))
    return None


def _phone(m: re.Match, move) -> str | None:
    """North American numbers: area code and exchange start with 2 to 9."""
    area, exchange, line = int(m["area"]), int(m["exchange"]), int(m["line"])
    moved = move(((area - 200) * 800 + exchange - 200) * 10_000 + line, 800 * 800 * 10_000)
    area, rest = divmod(moved, 800 * 10_000)
    exchange, line = divmod(rest, 10_000)
    return m["lead"] + _fill(m[0][len(m["lead"]) :], f"{area + 200}{exchange + 200}{line:04d}")


def _foreign_phone(m: re.Match, move) -> str | None:
    """Other international numbers keep their first two digits."""
    digits = re.sub(r"\D", "", m[0])
    if not 9 <= len(digits) <= 15 or digits[0] == "0":
        return None
    return _fill(m[0], digits[:2] + f"{move(int(digits[2:]), 10 ** (len(digits) - 2)):0{len(digits) - 2}d}")


def _social_security(m: re.Match, move) -> str | None:
    area, group, serial = (int(x) for x in re.split("[ -]", m[0]))
    areas = [n for n in range(1, 900) if n != 666]
    if area not in areas or not group or not serial:
        return None
    moved = move((areas.index(area) * 99 + group - 1) * 9999 + serial - 1, len(areas) * 99 * 9999)
    area, rest = divmod(moved, 99 * 9999)
    return _fill(m[0], f"{areas[area]:03d}{rest // 9999 + 1:02d}{rest % 9999 + 1:04d}")


#: Length of an account number with its country and check digits.
IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK ST TN VG",
        25: "LY PT", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV",
        29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}


def _remainder(text: str) -> int:
    """``text`` modulo 97, with letters as the numbers from 10 on."""
    return int("".join(str(int(c, 36)) for c in text if c != " ")) % 97


def _iban(m: re.Match, move) -> str | None:
    """Account numbers as long as their country has them, or else up to the last digit before a letter."""
    country, check, account = m["country"], m["check"], m["account"]
    places = [i + 1 for i, c in enumerate(account) if c != " "]
    digits = len(re.match(r"[ \d]*", account, re.ASCII)[0].replace(" ", ""))
    for length in (IBAN_LENGTHS.get(country, 0) - 4, digits):
        if not 11 <= length <= len(places):
            continue
        own = account[: places[length - 1]]
        after = m.string[m.start("account") + len(own) :][:1]
        if not after.isdigit() and _remainder(own + country + check) == 1:
            moved = _characters(own, move)
            return f"{country}{98 - _remainder(moved + country + '00'):02d}{moved}"
    return None


def _address(m: re.Match, move) -> str | None:
    """IPv4 addresses."""
    value = 0
    for part in m[0].split("."):
        if int(part) > 255 or part != str(int(part)):
            return None
        value = value * 256 + int(part)
    moved = move(value, 1 << 32)
    return ".".join(str(moved >> s & 255) for s in (24, 16, 8, 0))


FIRST_DAY = date(1900, 1, 1)
DAYS = (date(2100, 1, 1) - FIRST_DAY).days


def _widths(day: date) -> tuple[int, bool]:
    """What the ways to write a day depend on: one-digit, possible as a month, or neither; and a one-digit month."""
    return (day.day > 9) + (day.day > 12), day.month > 9


@lru_cache
def _days_like(widths: tuple[int, bool]) -> list[int]:
    """Numbers of all days that can be written in the same ways."""
    return [n for n in range(DAYS) if _widths(FIRST_DAY + timedelta(n)) == widths]


def _date(m: re.Match, move) -> str | None:
    """Calendar dates of 1900 to 2099; where day and month could be either, the day is taken to come first.

    A date moves among those that can be written in the same ways, so it has one
    pseudonym however it is written.
    """
    iso = m["y"] is not None
    year, month, day = (int(m[g]) for g in (("y", "m", "d") if iso else ("y2", "m2", "d2")))
    month_first = not iso and month > 12 >= day
    if month_first:
        month, day = day, month
    try:
        value = date(year, month, day)
    except ValueError:
        return None
    if not FIRST_DAY.year <= year < FIRST_DAY.year + 200:
        return None
    days = _days_like(_widths(value))
    moved = FIRST_DAY + timedelta(days[move(bisect_left(days, (value - FIRST_DAY).days), len(days))])
    if iso:
        return moved.isoformat()
    parts = (moved.month, moved.day) if month_first else (moved.day, moved.month)
    return f"{parts[0]:0{len(m['d2'])}d}{m['sep']}{parts[1]:0{len(m['m2'])}d}{m['sep']}{moved.year}"


CLASSES = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def _characters(value: str, move) -> str:
    """``value`` with each ASCII letter and digit replaced by one of its own class."""
    alphabets = [next((a for a in CLASSES if c in a), None) for c in value]
    number, size = 0, 1
    for c, a in zip(value, alphabets, strict=True):
        if a:
            number, size = number * len(a) + a.index(c), size * len(a)
    if size == 1:
        return value
    number, out = move(number, size), []
    for c, a in zip(reversed(value), reversed(alphabets), strict=True):
        if a:
            number, at = divmod(number, len(a))
            c = a[at]
        out.append(c)
    return "".join(reversed(out))


def _email(m: re.Match, move) -> str:
    """The part before the @; the provider stays."""
    name, at, provider = m[0].partition("@")
    return _characters(name, move) + at + provider


#: Characters of a credential that are permuted together; half of them fit the 512 bits of a Feistel round.
PIECE = 160


def _credential(m: re.Match, move) -> str:
    """Passwords, tokens and access keys of any length after their label."""
    value = m["value"] or m["value2"]
    pieces = [_characters(value[i : i + PIECE], move) for i in range(0, len(value), PIECE)]
    return m[0][: len(m[0]) - len(value)] + "".join(pieces)


#: No phone number, social security number, date or address starts here, judged by layout alone, which pseudonyms keep.
NO_OTHER = (
    r"(?!(?:1[ .-])?[2-9]\d\d[ .-]?[2-9]\d\d[ .-]?\d{4}(?!\d)|\d{3}[ -]\d\d[ -]\d{4}(?![\d-])|\d{4}-\d\d-\d\d(?![\d-])"
    r"|\d{1,2}(?:/\d{1,2}/|\.\d{1,2}\.|-\d{1,2}-)\d{4}(?!\d)|(?:\d{1,3}\.){3}\d)"
)
#: Kinds in order of precedence: pattern and handler. All repeats are bounded or take all they can
#: with nothing required behind them, so any text takes linear time.
KINDS: dict[str, tuple[str, Handler]] = {
    "email": (r"(?<![\w.%+-])[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}", _email),
    "credential": (
        r"(?i:\b(?:password|passwd|secret|token|api[_-]?key) ?[=:] ?[\"']?)(?P<value>[^\s\"']{6,})|\bAKIA(?P<value2>[0-9A-Z]{16})\b",
        _credential,
    ),
    "iban": (r"\b(?P<country>[A-Z]{2})(?P<check>\d\d)(?P<account>(?: ?[A-Z0-9]){11,30})", _iban),
    "social_security": (r"(?<![\d-])\d{3}(?P<gap>[ -])\d\d(?P=gap)\d{4}(?![\d-])", _social_security),
    "date": (
        r"(?<![\d-])(?P<y>\d{4})-(?P<m>\d\d)-(?P<d>\d\d)(?![\d-])"
        r"|(?<![\d./])(?P<d2>\d{1,2})(?P<sep>[./]|(?<!-\d)(?<!-\d\d)-)(?P<m2>\d{1,2})(?P=sep)(?P<y2>\d{4})(?!\d)",
        _date,
    ),
    "address": (r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)", _address),
    "phone": (
        r"(?<![\d+])(?P<lead>(?:\+?1[ .-]?)?)\(?(?P<area>[2-9]\d\d)(?:\) ?|[ .-]?)(?P<exchange>[2-9]\d\d)[ .-]?(?P<line>\d{4})(?!\d)",
        _phone,
    ),
    "foreign_phone": (r"\+\d(?:[ ().-]{0,2}\d){8,14}(?!\d)", _foreign_phone),
    "card": (rf"(?<![\d+])\d(?:(?:[ -]{NO_OTHER})?\d){{12,18}}(?!\d)", _card),
}
ANY_KIND = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, (pattern, _) in KINDS.items()), re.ASCII)
#: Every kind has a digit, an @ or a label with = or :, so most texts are done after one quick look.
HINT = re.compile(r"[0-9@=:]")
FIRST_NUMBER = re.compile(r"\D*\d+", re.ASCII)


class Pseudonyms:
    """Replaces, or with ``back`` restores, the personal values of texts under one secret key."""

    def __init__(self, key: bytes, back: bool = False):
        permutation = Permutation(blake2b(key, digest_size=32).digest())
        self.move = lru_cache(1 << 16)(lambda kind, value, size: permutation.apply(kind, value, size, back))

    def replace(self, text: str) -> tuple[str, dict[str, int]]:
        """The text with pseudonyms and how many of each kind it has."""
        found: dict[str, int] = {}
        if not HINT.search(text):
            return text, found

        out, done, at = [], 0, 0
        while m := ANY_KIND.search(text, at):
            kind = m.lastgroup
            new = KINDS[kind][1](m, lambda value, size, kind=kind: self.move(kind, value, size))
            if new is None:
                # What follows the first number may be a value of its own.
                at = FIRST_NUMBER.match(text, m.start()).end()
                continue
            found[kind] = found.get(kind, 0) + 1
            out += text[done : m.start()], new
            done = at = m.end() if kind == "address" else m.start() + len(new)
        return "".join([*out, text[done:]]), found


def pseudonymise(docs: DataFrame, key: str, text: str = "text", back: bool = False) -> DataFrame:
    """``docs`` with pseudonyms in ``text`` and one more column, ``replaced``: the number of values per kind.

    A NULL text stays NULL and has no values. Other columns pass through
    unchanged; an input column named ``replaced`` is replaced. Repeated rows
    get equal results. With ``back`` and the same key, pseudonyms turn into
    the original values again.
    """
    docs = docs.drop("replaced")
    names = [*docs.columns, "replaced"]
    at = names.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pseudonyms = Pseudonyms(key.encode(), back)
        for batch in batches:
            done = [(None, {}) if t is None else pseudonyms.replace(t) for t in batch.column(at).to_pylist()]
            columns = [*batch.columns, pa.array([list(f.items()) for _, f in done], pa.map_(pa.string(), pa.int32()))]
            columns[at] = pa.array([t for t, _ in done], pa.string())
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = docs.withColumn("replaced", F.lit(None).cast("map<string,int>")).schema
    plain = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])  # names may hold any characters
    return plain.mapInArrow(run, schema)
