"""Pseudonyms that keep the format of numbers, dates and addresses.

A valid value is numbered within its format, the number is permuted with a
keyed Feistel network, and the result is written in the same format.  Equal
values get equal pseudonyms in every document, different values different
ones, and whoever has the key can undo it.
"""

from __future__ import annotations

import re
import secrets
import string
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxscore.llm.common import read_table, small_batches

KEY_SETTING = "spark.boxscore.pseudonymKey"
ROUNDS = 10
FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()


def permute(x: int, size: int, key: bytes, label: bytes, undo: bool = False) -> int:
    """A keyed permutation of the numbers below ``size``; ``label`` selects one of many."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1

    def mix(i: int, value: int) -> int:
        data = bytes([i]) + value.to_bytes(half // 8 + 1, "big")
        return int.from_bytes(blake2b(data, key=key, person=label, digest_size=32).digest(), "big") & mask

    while True:
        left, right = x >> half, x & mask
        if undo:
            for i in reversed(range(ROUNDS)):
                left, right = right ^ mix(i, left), left
        else:
            for i in range(ROUNDS):
                left, right = right, left ^ mix(i, right)
        x = left << half | right
        if x < size:  # otherwise go on along the cycle until it is back in range
            return x


def luhn_digit(digits: str) -> str:
    """The check digit that follows ``digits`` in a card number."""
    total = sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


@dataclass
class Format:
    """How the values of one kind are numbered.

    ``number`` gives a value's index and the count of values in its
    format, or None if the value isn't valid; ``write`` gives the value of
    another index, shaped like the old value.
    """
    pattern: str
    number: Callable[[str], tuple[int, int] | None]
    write: Callable[[int, str], str]


def digits_of(value: str) -> str:
    return re.sub(r"[^0-9]", "", value)


def fill(value: str, digits: str) -> str:
    """``value`` with its digits replaced one by one."""
    replacements = iter(digits)
    return re.sub(r"[0-9]", lambda _: next(replacements), value)


def _card(value: str):
    d = digits_of(value)
    return (int(d[1:-1]), 10 ** (len(d) - 2)) if d[0] != "0" and luhn_digit(d[:-1]) == d[-1] else None


def _write_card(x: int, value: str) -> str:
    d = digits_of(value)
    body = d[0] + str(x).zfill(len(d) - 2)
    return fill(value, body + luhn_digit(body))


def _phone(value: str):
    """Unassigned area codes and exchanges, which begin with 0 or 1, are numbered apart."""
    d = digits_of(value)[-10:]
    sizes = [200 if part < "200" else 800 for part in (d[:3], d[3:6])]
    area, exchange = (int(part) - 200 * (size == 800) for part, size in zip((d[:3], d[3:6]), sizes))
    return (area * sizes[1] + exchange) * 10_000 + int(d[6:]), sizes[0] * sizes[1] * 10_000


def _write_phone(x: int, value: str) -> str:
    d = digits_of(value)
    first = [0 if part < "200" else 200 for part in (d[-10:-7], d[-7:-4])]
    rest, line = divmod(x, 10_000)
    area, exchange = divmod(rest, 800 if first[1] else 200)
    return fill(value, f"{d[:-10]}{area + first[0]:03d}{exchange + first[1]:03d}{line:04d}")


def _social(value: str):
    area, group, serial = map(int, value.split("-"))
    valid = 0 < area < 900 and area != 666 and group and serial
    return (((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1, 898 * 99 * 9999) if valid else None


def _write_social(x: int, value: str) -> str:
    rest, serial = divmod(x, 9999)
    area, group = divmod(rest, 99)
    return f"{area + 1 + (area >= 665):03d}-{group + 1:02d}-{serial + 1:04d}"


def _address(value: str):
    parts = [int(p) for p in value.split(".")]
    return (int.from_bytes(bytes(parts), "big"), 1 << 32) if max(parts) < 256 else None


def _write_address(x: int, value: str) -> str:
    return ".".join(map(str, x.to_bytes(4, "big")))


def _day(year: str, month: str, day: str):
    try:
        n = date(int(year), int(month), int(day)).toordinal()
    except ValueError:
        return None
    return (n - FIRST_DAY, LAST_DAY - FIRST_DAY + 1) if FIRST_DAY <= n <= LAST_DAY else None


def _write_european(x: int, value: str) -> str:
    return date.fromordinal(FIRST_DAY + x).strftime(f"%d{value[2]}%m{value[2]}%Y")


def _write_american(x: int, value: str) -> str:
    return date.fromordinal(FIRST_DAY + x).strftime(f"%m{value[2]}%d{value[2]}%Y")


CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits)


def _mail(value: str):
    x, size = 0, 1
    for c in value.partition("@")[0]:
        for letters in CLASSES:
            if c in letters:
                x, size = x * len(letters) + letters.index(c), size * len(letters)
    return x, size


def _write_mail(x: int, value: str) -> str:
    name, at, host = value.partition("@")
    out = []
    for c in reversed(name):
        for letters in CLASSES:
            if c in letters:
                x, i = divmod(x, len(letters))
                c = letters[i]
                break
        out.append(c)
    return "".join(reversed(out)) + at + host


# In the order in which they are tried.
FORMATS = {
    "social": Format(r"\d{3}-\d{2}-\d{4}", _social, _write_social),
    "iso_date": Format(r"\d{4}-\d{2}-\d{2}", lambda v: _day(*v.split("-")),
                       lambda x, v: date.fromordinal(FIRST_DAY + x).isoformat()),
    "european_date": Format(r"\d{2}[./]\d{2}[./]\d{4}", lambda v: _day(v[6:], v[3:5], v[:2]),
                            _write_european),
    "american_date": Format(r"\d{2}[./]\d{2}[./]\d{4}", lambda v: _day(v[6:], v[:2], v[3:5]),
                            _write_american),
    "address": Format(r"\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}", _address, _write_address),
    "phone": Format(r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-]?)\d{3}[ .-]?\d{4}", _phone, _write_phone),
    "card": Format(r"\d(?:[ -]?\d){12,18}", _card, _write_card),
}
MAIL = Format(r"[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", _mail, _write_mail)
START, END = r"(?<![\w.+-])", r"(?![\w-]|\.\d)"
NUMBERS = re.compile(START + r"(?=[\d+(])(?:" + "|".join(f.pattern + END for f in FORMATS.values()) + ")",
                     re.ASCII)
MAILS = re.compile(START + MAIL.pattern, re.ASCII)
# Other digits may follow a card number, so each of its lengths is tried, the shortest first.
TRIED = [(label, re.compile(pattern + END, re.ASCII)) for label, fmt in FORMATS.items() for pattern in (
    [rf"\d(?:[ -]?\d){{{n}}}" for n in range(12, 19)] if label == "card" else [fmt.pattern])]


def value_at(text: str, start: int) -> tuple[str, str] | None:
    """The format's label and the value that begins at ``start``, if a valid one does."""
    for label, pattern in TRIED:
        if (match := pattern.match(text, start)) and FORMATS[label].number(match[0]):
            return label, match[0]
    return None


def swap_number(label: str, value: str, key: bytes, undo: bool) -> str:
    """The value's pseudonym, one that is read as the same format again."""
    fmt, new = FORMATS[label], value
    while True:
        new = fmt.write(permute(*fmt.number(new), key, label.encode(), undo), new)
        if value_at(new, 0) == (label, new):
            return new


def replace_values(text: str | None, key: bytes, undo: bool = False) -> str | None:
    """``text`` with every valid value replaced by its pseudonym, or back with ``undo``."""
    if not text:
        return text
    out, done, at = [], 0, 0
    while match := NUMBERS.search(text, at):
        at = match.start() + 1
        if found := value_at(text, match.start()):
            out += text[done:match.start()], swap_number(*found, key, undo)
            done = at = match.start() + len(found[1])
    text = "".join(out) + text[done:]

    def mail(match: re.Match) -> str:
        return MAIL.write(permute(*MAIL.number(match[0]), key, b"mail", undo), match[0])

    return MAILS.sub(mail, text) if "@" in text else text


def pseudonymise(docs: DataFrame, key: bytes, text: str = "text", undo: bool = False) -> DataFrame:
    """``docs`` with the personal values in ``text`` replaced; all rows and other columns stay.

    Replaced are card numbers with a right check digit, telephone numbers,
    social security numbers in assigned ranges, internet addresses, dates
    that exist between 1900 and 2099, and the names in mail addresses.  A
    date that can be read day first is.  Null and empty texts stay as they
    are.  ``undo`` can misread a card number that follows other digits, if
    those and the pseudonym's first digits have a right check digit together.
    """
    small_batches(docs.sparkSession)

    @F.pandas_udf("string")
    def replaced(texts: pd.Series) -> pd.Series:
        return pd.Series([replace_values(t, key, undo) for t in texts], dtype=object)

    return docs.withColumn(text, replaced(text))


def pseudonymised_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with pseudonyms.

    The key is the setting spark.boxscore.pseudonymKey.  Without it, each
    run draws a key of its own, so that values are linked within the run only.
    """
    key = spark.conf.get(KEY_SETTING, None)
    key = blake2b(key.encode(), digest_size=32).digest() if key else secrets.token_bytes(32)
    return pseudonymise(read_table(spark, root, "documents"), key)
