"""Pseudonyms for personal data that keep its format.

Numbers, dates, addresses and secrets found in a text are replaced by others of
the same format: a card number by one with a valid check digit, a date by a
date, an e-mail address by one of the same shape.  The replacement is a keyed
permutation of all values of that format (a Feistel network), so equal values
get equal pseudonyms in every document and different values different ones,
without a table of what was replaced.  Only values that pass their format's own
check are touched, which leaves ordinary numbers alone.
"""

from __future__ import annotations

import datetime
import math
import re
from collections.abc import Callable, Iterator
from hashlib import blake2b

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.plans.common import table_path

_ROUNDS = 8
_DIGITS = "0123456789"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_FIRST_DAY = datetime.date(1900, 1, 1).toordinal()
_DAYS = datetime.date(2100, 1, 1).toordinal() - _FIRST_DAY
_NUMBER = re.compile(r"\d+")
_GROUP = re.compile("[^ ]+")
_COUNTRY = re.compile(r"[A-Z]{2}\d{2}", re.A)
# First digits and lengths of the numbers that card networks issue.
_CARD_NETWORKS = re.compile(
    r"4(?:\d{12}|\d{15}|\d{18})|5[1-5]\d{14}|2[2-7]\d{14,17}|3[47]\d{13}|3[05689]\d{12,17}"
    r"|(?:5[06-9]|6\d)\d{11,17}|8[12]\d{14}|9792\d{12}|1\d{14}",
    re.A,
)
# How card numbers are written: in one piece or in the groups printed on cards, which a row of years resembles.
_CARD_FORM = re.compile(r"\d{13,19}|(?!19|20)\d{4}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5})", re.A)


def permute(value: int, size: int, key: bytes, tweak: str) -> int:
    """A keyed permutation of 0..size-1.

    The value is split into a quotient and a remainder that take turns in
    shifting each other.  Their grid can be slightly larger than `size`; a result
    beyond it is permuted again until it falls inside.
    """
    if size < 2:
        return value
    side = math.isqrt(size - 1) + 1
    while True:
        left, right = divmod(value, side)
        for turn in range(_ROUNDS):
            seen = right if turn % 2 == 0 else left
            digest = blake2b(f"{tweak}/{size}/{turn}/{seen}".encode(), key=key, digest_size=16).digest()
            shift = int.from_bytes(digest, "big")
            if turn % 2 == 0:
                left = (left + shift) % side
            else:
                right = (right + shift) % side
        value = left * side + right
        if value < size:
            return value


def permute_symbols(text: str, alphabets: list[str], key: bytes, tweak: str) -> str:
    """Permute a string among all strings whose symbols come from `alphabets`, place by place."""
    value, size = 0, 1
    for symbol, alphabet in zip(text, alphabets, strict=True):
        value = value * len(alphabet) + alphabet.index(symbol)
        size *= len(alphabet)
    value, out = permute(value, size, key, tweak), []
    for alphabet in reversed(alphabets):
        value, at = divmod(value, len(alphabet))
        out.append(alphabet[at])
    return "".join(reversed(out))


def _alphabet(symbol: str, hexadecimal: bool = False) -> str:
    if symbol in _DIGITS:
        return _DIGITS
    letters = _LOWER[:6] if hexadecimal else _LOWER
    return letters if symbol.islower() else letters.upper()


def _letters_and_digits(text: str, key: bytes, tweak: str, hexadecimal: bool = False) -> str:
    """Permute ASCII letters and digits within their kind; other characters stay."""
    places = [i for i, c in enumerate(text) if c.isascii() and c.isalnum()]
    alphabets = [_alphabet(text[i], hexadecimal) for i in places]
    if hexadecimal:  # any hexadecimal digit may stand at any place
        digits = _DIGITS + (_LOWER[:6].upper() if any(c.isupper() for c in text) else _LOWER[:6])
        alphabets = [digits] * len(places)
    out = list(text)
    for i, c in zip(places, permute_symbols("".join(text[i] for i in places), alphabets, key, tweak)):
        out[i] = c
    return "".join(out)


def _fill(form: str, digits: str) -> str:
    """`form` with its digits replaced in order, separators kept."""
    rest = iter(digits)
    return "".join(next(rest) if c in _DIGITS else c for c in form)


def check_digit(digits: str) -> str:
    """The Luhn check digit that completes `digits`."""
    total = sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _card(found: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", found)
    if not 13 <= len(digits) <= 19 or check_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
        return None
    body = digits[0] + permute_symbols(digits[1:-1], [_DIGITS] * (len(digits) - 2), key, "card" + digits[0])
    return _fill(found, body + check_digit(body))


def _card_places(text: str, begin: int, end: int) -> Iterator[tuple[int, int]]:
    """Where a card number may stand in a run of digits: the whole run, then its parts, longest first.

    An expiry date, a security code or another number can stand right beside a
    card number.  Parts begin and end at separators.  As many parts of an ordinary row
    of numbers have a valid check digit by chance, a part must also be written
    like a card number, or have the first digits and length of a card network and
    no group but its last shorter than three digits.
    """
    yield begin, end
    groups = [m.span() for m in _NUMBER.finditer(text, begin, end)]
    parts = []
    for i, (first, _) in enumerate(groups):
        digits = ""
        for start, stop in groups[i : i + 19]:
            digits += text[start:stop]
            if len(digits) > 19:
                break
            if _CARD_NETWORKS.fullmatch(digits) or _CARD_FORM.fullmatch(text, first, stop):
                parts.append((-len(digits), first, stop))
            if stop - start < 3:
                break
    for _, first, stop in sorted(parts):
        yield first, stop


def _phone(found: str, key: bytes) -> str | None:
    """Numbers with an area code in brackets or a country code; the country code stays."""
    code = re.match(r"\+\d{1,3}(?=[ .(-])", found)
    kept = code[0] if code else ""
    digits = re.sub(r"\D", "", found[len(kept) :])
    if not 7 <= len(digits) <= 14:
        return None
    north_american = len(digits) == 10 and kept in ("", "+1") and digits[0] in "23456789" and digits[3] in "23456789"
    alphabets = [_DIGITS[2:] if north_american and i in (0, 3) else _DIGITS for i in range(len(digits))]
    return kept + _fill(found[len(kept) :], permute_symbols(digits, alphabets, key, "phone"))


def _social_security(found: str, key: bytes) -> str | None:
    area, group, serial = found.split("-")
    if area in ("000", "666") or area[0] == "9" or group == "00" or serial == "0000":
        return None
    areas = 898  # 001 to 899 without 666
    at = int(area) - 1 - (int(area) > 666)
    value = permute((at * 99 + int(group) - 1) * 9999 + int(serial) - 1, areas * 99 * 9999, key, "ssn")
    value, serial_at = divmod(value, 9999)
    at, group_at = divmod(value, 99)
    return f"{at + 1 + (at + 1 >= 666):03d}-{group_at + 1:02d}-{serial_at + 1:04d}"


def _network_address(found: str, key: bytes) -> str | None:
    parts = [int(p) for p in found.split(".")]
    if max(parts) > 255:
        return None
    value = permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "ip")
    return ".".join(map(str, value.to_bytes(4, "big")))


def _bank_account(found: str, key: bytes) -> str | None:
    compact = found.replace(" ", "")
    number = lambda text: int("".join(str(int(c, 36)) for c in text))
    if not 15 <= len(compact) <= 34 or number(compact[4:] + compact[:4]) % 97 != 1:
        return None
    account = _letters_and_digits(compact[4:], key, "iban" + compact[:2])
    checked = compact[:2] + f"{98 - number(account + compact[:2] + '00') % 97:02d}" + account
    rest = iter(checked)
    return "".join(c if c == " " else next(rest) for c in found)


def _account_places(text: str, begin: int, end: int) -> Iterator[tuple[int, int]]:
    """Where an account number may stand in a row of codes: from each country code to each space after it, longest first.

    Capitalised words and other codes beside an account number look like parts of it.
    """
    groups = [m.span() for m in _GROUP.finditer(text, begin, end)]
    for i, (first, _) in enumerate(groups):
        if _COUNTRY.match(text, first, end):
            # An account number has at most 34 letters and digits, so at most as many groups.
            for _, last in reversed(groups[i : i + 34]):
                yield first, last


def _read_date(numbers: list[int], orders: tuple[str, ...]) -> tuple[str, int] | None:
    """The first of `orders` in which the numbers are a date, and its day counted from the first one."""
    for order in orders:
        parts = dict(zip(order, numbers))
        try:
            day = datetime.date(parts["y"], parts["m"], parts["d"]).toordinal() - _FIRST_DAY
        except ValueError:
            continue
        if 0 <= day < _DAYS:
            return order, day
    return None


def _date(*orders: str) -> Callable[[str, bytes], str | None]:
    """Dates in the first of `orders` that fits.

    The pseudonym is read in the same order as the date it stands for, so no two dates share one.
    """

    def pseudonym(found: str, key: bytes) -> str | None:
        read = _read_date([int(n) for n in re.findall(r"\d+", found)], orders)
        if read is None:
            return None
        order, day = read
        while True:
            day = permute(day, _DAYS, key, "date")
            other = datetime.date.fromordinal(_FIRST_DAY + day)
            parts = {"y": other.year, "m": other.month, "d": other.day}
            if _read_date([parts[p] for p in order], orders) == (order, day):
                break
        rest = iter(order)
        return re.sub(r"\d+", lambda _: f"{parts[next(rest)]:02d}", found)

    return pseudonym


def _mail(found: str, key: bytes) -> str:
    name, end = found.rsplit(".", 1)
    return f"{_letters_and_digits(name, key, 'mail')}.{end}"


def _secret(found: str, key: bytes) -> str:
    hexadecimal = re.fullmatch(r"[0-9a-f]{8,}|[0-9A-F]{8,}", found) is not None
    return _letters_and_digits(found, key, "secret", hexadecimal)


# What is looked for, in this order: an earlier kind keeps its span.  A text is only searched for a kind if it holds
# one of the kind's signs, or a digit where none are given.  The group of each pattern is what gets replaced.
_KINDS: list[tuple[tuple[str, ...], re.Pattern[str], Callable[[str, bytes], str | None]]] = [
    (
        ("@",),
        re.compile(
            r"(?<![\w.+-])([A-Za-z0-9][\w.+-]{0,63}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})*\.[A-Za-z]{2,24})\b",
            re.A,
        ),
        _mail,
    ),
    (
        ("=", ":"),
        re.compile(
            # After a colon a plain word is prose, unless it is quoted or holds a digit or a capital after a small letter.
            r"""\b(?:passw(?:or)?d|pwd|secret|token|api[_-]?key|access[_-]?key|auth)["']?\s{0,3}"""
            r"""(?:=\s{0,3}["']?|:\s{0,3}(?:["']|(?=[\w/+.-]*\d|(?-i:[\w/+.-]*[a-z][\w/+.-]*[A-Z]))))([\w/+.-]{6,})""",
            re.I | re.A,
        ),
        _secret,
    ),
    (
        ("AKIA", "ASIA", "gh", "sk-"),
        re.compile(r"\b((?:AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}|sk-[A-Za-z0-9]{20,})\b"),
        _secret,
    ),
    ((), re.compile(r"\b([A-Z]{2}\d{2}[A-Z0-9]*(?: [A-Z0-9]+)*)\b", re.A), _bank_account),
    ((), re.compile(r"(?<![\d.-])(\d(?:[ -]?\d){12,})(?![\d-]|\.\d)"), _card),
    ((), re.compile(r"(?<![\d.])(\d{1,3}(?:\.\d{1,3}){3})(?![\d]|\.\d)"), _network_address),
    ((), re.compile(r"(?<![\d-])(\d{3}-\d{2}-\d{4})(?![\d-])"), _social_security),
    ((), re.compile(r"(?<!\d)(\d{4}-\d{2}-\d{2})(?!\d)"), _date("ymd")),
    ((), re.compile(r"(?<!\d)(\d{1,2}\.\d{1,2}\.\d{4})(?!\d)"), _date("dmy")),
    ((), re.compile(r"(?<!\d)(\d{1,2}/\d{1,2}/\d{4})(?!\d)"), _date("mdy", "dmy")),
    (
        (),
        re.compile(
            r"(?<![\w+])(\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{1,4}(?:[ .-]?\d{2,4}){1,4}"
            r"|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\d)"
        ),
        _phone,
    ),
]
# Kinds of which a match can hold more than the value itself.
_PLACES = {_card: _card_places, _bank_account: _account_places}
_DIGIT = re.compile(r"\d", re.A)


def pseudonymise(text: str | None, key: bytes) -> str | None:
    """The text with every recognised value replaced; everything else stays as it is."""
    if not text:
        return text
    digits = _DIGIT.search(text) is not None
    kinds = [(pattern, make) for signs, pattern, make in _KINDS if (any(x in text for x in signs) if signs else digits)]
    found: list[tuple[int, int, str]] = []
    taken = bytearray(len(text)) if kinds else b""
    for pattern, make in kinds:
        for match in pattern.finditer(text):
            for begin, end in _PLACES[make](text, *match.span(1)) if make in _PLACES else [match.span(1)]:
                pseudonym = None if any(taken[begin:end]) else make(text[begin:end], key)
                if pseudonym is not None:
                    taken[begin:end] = b"\x01" * (end - begin)
                    found.append((begin, end, pseudonym))
    parts, at = [], 0
    for begin, end, pseudonym in sorted(found):
        parts += [text[at:begin], pseudonym]
        at = end
    return "".join([*parts, text[at:]])


def replace_personal_data(text: Column | str, key: str) -> Column:
    """Column version of `pseudonymise`; null and empty texts stay as they are."""
    secret = blake2b(key.encode(), digest_size=32).digest()

    @F.pandas_udf("string")
    def replaced(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: pseudonymise(t, secret))

    return replaced(text)


def pseudonymised_documents(spark: SparkSession, data_dir: str, key: str = "corpus") -> DataFrame:
    """Every document of the folder with its personal data replaced by pseudonyms.

    Anyone who knows `key` can undo the replacement, so pass a secret one in production.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    text = replace_personal_data("text", key).alias("text")
    return docs.select("doc_id", text, "lang", "source", F.length(text).cast("bigint").alias("n_chars"))
