"""Format-preserving pseudonyms for personal data.

Values that pass their kind's check (a card's Luhn digit, an address's octets, a
real calendar date) are replaced by another valid value of the same format. The
replacement is a keyed permutation of all values of that format, built as an
unbalanced Feistel network, so equal values stay equal in every document,
different ones stay different, and the key's holder can turn them back.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from datetime import date
from hashlib import blake2b
from math import prod

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.plans.tables import table_path

KEY_SETTING = "spark.ledgerwatch.pseudonymKey"
OPEN_KEY = "not secret"  # used where the setting is missing; pseudonyms can then be turned back by anyone
ROUNDS = 10

_DIGITS, _UPPER, _LOWER, _HEX = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "abcdef"
_FIRST_DAY, _LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()


def permute(values: list[int], sizes: list[int], key: bytes, kind: str, back: bool = False) -> list[int]:
    """Keyed permutation of all number lists with ``0 <= values[k] < sizes[k]``; ``back`` inverts it."""
    half = len(sizes) // 2
    parts = [sizes[:half], sizes[half:]]
    moduli = [prod(p) for p in parts]
    state = []
    for chosen, part in zip((values[:half], values[half:]), parts, strict=True):
        number = 0
        for value, size in zip(chosen, part, strict=True):
            number = number * size + value
        state.append(number)
    for turn in range(ROUNDS)[::-1 if back else 1]:
        side = turn % 2
        seen = f"{kind}|{sizes}|{turn}|{state[1 - side]}".encode()
        mask = int.from_bytes(blake2b(seen, key=key, digest_size=24).digest(), "big")
        state[side] = (state[side] + (-mask if back else mask)) % moduli[side]
    out = []
    for number, part in zip(state, parts, strict=True):
        digits = []
        for size in reversed(part):
            number, value = divmod(number, size)
            digits.append(value)
        out += reversed(digits)
    return out


def _characters(text: str, alphabets: tuple[str, ...], key: bytes, kind: str, back: bool) -> str:
    """Permute the characters that belong to an alphabet within it; keep all others in place."""
    found = [(at, alphabet) for at, c in enumerate(text) for alphabet in alphabets if c in alphabet]
    new = permute([a.index(text[at]) for at, a in found], [len(a) for _, a in found], key, kind, back)
    out = list(text)
    for (at, alphabet), value in zip(found, new, strict=True):
        out[at] = alphabet[value]
    return "".join(out)


def check_digit(digits: str) -> str:
    """The Luhn digit that follows ``digits``."""
    doubled = [int(c) * 2 for c in digits[::-2]]
    return str(-(sum(int(c) for c in digits[-2::-2]) + sum(d - 9 * (d > 9) for d in doubled)) % 10)


def _card(text: str, key: bytes, back: bool) -> str | None:
    digits = re.sub(r"\D", "", text)
    if digits[0] not in "23456" or len(digits) not in range(13, 20) or check_digit(digits[:-1]) != digits[-1]:
        return None
    new = digits[0] + _characters(digits[1:-1], (_DIGITS,), key, "card", back)
    new = iter(new + check_digit(new))
    return re.sub(r"\d", lambda _: next(new), text)


def _phone(text: str, key: bytes, back: bool) -> str | None:
    if sum(c.isdigit() for c in text) not in range(9, 16):
        return None
    # The country code stays.
    code = re.match(r"\+\d{1,3}(?=\D)", text)
    start = code.end() if code else 0
    new = iter(_characters(re.sub(r"\D", "", text[start:]), (_DIGITS,), key, "phone", back))
    return text[:start] + re.sub(r"\d", lambda _: next(new), text[start:])


def _social(text: str, key: bytes, back: bool) -> str | None:
    """Social security numbers: areas 001-899 but 666, no group 00 and no serial 0000."""
    area, group, serial = map(int, text.split("-"))
    if not 1 <= area <= 899 or area == 666 or not group or not serial:
        return None
    area, group, serial = permute([area - 1 - (area > 666), group - 1, serial - 1], [898, 99, 9999], key, "social", back)
    return f"{area + 1 + (area >= 665):03}-{group + 1:02}-{serial + 1:04}"


def _address(text: str, key: bytes, back: bool) -> str | None:
    octets = text.split(".")
    if any(int(o) > 255 or o != str(int(o)) for o in octets):
        return None
    return ".".join(map(str, permute([int(o) for o in octets], [256] * 4, key, "address", back)))


def _read_date(text: str) -> tuple[int, str] | None:
    """A date's day number and the order of its parts; with slashes the month comes first where both orders fit."""
    parts = re.split("[-./]", text)
    orders = ["ymd"] if len(parts[0]) == 4 else ["mdy", "dmy"] if "/" in text else ["dmy", "mdy"]
    for order in orders:
        try:
            ordinal = date(*(int(parts[order.index(c)]) for c in "ymd")).toordinal()
        except ValueError:
            continue
        if _FIRST_DAY <= ordinal <= _LAST_DAY:
            return ordinal, order
    return None


def _date(text: str, key: bytes, back: bool) -> str | None:
    read = _read_date(text)
    if read is None:
        return None
    ordinal, order = read
    mark, widths = re.search("[-./]", text)[0], [len(part) for part in re.split("[-./]", text)]
    while True:  # walk on until the permutation of 271 * 271 numbers gives a day in range that this form can hold
        high, low = permute([*divmod(ordinal - _FIRST_DAY, 271)], [271, 271], key, "date", back)
        ordinal = _FIRST_DAY + high * 271 + low
        if ordinal <= _LAST_DAY:
            day = date.fromordinal(ordinal)
            values = {"y": day.year, "m": day.month, "d": day.day}
            new = mark.join(str(values[c]).zfill(width) for c, width in zip(order, widths, strict=True))
            if len(new) == len(text) and _read_date(new) == (ordinal, order):
                return new


def _email(text: str, key: bytes, back: bool) -> str | None:
    name, ending = text.rsplit(".", 1)
    return f"{_characters(name, (_DIGITS, _UPPER, _LOWER), key, 'email', back)}.{ending}"


def _access_key(text: str, key: bytes, back: bool) -> str | None:
    return text[:4] + _characters(text[4:], (_DIGITS, _UPPER), key, "access key", back)


def _secret(text: str, key: bytes, back: bool) -> str | None:
    return _characters(text, (_DIGITS, _HEX), key, "secret", back)


# Kinds of values in the order they are looked for, what they look like, and their check and permutation.
KINDS: list[tuple[str, str, Callable[[str, bytes, bool], str | None]]] = [
    ("email", r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}(?![A-Za-z0-9])", _email),
    ("access key", r"(?<![A-Za-z0-9])AKIA[0-9A-Z]{16}(?![A-Za-z0-9])", _access_key),
    ("secret", r"(?<=[\"'])[0-9a-f]{32,}(?=[\"'])", _secret),
    ("card", r"(?<![\w.+-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})(?![\w-])", _card),
    ("social", r"(?<![\w.+-])\d{3}-\d{2}-\d{4}(?![\w-])", _social),
    # Slashed dates within a path are part of an address on the web.
    ("date", r"(?<![\w.+-])(?:\d{4}([-.])\d{2}\1\d{2}|\d{1,2}([-.])\d{1,2}\2\d{4}"
             r"|(?<!/)(?:\d{4}/\d{2}/\d{2}|\d{1,2}/\d{1,2}/\d{4})(?!/))(?![\w-]|\.\d)", _date),
    ("phone", r"(?<![\w.+-])(?:\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]?\d{2,4}){1,3}"
              r"|(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4})(?![\w-])", _phone),
    ("address", r"(?<![\w.+-])\d{1,3}(?:\.\d{1,3}){3}(?![\w-]|\.\d)", _address),
]
_PATTERNS = [(kind, re.compile(pattern, re.ASCII), change) for kind, pattern, change in KINDS]


def pseudonymise_text(text: str, key: bytes, back: bool = False) -> tuple[str, list[str]]:
    """The text with every checked value replaced, and the kind of each replaced one.

    Values are found in the text as it came, the first kind of the list wins
    where two overlap, and a replacement is never looked at again.
    """
    found: list[tuple[int, int, str, str]] = []
    for kind, pattern, change in _PATTERNS:
        for match in pattern.finditer(text):
            new = change(match[0], key, back)
            if new is not None and not any(a < match.end() and match.start() < b for a, b, _, _ in found):
                found.append((match.start(), match.end(), new, kind))
    found.sort()
    parts, at = [], 0
    for a, b, new, _ in found:
        parts += [text[at:a], new]
        at = b
    return "".join([*parts, text[at:]]), [kind for *_, kind in found]


def pseudonymised(text: Column, key: str, back: bool = False) -> Column:
    """Struct of the text with pseudonyms and ``kinds``, the kinds of its replaced values in text order."""
    secret = blake2b(key.encode()).digest()

    @F.arrow_udf("struct<text: string, kinds: array<string>>")
    def change(column: pa.Array) -> pa.Array:
        # Every kind holds a digit or an at sign.
        marked = pc.fill_null(pc.match_substring_regex(column, "[0-9@]"), False).to_pylist()
        texts, kinds = column.to_pylist(), [[] for _ in marked]
        for k in (k for k, is_marked in enumerate(marked) if is_marked):
            texts[k], kinds[k] = pseudonymise_text(texts[k], secret, back)
        return pa.StructArray.from_arrays([pa.array(texts, pa.string()), pa.array(kinds, pa.list_(pa.string()))],
                                          ["text", "kinds"])

    return change(text)


def pseudonym_key(spark: SparkSession) -> str:
    return spark.conf.get(KEY_SETTING, OPEN_KEY)


def pseudonymise(documents: DataFrame, key: str) -> DataFrame:
    """``doc_id, text, n_replaced, kinds`` of each row of ``documents (doc_id, text)``.

    ``kinds`` are the distinct kinds of replaced values, sorted. A null text
    stays null and an empty one empty, both with nothing replaced; repeated rows
    give equal results.
    """
    changed = documents.select("doc_id", pseudonymised(F.col("text"), key).alias("new"))
    return changed.select("doc_id", "new.text", F.size("new.kinds").alias("n_replaced"),
                          F.array_sort(F.array_distinct("new.kinds")).alias("kinds"))


def document_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table with pseudonyms for personal data."""
    return pseudonymise(spark.read.parquet(table_path(data_dir, "documents")), pseudonym_key(spark))
