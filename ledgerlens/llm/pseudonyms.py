"""Format-preserving pseudonyms for personal data in texts.

A value is read as a number whose digits follow the value's format: decimal
digits of a phone or account number, octets of an address, letters of a
mailbox name, the day of a date.  A keyed Feistel network permutes that
number within its range, so the result has the same format, different values
never collide, and the same value gets the same pseudonym in every document.
"""

from __future__ import annotations

import datetime
import hashlib
import math
import re
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 8
KINDS = ["email", "phone", "address", "account", "date", "secret"]

_FIRST_DAY = datetime.date(1900, 1, 1).toordinal()
_DAYS = datetime.date(2100, 1, 1).toordinal() - _FIRST_DAY
_DIGITS = "0123456789"
_LETTERS = "abcdefghijklmnopqrstuvwxyz"
_HEX = "0123456789abcdef"

_EMAIL = re.compile(r"(?<![\w.+-])([\w.+-]{1,64})(@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24})(?![\w-])")
_SECRET = re.compile(r"(?<![0-9A-Za-z])[0-9A-Fa-f]{32,128}(?![0-9A-Za-z])")
# Account numbers as cards show them, in one piece or in the usual groups, whatever numbers stand next to them.
# Groups that begin like a year are left out here: in a list of years some four would pass the check by chance.
_CARD_LAYOUTS = [
    re.compile(layout + r"(?!\w)")
    for layout in (
        r"[0-9]{13,19}",
        r"(?!19|20)[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{1,4}",
        r"(?!19|20)[0-9]{4}([ -])[0-9]{6}\1[0-9]{4,5}",
        r"(?!19|20)[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}\1[0-9]{1,3}",
    )
]
_CARD_START = re.compile(r"(?<![\w.+])[0-9]{4}(?=[0-9]{9}|[ -][0-9]{4})")
# Everything else that starts with a digit, "+" or "(", tried in this order.  Accounts in other groups must stand alone.
_DATE_OR_ADDRESS = (
    r"(?P<date>(?<![\w.])(?:(?<![0-9]-)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}(?!-[0-9])|(?<![0-9]/)[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}(?!/[0-9])"
    r"|[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}(?!\.[0-9]))(?!(?![Tt][0-9]{2})\w))"  # a time may follow
    r"|(?P<address>(?<![\w.])[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}(?![\w]|\.[0-9]))"
)
_ACCOUNT = r"|(?P<account>(?<![\w.])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}(?!\w|[ .-]?[0-9]))"
_PHONE = (
    r"|(?P<phone>\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?(?:[ .-]?[0-9]{2,4}){2,4}(?!\w)"
    r"|(?<![\w.])\([0-9]{3}\)[ .-]?[0-9]{3}[ .-][0-9]{4}(?!\w)|(?<![\w.])[0-9]{3}[.-][0-9]{3}[.-][0-9]{4}(?!\w)"
    r"|(?<![\w.])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!\w))"
)
_NUMBER = re.compile(_DATE_OR_ADDRESS + _ACCOUNT + _PHONE)
_NOT_ACCOUNT = re.compile(_DATE_OR_ADDRESS + _PHONE)
_HAS_NUMBER = re.compile(r"[0-9][0-9./() -]{6}")


class Permutation:
    """A keyed permutation of mixed-radix digit strings."""

    def __init__(self, key: bytes):
        self.key = hashlib.blake2b(key, digest_size=32).digest()

    def _mix(self, tweak: str, step: int, half: int, modulus: int) -> int:
        size = (modulus.bit_length() + 7) // 8 + 8
        text = f"{tweak}|{step}|{half}".encode()
        stream = b"".join(hashlib.blake2b(text, digest_size=64, key=self.key, salt=bytes([i])).digest() for i in range(-(-size // 64)))
        return int.from_bytes(stream[:size], "big") % modulus

    def digits(self, values: Sequence[int], radices: Sequence[int], tweak: str) -> list[int]:
        """Permute a digit string whose i-th digit is below ``radices[i]``.

        The string is cut in two halves; each round adds a keyed function of
        one half to the other, which any key holder can undo.
        """
        middle = len(values) // 2
        sizes = math.prod(radices[:middle]), math.prod(radices[middle:])
        halves = [_pack(values[:middle], radices[:middle]), _pack(values[middle:], radices[middle:])]
        for step in range(ROUNDS):
            side = step % 2
            halves[side] = (halves[side] + self._mix(tweak, step, halves[1 - side], sizes[side])) % sizes[side]
        return _unpack(halves[0], radices[:middle]) + _unpack(halves[1], radices[middle:])

    def below(self, value: int, limit: int, tweak: str) -> int:
        """Permute the integers below ``limit``: walk through a slightly larger square until back in range."""
        side = math.isqrt(limit - 1) + 1
        while True:
            value = _pack(self.digits(divmod(value, side), [side, side], tweak), [side, side])
            if value < limit:
                return value


def _pack(values: Sequence[int], radices: Sequence[int]) -> int:
    number = 0
    for value, radix in zip(values, radices, strict=True):
        number = number * radix + value
    return number


def _unpack(number: int, radices: Sequence[int]) -> list[int]:
    values = []
    for radix in reversed(radices):
        number, value = divmod(number, radix)
        values.append(value)
    return values[::-1]


def luhn_digit(payload: Sequence[int]) -> int:
    """The check digit that payment card numbers carry last."""
    total = 0
    for place, digit in enumerate(reversed(payload)):
        doubled = digit * 2 if place % 2 == 0 else digit
        total += doubled - 9 if doubled > 9 else doubled
    return -total % 10


def _refill(shape: str, replaced: Sequence[str], allowed: str) -> str:
    """Put new characters where ``shape`` has allowed ones, keeping punctuation and letter case."""
    new = iter(replaced)
    return "".join((next(new).upper() if c.isupper() else next(new)) if c.lower() in allowed else c for c in shape)


def _spell(permutation: Permutation, text: str, alphabets: Sequence[str], tweak: str) -> str:
    """Permute all characters of ``text`` found in an alphabet, each within its own alphabet."""
    pairs = [(a.index(c), a) for c in text.lower() for a in alphabets if c in a]
    if not pairs:
        return text
    kinds = "".join(a[0] for _, a in pairs)
    new = permutation.digits([i for i, _ in pairs], [len(a) for _, a in pairs], f"{tweak}{kinds}")
    return _refill(text, [a[i] for i, (_, a) in zip(new, pairs, strict=True)], "".join(alphabets))


def _email(permutation: Permutation, mailbox: str, domain: str) -> str:
    """A new mailbox name at the same domain; the domain takes part in the key, so it stays one account."""
    ascii_name = mailbox if mailbox.isascii() and any(c.isalnum() for c in mailbox) else _stand_in(mailbox)
    return _spell(permutation, ascii_name, [_LETTERS, _DIGITS], f"email{domain.lower()}") + domain


def _stand_in(mailbox: str) -> str:
    """Letters in place of a mailbox name outside ASCII: a digest long enough not to collide."""
    number = int.from_bytes(hashlib.blake2b(mailbox.lower().encode("utf-8", "replace"), digest_size=10).digest(), "big")
    return "".join(_LETTERS[i] for i in _unpack(number, [26] * 18))


def _account(permutation: Permutation, text: str) -> str | None:
    """Permute all digits but the last, which is the check digit of the others; numbers that fail the check are left alone."""
    digits = [int(c) for c in text if c.isdigit()]
    payload = digits[:-1]
    if luhn_digit(payload) != digits[-1]:
        return None
    new = permutation.digits(payload, [10] * len(payload), f"account{len(digits)}")
    return _refill(text, [str(d) for d in [*new, luhn_digit(new)]], _DIGITS)


def _cards(permutation: Permutation, text: str) -> Iterator[tuple[int, int, str]]:
    """``(start, end, pseudonym)`` of the valid account numbers written as on cards."""
    end = 0
    for start in (m.start() for m in _CARD_START.finditer(text)):
        for layout in _CARD_LAYOUTS if start >= end else []:
            found = layout.match(text, start)
            if found and (new := _account(permutation, found[0])):
                end = found.end()
                yield start, end, new
                break


def _phone(permutation: Permutation, text: str) -> str:
    """Permute a phone number behind its country code."""
    code = re.match(r"\+\d{1,3}(?=\D)|\+\d|", text)[0]
    return code + _spell(permutation, text[len(code) :], [_DIGITS], f"phone{code}")


def _address(permutation: Permutation, text: str) -> str | None:
    """Permute the four octets of a network address; other dotted numbers are left alone."""
    octets = [int(x) for x in text.split(".")]
    if max(octets) > 255:
        return None
    return ".".join(map(str, permutation.digits(octets, [256] * 4, "address")))


def _date(permutation: Permutation, text: str) -> str | None:
    """Permute the days of 1900 to 2099; other dates and impossible ones are left alone.

    Days and months keep their written form, with or without a leading zero.
    """
    parts = re.split("([-./])", text)
    fields, mark = parts[::2], parts[1]
    short = [f for f in fields if len(f) < 4]
    for order in {"-": ["ymd"], ".": ["dmy"], "/": ["dmy", "mdy"]}[mark]:
        values = dict(zip(order, map(int, fields), strict=True))
        try:
            day = datetime.date(values["y"], values["m"], values["d"]).toordinal() - _FIRST_DAY
        except ValueError:
            continue
        if 0 <= day < _DAYS:
            new = datetime.date.fromordinal(_FIRST_DAY + permutation.below(day, _DAYS, "date"))
            named = {"y": new.year, "m": new.month, "d": new.day}
            padded = [f[0] == "0" or all(len(x) == 2 for x in short) for f in fields]
            return mark.join(f"{named[name]:02}" if pad else str(named[name]) for name, pad in zip(order, padded, strict=True))
    return None


_RULES: dict[str, Callable[[Permutation, str], str | None]] = {"date": _date, "address": _address, "account": _account, "phone": _phone}


def pseudonymise(permutation: Permutation, text: str) -> tuple[str, dict[str, int]]:
    """The text with personal data replaced, and how many values of each kind were."""
    counts = dict.fromkeys(KINDS, 0)

    def email(match: re.Match) -> str:
        counts["email"] += 1
        return _email(permutation, match[1], match[2])

    def secret(match: re.Match) -> str:
        counts["secret"] += 1
        return _spell(permutation, match[0], [_HEX], "secret")

    def number(match: re.Match) -> str:
        new = _RULES[match.lastgroup](permutation, match[0])
        counts[match.lastgroup] += new is not None
        if new is None and match.lastgroup == "account":  # dates and phone numbers may stand in it
            return _NOT_ACCOUNT.sub(number, match[0])
        return match[0] if new is None else new

    if "@" in text:
        text = _EMAIL.sub(email, text)
    if _HAS_NUMBER.search(text):
        parts, done = [], 0
        for start, end, new in _cards(permutation, text):
            parts += [_NUMBER.sub(number, text[done:start]), new]
            counts["account"] += 1
            done = end
        text = "".join([*parts, _NUMBER.sub(number, text[done:])])
    return _SECRET.sub(secret, text), counts


def with_pseudonyms(text: Column, key: bytes) -> Column:
    """``struct<text, counts...>``: each text with e-mail, phone, network and account numbers, dates and secrets replaced.

    ``key`` decides the pseudonyms: the same key links the same values across
    documents and runs; without it they cannot be undone.  NULL stays NULL
    with zero counts.
    """
    fields = ", ".join(f"{kind}: int" for kind in KINDS)

    def replace(texts: pd.Series) -> pd.DataFrame:
        permutation = Permutation(key)
        rows = [pseudonymise(permutation, t) if t else (t, dict.fromkeys(KINDS, 0)) for t in texts]
        table = pd.DataFrame([counts for _, counts in rows], columns=KINDS).astype("int32")
        table.insert(0, "text", pd.Series([t for t, _ in rows], dtype=object))
        return table

    return F.pandas_udf(replace, f"struct<text: string, {fields}>")(text)
