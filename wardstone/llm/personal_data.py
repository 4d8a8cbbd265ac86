"""Personal data, found by expanding anchors.

An Aho-Corasick automaton runs over a text once and stops only at characters
and words without which no personal data can stand: at-signs, plus signs,
digits, schemes and the names of identifiers.  At each stop a small parser
grows the anchor to the left and right as far as an address, number or account
may reach, and then validates it.  The long stretches in between are never
looked at twice.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstone.llm.tables import map_batches
from wardstone.llm.words import slices

KINDS = ["email", "ip", "card", "phone", "url", "account"]
# Names that announce an account or identity number.
ACCOUNT_NAMES = ["account", "acct", "iban", "passport", "routing", "social security", "ssn", "tax id"]

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SCHEME_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+.-")
_SCHEME = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*\Z")
_URL_REST = re.compile(r"[^\s<>\"'|]+")
_ACCOUNT = re.compile(r"(?:[ ]?(?:number|no|nr)\b)?[\s:=#.]{1,3}([A-Z]{0,2}[0-9](?:[ -]?[A-Z0-9]){5,32})(?![A-Za-z0-9])")


def passes_luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _is_byte(digits: str) -> bool:
    digits = digits.lstrip("0")  # there may be thousands
    return len(digits) <= 3 and int(digits or "0") <= 255


def valid_account(text: str) -> bool:
    """At least six digits; what looks like an IBAN must pass its check digits."""
    plain = re.sub("[ -]", "", text)
    if re.fullmatch("[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}", plain):
        return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1
    return sum(c.isdigit() for c in plain) >= 6


def anchors() -> ahocorasick.Automaton:
    """The automaton of all anchors; each match says which parser takes over."""
    automaton = ahocorasick.Automaton()
    automaton.add_word("@", ("email", 1))
    automaton.add_word("+", ("phone", 1))
    automaton.add_word("://", ("url", 3))
    for digit in "0123456789":
        automaton.add_word(digit, ("digit", 1))
    for name in ACCOUNT_NAMES:
        for form in {name, name.upper(), name.capitalize(), name.title()}:
            automaton.add_word(form, ("account", len(form)))
    automaton.make_automaton()
    return automaton


def find_spans(text: str, automaton: ahocorasick.Automaton) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end (exclusive, in code points) of each span; those of one kind never overlap.

    A candidate that fails validation still uses up its characters.
    """
    free = dict.fromkeys(KINDS, 0)  # where the last candidate of each kind ended
    for last, (anchor, length) in automaton.iter(text):
        at = last + 1 - length
        if anchor == "digit":
            if at >= free["ip"]:
                if found := _IP.match(text, at):
                    free["ip"] = found.end()
                    if all(_is_byte(part) for part in found.groups()):
                        yield "ip", at, found.end()
                else:  # the rest of this run of digits can't begin one either
                    end = at + 1
                    while end < len(text) and "0" <= text[end] <= "9":
                        end += 1
                    free["ip"] = end
            if at >= free["card"] and (found := _CARD.match(text, at)):
                free["card"] = found.end()
                digits = re.sub("[ -]", "", found[0]) if found.end() - at < 64 else ""
                if 16 <= len(digits) <= 19 and passes_luhn(digits):
                    yield "card", at, found.end()
        elif anchor == "email":
            start = at
            while start > free["email"] and text[start - 1] in _LOCAL_PART:
                start -= 1
            if start < at and (found := _DOMAIN.match(text, at + 1)):
                free["email"] = found.end()
                yield "email", start, found.end()
        elif anchor == "phone":
            if at >= free["phone"] and (found := _PHONE.match(text, at)):
                free["phone"] = found.end()
                if 8 <= sum("0" <= c <= "9" for c in found[0]) <= 15:
                    yield "phone", at, found.end()
        elif anchor == "url":
            start = at
            while start > free["url"] and text[start - 1] in _SCHEME_PART:
                start -= 1
            scheme = _SCHEME.search(text, start, at)
            rest = _URL_REST.match(text, at + 3)
            if scheme and rest:
                end = at + 3 + len(rest[0].rstrip(".,;:!?)]}"))
                free["url"] = max(end, at + 3)
                if end > at + 3:
                    yield "url", scheme.start(), end
        elif at >= free["account"] and (found := _ACCOUNT.match(text, last + 1)):
            free["account"] = found.end()
            if valid_account(found[1]):
                yield "account", found.start(1), found.end(1)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of each whole text: kind, start and end, ordered by kind (as in ``KINDS``) and start.

    Positions count code points, ends are exclusive.  NULL counts as the empty
    text, which has no spans.
    """
    def find(batches):
        automaton = anchors()
        order = {kind: k for k, kind in enumerate(KINDS)}
        for batch in slices(batches):
            spans = [sorted(find_spans(text or "", automaton), key=lambda s: (order[s[0]], s[1]))
                     for text in batch.column("text").to_pylist()]
            yield {"doc_id": batch.column("doc_id"),
                   "spans": [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in found] for found in spans]}

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), find,
                       "doc_id long, spans array<struct<kind:string,start:long,end:long>>")
