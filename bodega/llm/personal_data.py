"""Find personal data in texts: anchors by one automaton, boundaries by small parsers.

An Aho-Corasick automaton passes once over each text and stops at anchors: at-signs, plus
signs, digits, address schemes and cues such as ``IBAN``. From each anchor the parser of
its kind expands to the boundaries of the item and checks it. No parser goes back on a
choice, so a text is read about once whatever it holds.

``email``, ``ip``, ``card`` and ``phone`` are found wherever they stand. ``masked_email`` (an
at-sign written out or escaped), ``login`` (user and password in an address), ``iban``,
``national_id``, ``account`` and ``dialled`` (a number after a telephone scheme) need their
cue, and leave out what overlaps an item of the first four kinds.
"""

from __future__ import annotations

import re
from bisect import bisect
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bodega.llm.slices import over_slices

PLAIN_KINDS = ("email", "ip", "card", "phone")
CUED_KINDS = ("masked_email", "login", "iban", "national_id", "account", "dialled")
KINDS = PLAIN_KINDS + CUED_KINDS

# Cues by the parser that they call; each is found in lower case, upper case and capitalised.
CUES = {
    "masked_email": ["%40", "(at)", "[at]", "{at}", " at "],
    "login": ["://"],
    "iban": ["iban"],
    "national_id": ["ssn", "social security number", "social security no"],
    "account": ["account number", "account no", "account", "acct", "kontonummer", "número de cuenta", "numéro de compte"],
    "dialled": ["tel:", "callto:", "sms:"],
}
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
ADDRESS = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
DIGIT_GROUPS = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
MASKED_DOMAIN = re.compile(r" ?[A-Za-z0-9-]++(?:(?:\.| ?[(\[{]dot[)\]}] ?| dot )[A-Za-z0-9-]++)++", re.IGNORECASE)
USER = re.compile(r"[^\s/@:?#]++(?::[^\s/@]*+)?+(?=@)")
IBAN = re.compile(r"[^A-Za-z0-9\n]{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9])")
NATIONAL_ID = re.compile(r"[^0-9\n]{0,5}((?!000|666|9)[0-9]{3}[ -]?(?!00)[0-9]{2}[ -]?(?!0000)[0-9]{4})(?![0-9])")
ACCOUNT = re.compile(r"(?:[ .:#=]|is|nr|no){0,6}([0-9](?:[ -]?[0-9]){5,19})(?![0-9])", re.IGNORECASE)
DIALLED = re.compile(r"([0-9(][ ().0-9-]*[0-9])")

Span = tuple[int, int]


@cache
def anchors() -> ahocorasick.Automaton:
    """Anchors with the parser they call and their length."""
    found = ahocorasick.Automaton()
    for mark, kind in (("@", "email"), ("+", "phone"), *((d, "digits") for d in "0123456789")):
        found.add_word(mark, (kind, 1))
    for kind, cues in CUES.items():
        for cue in cues:
            for form in (cue, cue.upper(), cue.capitalize()):
                found.add_word(form, (kind, len(form)))
    found.make_automaton()
    return found


def digits_in(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    """Whether a card number's last digit checks."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """Whether an international account number's check digits are right."""
    compact = iban.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def local_part(text: str, end: int, least: int) -> int:
    """Where the local part of an address that stops before ``end`` begins."""
    begin = end
    while begin > least and text[begin - 1] in LOCAL:
        begin -= 1
    return begin


def _cued(text: str, kind: str, begin: int, end: int) -> Span | None:
    """The item that the cue from ``begin`` to ``end`` announces, if it is valid."""
    if kind == "masked_email":
        stop = begin - (text[begin - 1 : begin] == " ")
        start, domain = local_part(text, stop, 0 if text[begin] != " " else max(0, stop - 64)), MASKED_DOMAIN.match(text, end)
        # A plain " at " between two words is prose unless the dot is written out too.
        if not domain or start == stop or (text[begin] == " " and "." in domain[0]):
            return None
        return start, domain.end()
    if kind == "login":
        user = USER.match(text, end)
        return user and user.span()
    found = {"iban": IBAN, "national_id": NATIONAL_ID, "account": ACCOUNT, "dialled": DIALLED}[kind].match(text, end)
    if not found or (kind == "iban" and not passes_mod_97(found[1])):
        return None
    if kind == "dialled" and not 7 <= len(digits_in(found[1])) <= 15:
        return None
    return found.span(1)


def find_personal_data(text: str) -> dict[str, list[Span]]:
    """Start and end of every item in ``text`` by kind, in order."""
    found: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    done = dict.fromkeys(PLAIN_KINDS, 0)  # where the search for each kind goes on
    cues, last_digit = [], -2
    for at, (anchor, length) in anchors().iter(text):
        if anchor == "digits":
            if at != last_digit + 1:  # the first digit of a number
                if at >= done["ip"] and (m := ADDRESS.match(text, at)):
                    done["ip"] = m.end()
                    if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m[0].split("."))):
                        found["ip"].append(m.span())
                if at >= done["card"]:
                    m = DIGIT_GROUPS.match(text, at)
                    done["card"] = m.end()
                    if m.end() - at >= 16 and 16 <= len(digits := digits_in(m[0])) <= 19 and passes_luhn(digits):
                        found["card"].append(m.span())
            last_digit = at
        elif anchor == "email":
            begin, domain = local_part(text, at, done["email"]), DOMAIN.match(text, at + 1)
            if domain and begin < at:
                done["email"] = domain.end()
                found["email"].append((begin, domain.end()))
        elif anchor == "phone":
            if at >= done["phone"] and (m := PHONE.match(text, at)):
                done["phone"] = m.end()
                if 8 <= len(digits_in(m[0])) <= 15:
                    found["phone"].append(m.span())
        else:
            cues.append((anchor, at + 1 - length, at + 1))
    if cues:
        plain = sorted(span for kind in PLAIN_KINDS for span in found[kind])
        reach = [0]  # how far the items so far reach
        for _, end in plain:
            reach.append(max(reach[-1], end))
        starts = [begin for begin, _ in plain]
        for kind, begin, end in cues:
            span = _cued(text, kind, begin, end)
            if span and reach[bisect(starts, span[1] - 1)] <= span[0]:
                found[kind].append(span)
        for kind in CUED_KINDS:
            found[kind] = sorted(set(found[kind]))
    return found


def _spans(texts: list[str]) -> pd.DataFrame:
    rows = []
    for text in texts:
        spans = [(kind, *span) for kind, found in find_personal_data(text).items() for span in found]
        rows.append([[s[i] for s in spans] for i in range(3)])
    return pd.DataFrame(rows, columns=["kinds", "starts", "ends"])


def scan_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``personal``: the personal data of every text.

    The struct holds ``kinds``, ``starts`` and ``ends`` (code points, end exclusive), by kind as
    in ``KINDS`` and then by start. Only ``text`` is read. Null and empty texts hold none. An
    existing column ``personal`` is replaced; repeated rows get equal results.
    """
    schema = "kinds array<string>, starts array<int>, ends array<int>"
    return docs.withColumn("personal", over_slices(_spans, schema, F.col("text")))
