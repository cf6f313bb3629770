"""Personal data in texts, found by anchors that local parsers expand.

One Aho-Corasick pass over a text finds anchors: at-signs, address schemes, plus signs,
digits and words that announce an account or a secret.  A small parser per kind then
reads left and right of the anchor to the boundaries of the address or number, and
validates it.  Spans of one kind never overlap and are taken from left to right; a
candidate that fails validation is passed over as a whole.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "account")
#: Words that announce an account number, an identity number or a secret.
CUES = ("account", "iban", "passport", "ssn", "social security", "customer id", "user id", "password", "passwd",
        "token", "api key", "api_key", "secret")
ASCII_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}
SPANS = "array<struct<kind:string,start:int,end:int>>"

LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]+")
LOGIN = re.compile(r"://[^\s/@:]+(?::[^\s/@]*)?@[A-Za-z0-9.-]+")
NAMED = re.compile(r"(?: ?(?i:no\.?|number))? ?[=:#]? ?[\"']?([A-Za-z0-9-]{8,})")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16}(?![A-Za-z0-9])")

#: What a parser gets is a text, the anchor's place and the end of the last span of its kind.  It
#: returns the span or None, and the place from which the kind is searched on.
Parser = Callable[[str, int, int], tuple[tuple[int, int] | None, int]]


def luhn(digits: str) -> bool:
    """Whether a number passes the check-digit test of payment cards."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _email(text: str, at: int, done: int) -> tuple[tuple[int, int] | None, int]:
    start = at
    while start > done and text[start - 1] in LOCAL_PART:
        start -= 1
    domain = DOMAIN.match(text, at + 1)
    return ((start, domain.end()), domain.end()) if domain and start < at else (None, done)


def _ip(text: str, at: int, done: int) -> tuple[tuple[int, int] | None, int]:
    found = IP.match(text, at)
    if not found:
        return None, DIGITS.match(text, at).end()
    valid = all(len(part) < 4 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in found[0].split(".")))
    return found.span() if valid else None, found.end()


def _card(text: str, at: int, done: int) -> tuple[tuple[int, int] | None, int]:
    found = CARD.match(text, at)
    if not found:
        return None, at + 1
    digits = found[0].replace(" ", "").replace("-", "")
    return found.span() if 16 <= len(digits) <= 19 and luhn(digits) else None, found.end()


def _phone(text: str, at: int, done: int) -> tuple[tuple[int, int] | None, int]:
    found = PHONE.match(text, at)
    if not found:
        return None, done
    return found.span() if 8 <= sum(map(len, DIGITS.findall(found[0]))) <= 15 else None, found.end()


def _login(text: str, at: int, done: int) -> tuple[tuple[int, int] | None, int]:
    """A web address with a user name in it, scheme included."""
    found = LOGIN.match(text, at)
    if not found:
        return None, done
    while at > done and text[at - 1].isascii() and text[at - 1].isalpha():
        at -= 1
    return (at, found.end()), found.end()


def _account(text: str, at: int, done: int) -> tuple[tuple[int, int] | None, int]:
    """The identifier after a cue (``at`` is the cue's end); it must hold four digits."""
    found = NAMED.match(text, at)
    if not found or len(re.findall("[0-9]", found[1])) < 4:
        return None, done
    return found.span(1), found.end()


def _access_key(text: str, at: int, done: int) -> tuple[tuple[int, int] | None, int]:
    found = ACCESS_KEY.match(text, at)
    return (found.span(), found.end()) if found else (None, done)


def _anchors() -> ahocorasick.Automaton:
    """Anchors in lower case, each with its kinds and parsers and how far before its last character parsing starts."""
    found = ahocorasick.Automaton()
    for digit in "0123456789":
        found.add_word(digit, (0, (("ip", _ip), ("card", _card))))
    found.add_word("@", (0, (("email", _email),)))
    found.add_word("+", (0, (("phone", _phone),)))
    found.add_word("://", (2, (("login", _login),)))
    found.add_word("akia", (3, (("account", _access_key),)))
    for cue in CUES:
        found.add_word(cue, (-1, (("account", _account),)))
    found.make_automaton()
    return found


ANCHORS = _anchors()


def personal_data(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the personal data in a text, by kind, then place; null has none."""
    done, found = dict.fromkeys(KINDS, 0), {kind: [] for kind in KINDS}
    searched = (text or "").lower()
    if len(searched) != len(text or ""):  # some letters are longer in lower case, which would move places
        searched = text.translate(ASCII_LOWER)
    for last, (back, parsers) in ANCHORS.iter(searched):
        for kind, parse in parsers:
            if last - back >= done[kind]:
                span, done[kind] = parse(text, last - back, done[kind])
                if span:
                    found[kind].append((kind, *span))
    return [span for kind in KINDS for span in found[kind]]


def personal_spans(text: Column) -> Column:
    """The personal data of a text column as an array of (kind, start, end), in code points.

    Null and empty texts have none; repeated rows and those of empty tables need no care."""
    def search(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in personal_data(t)] for t in texts])

    return F.pandas_udf(search, SPANS)(text)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the number of spans per kind and the spans themselves."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = docs.select("doc_id", personal_spans(F.col("text")).alias("found"))

    def named(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *[F.size(F.array_remove(F.transform("found", lambda s: s["kind"] == kind), False)).cast("long")
                    .alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(named(F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))), 256).alias("base_sha256"),
        named(F.col("found")).alias("spans"))
