"""Personal data in text: plain and disguised e-mail addresses, IPs, cards and phones.

Plain identifiers are matched in the text itself. A second pass normalises
disguises (look-alike characters, spelled-out digits, "at" and "dot" written as
words), remembers for every normalised character the source characters it stands
for, detects identifiers in the normalised text and maps their spans back.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitflow.llm.common import count_kind, filled, joined_spans
from admitflow.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")

# Letters of other scripts that look like Latin ones.
LOOKALIKES = dict(zip("аеорсухіјѕԁһмткɡοαν", "aeopcyxijsdhmtkgoav", strict=True)) | dict(
    zip("АВЕКМНОРСТХІЈЅΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEKMHOPCTXIJSABEZHIKMNOPTYX", strict=True)
)
INVISIBLE = "​‌‍⁠﻿­"
DIGIT_WORDS = {
    "zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4",
    "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9",
}

# Full-width forms, digits of other scripts, look-alikes and invisible characters.
ODD_CHARACTER = re.compile(
    "[！-～٠-٩۰-۹०-९\U0001d7ce-\U0001d7ff"
    + "".join(LOOKALIKES)
    + INVISIBLE
    + "]"
)
_WORD = "|".join(DIGIT_WORDS)
SPELLED = re.compile(rf"\b(?:plus[ -]+)?(?:{_WORD})(?:[ ,-]+(?:{_WORD})){{6,}}\b", re.IGNORECASE)
SPELLED_PART = re.compile(rf"(?:plus|{_WORD})[ ,-]*", re.IGNORECASE)
_MARKED_AT = r"\s{0,3}[\[({<]\s?at\s?[\])}>]\s{0,3}"
_BARE_AT = r"\s{0,3}(?<=\s)at(?=\s)\s{0,3}"
_DOT = r"(?:\s{0,3}(?:[\[({<]\s?dot\s?[\])}>]|(?<=\s)dot(?=\s))\s{0,3})"
# Endings of domains that are no English words. After a bare "at", only these or a spelled
# "dot" tell an address from a sentence ("grew at 3.5", "met at noon.Then").
ENDINGS = (
    "com org net edu gov mil int info biz dev app io eu uk de fr es pt nl pl cz sk hu ro bg gr"
    " ch se dk fi ie lt lv ee hr si rs ua ru tr il jp cn kr tw hk sg th vn ph nz au ca mx br ar cl pe za ng ke eg"
).split()
_LABEL = r"[A-Za-z0-9-]+"
_NEXT_LABEL = rf"(?:(?:{_DOT}|\.){_LABEL})"
SAID_ADDRESS = re.compile(
    rf"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+(?:{_DOT}[A-Za-z0-9_%+-]+)?"
    rf"(?:(?:{_MARKED_AT}|\s?@\s?){_LABEL}{_NEXT_LABEL}+"
    rf"|{_BARE_AT}{_LABEL}{_NEXT_LABEL}*(?:{_DOT}[A-Za-z]{{2,}}|\.(?:{'|'.join(ENDINGS)}))(?![A-Za-z0-9-]))",
    re.IGNORECASE,
)
# What every said address holds from its "at" on; quicker to look for.
SAID_DOMAIN = re.compile(
    rf"(?:@|(?<=\s)at(?=\s)|[\[({{<]\s?at\s?[\])}}>])\s{{0,3}}[A-Za-z0-9-]+(?:{_DOT}|\.)[A-Za-z0-9-]",
    re.IGNORECASE,
)
SAID_PART = re.compile(rf"(?P<at>{_MARKED_AT}|{_BARE_AT}|\s?@\s?)|(?P<dot>{_DOT})", re.IGNORECASE)


def passes_luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def email_spans(text: str) -> Iterator[tuple[int, int]]:
    position = 0
    while (at := text.find("@", position)) >= 0:
        start = at
        while start > position and text[start - 1] in LOCAL_PART:
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            yield start, found.end()
        position = found.end() if found else at + 1


def number_spans(text: str) -> Iterator[tuple[str, int, int]]:
    for found in ADDRESS.finditer(text):
        parts = [part.lstrip("0") for part in found.groups()]
        if all(len(part) < 4 and int(part or 0) <= 255 for part in parts):
            yield "ip", *found.span()
    for found in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", found[0])
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            yield "card", *found.span()
    if "+" in text:
        for found in PHONE.finditer(text):
            if 10 <= len(NOT_DIGIT.sub("", found[0])) <= 15:
                yield "phone", *found.span()


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind's index, end) of undisguised identifiers, in order."""
    spans = [(start, 0, end) for start, end in email_spans(text)]
    if DIGIT.search(text):
        spans += [(start, KINDS.index(kind), end) for kind, start, end in number_spans(text)]
    return sorted(spans)


def disguises(text: str) -> list[tuple[int, int, str]]:
    """(start, end, replacement) of disguised pieces, in order and without overlap."""
    found = []
    lowered = text.lower()
    if SAID_DOMAIN.search(text):
        for said in SAID_ADDRESS.finditer(text):
            found += [
                (part.start(), part.end(), "@" if part["at"] else ".")
                for part in SAID_PART.finditer(text, *said.span())
                if part[0] != "@"
            ]
    if any(word in lowered for word in DIGIT_WORDS):
        for run in SPELLED.finditer(text):
            for part in SPELLED_PART.finditer(text, *run.span()):
                word = part[0].rstrip(" ,-").lower()
                end = part.end() if part.end() < run.end() else part.start() + len(word)
                found.append((part.start(), end, DIGIT_WORDS.get(word, "+")))
    if not text.isascii():
        for odd in ODD_CHARACTER.finditer(text):
            plain = "" if odd[0] in INVISIBLE else LOOKALIKES.get(odd[0])
            plain = unicodedata.normalize("NFKC", odd[0]) if plain is None else plain
            plain = str(unicodedata.digit(plain)) if plain.isdigit() else plain
            found.append((*odd.span(), plain))
    kept, end = [], 0
    for piece in sorted(found):
        if piece[0] >= end:
            kept.append(piece)
            end = piece[1]
    return kept


def disguised_spans(text: str) -> list[tuple[int, int, int]]:
    """Source spans of identifiers that hold at least one disguised piece."""
    pieces = disguises(text)
    if not pieces:
        return []
    output: list[str] = []
    starts: list[int] = []
    ends: list[int] = []
    changed: list[int] = [0]
    position = 0
    # A window of plain text around each piece is enough: identifiers have no
    # longer undisguised part that matters, and far text is checked already.
    for start, end, plain in [*pieces, (len(text), len(text), "")]:
        output.append(text[position:start] + plain)
        starts += [*range(position, start), *[start] * len(plain)]
        ends += [*range(position + 1, start + 1), *[end] * len(plain)]
        changed += [changed[-1]] * (start - position)
        changed += [changed[-1] + 1 + n for n in range(len(plain))]
        if not plain and changed:
            changed[-1] += 1
        position = end
    spans = []
    for start, kind, end in plain_spans("".join(output)):
        if changed[end] > changed[start]:
            spans.append((starts[start], kind, ends[end - 1]))
    return spans


def text_spans(text: str) -> list[dict]:
    plain = plain_spans(text)
    taken = sorted((start, end) for start, _, end in plain)
    found = [(*span, False) for span in plain]
    for start, kind, end in disguised_spans(text):
        if not any(other <= start and end <= other_end for other, other_end in taken):
            found.append((start, kind, end, True))
    return [
        {"kind": KINDS[kind], "start": start, "end": end, "disguised": disguised}
        for start, kind, end, disguised in sorted(found)
    ]


def find_personal_data(df: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row, the id and `found`: kind, start, end (code points) and whether disguised.

    A null text counts as empty and gets an empty list; repeated rows and null
    ids are kept as they come; other columns are left out.
    """
    rows = df.select(F.col(id_column).alias("id"), filled(F.col(text_column)).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in filter(len, batches):
            yield pd.DataFrame({"id": batch["id"], "found": [text_spans(t) for t in batch["text"]]})

    spans = "array<struct<kind:string,start:int,end:int,disguised:boolean>>"
    found = rows.mapInPandas(search, f"id {id_type}, found {spans}")
    return found.withColumnRenamed("id", id_column)


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the plain spans, all spans."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    plain = F.filter("found", lambda s: ~s["disguised"])
    counts = [count_kind("plain", kind).alias(f"n_{kind}") for kind in KINDS]
    return found.withColumn("plain", plain).select(
        "doc_id",
        *counts,
        F.sha2(joined_spans(F.col("plain")), 256).alias("base_sha256"),
        joined_spans(F.col("found")).alias("spans"),
        (F.size("found") - F.size("plain")).cast("long").alias("n_disguised"),
    )
