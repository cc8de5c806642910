"""Replacing personal data by surrogates that look alike.

Every entity is replaced by another of its kind and format, chosen by a secret
key: digits by digits, letters by letters of the same case and script, given
names by names of the same gender. The choice is a keyed permutation of all
strings of that format. Equal entities therefore get equal surrogates in every
document, different ones never collide, and no table of entities is needed.

A personal name is found by a known given name or a title before it; the
surname is then replaced in the whole text. Names without either, in small or
capital letters only, or with a given name that is not in the list, stay.
"""

from __future__ import annotations

import hashlib
import re
import secrets
from collections.abc import Callable
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm.given_names import GIVEN_NAMES

ROUNDS = 8

RESULT_SCHEMA = "text string, entities array<struct<start: int, kind: string, surrogate: string>>"

#: Characters are replaced within their class; all others stay.
CLASSES = ("0123456789", "aeiou", "AEIOU", "bcdfghjklmnpqrstvwxyz", "BCDFGHJKLMNPQRSTVWXYZ", "аеиоуыэюя", "АЕИОУЫЭЮЯ",
           "бвгджзклмнпрстфхцчшщ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ", "αεηιουω", "ΑΕΗΙΟΥΩ", "βγδζθκλμνξπρστφχψ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ",
           "àáâãäåæèéêëìíîïòóôõöøœùúûüýÿ", "ÀÁÂÃÄÅÆÈÉÊËÌÍÎÏÒÓÔÕÖØŒÙÚÛÜÝŸ", "çćčďðłñńňřśšßťþźżž", "ÇĆČĎÐŁÑŃŇŘŚŠẞŤÞŹŻŽ",
           "אבגדהוזחטיכלמנסעפצקרשת", "ابتثجحخدذرزسشصضطظعغفقكلمنهوي",
           *("".join(map(chr, range(first, last + 1))) for first, last in (
               (0x3042, 0x3093), (0x30A2, 0x30F3), (0x4E00, 0x9FA5), (0xAC00, 0xD7A3))))  # Hiragana, Katakana, Han, Hangul
#: Titles that a surname follows.
TITLES = ("Mr", "Mrs", "Ms", "Dr", "Herr", "Frau", "Monsieur", "Madame", "Señor", "Señora", "Sr", "Sra")

_CLASS_OF = {c: (kind, i) for kind, letters in enumerate(CLASSES) for i, c in enumerate(letters)}
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_KINDS = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in {
    "email": r"[\w.+%-]{1,64}@[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,}",
    "ip": rf"(?<![\w.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\w|\.\d)",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)|(?<!\w)\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\w)",
    "card": r"(?<!\w)[2-6]\d{3}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\w)",
    "national_id": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b(?<=\d)",
    "access_key": r"\b(?:AKIA|ASIA)[A-Z0-9]{16}\b",
    "secret": r"(?i:\b(?:password|passwd|pwd|secret|token|api[_-]?key)[=:] ?)[^\s,;]{4,}",
}.items()))
_NAME_WORD = r"[^\W\d_a-zа-я]\w*(?:[-'’]\w+)*"
_TITLED = re.compile(rf"\b(?:{'|'.join(TITLES)})\.? (?P<titled>{_NAME_WORD})")
_CAPITALISED = re.compile(r"\b[^\W\d_a-zа-я]\w*")
#: After a given name, perhaps with initials between.
_SURNAME = re.compile(rf"(?: [^\W\d_a-zа-я]\.)* (?P<surname>{_NAME_WORD})")
_NOT_WORD = re.compile(r"\W+")
#: What is kept as it is: prefixes that tell the format, and a mail address's last label.
_FIXED = {"phone": re.compile(r"\+\d{1,3}(?=\D)"), "access_key": re.compile("AKIA|ASIA"), "secret": re.compile(r"\w+(?:-\w+)?[=:] ?"),
          "email": re.compile(r"\.[^.]+$"), "iban": re.compile("^[A-Z]{2}")}


def _number(key: bytes, *parts: object) -> int:
    return int.from_bytes(hashlib.blake2b("\0".join(map(str, parts)).encode("utf-8", "replace"), key=key, digest_size=32).digest(), "big")


def permute(key: bytes, tweak: str, digits: list[int], sizes: list[int]) -> list[int]:
    """Another list of digits, each below its size: a keyed permutation of all such lists.

    Both halves are numbers; in turn, each is moved on by a hash of the other.
    One step on from there, the same moves are taken back. This leads through
    all lists in one circle, so none stays as it is unless it is the only one.
    """
    middle = (len(digits) + 1) // 2
    halves, moduli = [0, 0], [1, 1]
    for i, (digit, size) in enumerate(zip(digits, sizes)):
        half = i >= middle
        halves[half], moduli[half] = halves[half] * size + digit, moduli[half] * size
    for way in (1, -1):
        for r in range(ROUNDS)[::way]:
            own = r % 2
            halves[own] = (halves[own] + way * _number(key, tweak, r, halves[1 - own], moduli)) % moduli[own]
        if way == 1:
            halves[0] = (halves[0] + 1) % moduli[0]
            halves[1] = (halves[1] + (halves[0] == 0)) % moduli[1]
    out = []
    for i in reversed(range(len(digits))):
        half = i >= middle
        halves[half], digit = divmod(halves[half], sizes[i])
        out.append(digit)
    return out[::-1]


def alike(key: bytes, kind: str, entity: str) -> str:
    """A surrogate of the same format; different entities of a format have different ones."""
    fixed = _FIXED[kind].search(entity) if kind in _FIXED else None
    free = [i for i, c in enumerate(entity) if c in _CLASS_OF and not (fixed and fixed.start() <= i < fixed.end())]
    shape = "".join(f"{_CLASS_OF[c][0]}," if c in _CLASS_OF else c for c in entity)
    sizes, new = [len(CLASSES[_CLASS_OF[entity[i]][0]]) for i in free], list(entity)
    tweak = f"{kind} {shape} {fixed[0] if fixed else ''}"
    digits = permute(key, tweak, [_CLASS_OF[entity[i]][1] for i in free], sizes)
    for i, digit in zip(free, digits):
        new[i] = CLASSES[_CLASS_OF[entity[i]][0]][digit]
    return "".join(new)


def address(key: bytes, entity: str) -> str:
    return ".".join(map(str, permute(key, "ip", [int(x) for x in entity.split(".")], [256] * 4)))


@lru_cache(maxsize=4)
def given_names(key: bytes, groups: tuple[tuple[str, ...], ...]) -> dict[str, str]:
    """For each name another of its group; a group is shuffled in a circle, so none stays. Names count in their first group."""
    new: dict[str, str] = {}
    for names in groups:
        circle = sorted({*names} - new.keys(), key=lambda name: _number(key, "given", name))
        new |= zip(circle, circle[1:] + circle[:1]) if len(circle) > 1 else ((name, alike(key, "given_name", name)) for name in circle)
    return new


def replacer(key: str, groups: tuple[tuple[str, ...], ...] = GIVEN_NAMES) -> Callable[[str | None], tuple[str | None, list[tuple[int, str, str]]]]:
    """A function from a text to the text with surrogates, and their places in it."""
    secret = hashlib.blake2b(key.encode(), digest_size=32).digest()
    new_given = given_names(secret, groups)
    triggers = {*TITLES, *new_given}

    def replace(text: str | None) -> tuple[str | None, list[tuple[int, str, str]]]:
        if not text:
            return text, []
        found = [(m.start(), m.end(), m.lastgroup) for m in _KINDS.finditer(text)]
        if not triggers.isdisjoint(_NOT_WORD.split(text)):
            given = [(m.start(), m.end(), "given_name") for m in _CAPITALISED.finditer(text) if m[0] in new_given]
            surnames = {m["titled"] for m in _TITLED.finditer(text)}
            surnames |= {m["surname"] for _, end, _ in given if (m := _SURNAME.match(text, end))}
            surnames -= triggers
            later = [(m.start(), m.end(), "surname") for m in re.finditer(_NAME_WORD, text) if m[0] in surnames]
            found = sorted(found + given + later)
        parts, entities, end, length = [], [], 0, 0
        for start, stop, kind in found:
            if start < end:
                continue
            entity = text[start:stop]
            new = (address(secret, entity) if kind == "ip" else new_given[entity] if kind == "given_name"
                   else alike(secret, kind, entity))
            parts += [text[end:start], new]
            length += start - end
            entities.append((length, kind, new))
            end, length = stop, length + len(new)
        return "".join([*parts, text[end:]]), entities

    return replace


def pseudonymise(docs: DataFrame, key: str | None = None, names: DataFrame | None = None) -> DataFrame:
    """``docs`` with surrogates in ``text``, and the column ``entities`` (start, kind, surrogate).

    Null and empty texts stay as they are. All other columns are kept, but a
    column named ``entities`` is replaced. ``names`` has the given names to
    look for (name, gender, script), in place of ``GIVEN_NAMES``. The same
    ``key`` gives the same surrogates in every run; without one, a random key is
    drawn and forgotten, so nobody can undo the replacement.
    """
    key = key or secrets.token_hex(32)
    groups = GIVEN_NAMES
    if names is not None:
        rows = names.filter("name IS NOT NULL").groupBy("gender", "script").agg(F.sort_array(F.collect_set("name")).alias("names"))
        groups = tuple(tuple(r["names"]) for r in rows.orderBy("gender", "script").collect())

    @F.pandas_udf(RESULT_SCHEMA)
    def replaced(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([*map(replacer(key, groups), texts)], columns=["text", "entities"])

    found = docs.drop("entities").withColumn("text", replaced(F.col("text").cast("string")))
    return found.withColumns({"entities": F.col("text.entities"), "text": F.col("text.text")})


def pseudonymous_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with surrogates for its personal data and secrets."""
    return pseudonymise(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
