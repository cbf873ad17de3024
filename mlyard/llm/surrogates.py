"""Personal data replaced by stand-ins of the same type, script and format."""

from __future__ import annotations

import hmac
import re
import secrets
import string
from collections.abc import Callable, Iterator
from heapq import merge
from ipaddress import IPv4Address, IPv6Address, ip_address
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mlyard.llm.common import stored, table

#: Titles that stand before a name, and the gender they tell.
TITLES = {
    "Mr": "m", "Mrs": "f", "Ms": "f", "Miss": "f", "Dr": "", "Prof": "",
    "Herr": "m", "Herrn": "m", "Frau": "f",
    "M.": "m", "Monsieur": "m", "Mme": "f", "Madame": "f", "Mlle": "f",
    "Sr": "m", "Sra": "f", "Srta": "f", "Señor": "m", "Señora": "f", "Dra": "f",
    "г-н": "m", "г-жа": "f",
}

#: Usual endings of women's first names, for titles that tell no gender.
FEMININE = ("a", "ne", "ie", "ce", "te", "а", "я")

#: One part of a name, such as O'Neill or Müller-Lüdenscheidt.
PART = r"[A-ZÀ-ÖØ-ÞЀ-Я][^\W\d_]*+(?:['’-][A-ZÀ-ÖØ-ÞЀ-Я][^\W\d_]*+)*+"
CAPITALISED = re.compile(rf"(?<!\w){PART}")
TITLE = rf"(?:{'|'.join(map(re.escape, sorted(TITLES, key=len, reverse=True)))})\b\.?"

#: What counts as personal data; the first kind that matches at a place wins.
ENTITIES = re.compile(
    r"(?P<email>(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)"
    r"|(?<!\w)(?:(?P<ip>(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d))"
    r"|(?P<ipv6>(?<!:)[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){1,6}:[0-9A-Fa-f]{1,4}(?!\w))"
    r"|(?P<iban>[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w))"
    r"|(?P<card>(?<![\w.])(?:\d{4}[ -]?){3}\d{1,4}(?!\w))"
    r"|(?P<ssn>(?<!-)\d{3}-\d{2}-\d{4}(?!\w|-\d))"
    r"|(?P<phone>(?<!\w)\+(?=(?:[ .()-]*\d){7})\d{1,3}(?:[ .-]?\(?\d{1,4}\)?){2,5}(?!\w)|(?<!\w)\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?!\w))"
    rf"|(?P<titles>(?:{TITLE} )+)(?P<name>(?:[A-ZÀ-ÖØ-ÞЀ-Я]\. ?)*+{PART}(?: (?:(?:von|van|der|den|de|la|del|du|di) )*+{PART}){{0,2}}))"
)

#: The first character of an entity: a digit, maybe after a plus or bracket, the country of an account number
#: or the initial of a title. E-mail and IPv6 addresses begin with a run of usual characters before these signs.
INITIALS = "".join(sorted({title[0] for title in TITLES}))
BEGINNING = re.compile(rf"[\d+(A-Z{INITIALS}](?<!\w.)(?:(?<=[\d{INITIALS}])|(?=[A-Z]?\d))")
RUNS = {"@": f"{string.ascii_letters}{string.digits}._%+-", ":": string.hexdigits}

WORD = re.compile(r"\w+")

#: The country codes of telephone numbers; none is the start of another.
COUNTRY = re.compile(r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}")

#: The syllables of the shortest made-up surnames and e-mail addresses.
SHORTEST = 6

#: First names by script and gender, and the syllables of surnames.
FIRST = {
    ("latin", "m"): ["Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Hugo", "Ivan"],
    ("latin", "f"): ["Anna", "Berta", "Clara", "Diana", "Emma", "Frida", "Greta", "Irma"],
    ("cyrillic", "m"): ["Антон", "Борис", "Виктор", "Глеб"],
    ("cyrillic", "f"): ["Анна", "Вера", "Дарья", "Елена"],
}
SYLLABLES = {
    "latin": [a + b for a in "bdfgklmnprstvz" for b in "aeiou"],
    "cyrillic": [a + b for a in "бвгдклмнпрст" for b in "аеиоу"],
}


def _number(key: bytes, *parts: object) -> int:
    return int.from_bytes(hmac.digest(key, "\x1f".join(map(str, parts)).encode("utf-8", "replace"), "sha256"), "big")


def permuted(digits: str, key: bytes, kind: str) -> str:
    """A keyed one-to-one map of the digit strings of one length, so that no two meet."""
    if len(digits) < 2:
        return digits
    half = len(digits) // 2
    a, b = digits[:half], digits[half:]
    for turn in range(6):
        a, b = b, f"{(int(a) + _number(key, kind, turn, len(digits), b)) % 10 ** len(a):0{len(a)}d}"
    return a + b


def scrambled(number: int, bits: int, key: bytes, kind: str) -> int:
    """A keyed one-to-one map of the numbers of so many bits."""
    half = bits // 2
    a, b = divmod(number, 1 << half)
    for turn in range(6):
        a, b = b, (a + _number(key, kind, turn, b)) % (1 << half)
    return a << half | b


def remainder(account: str) -> int:
    """An international account number modulo 97, which is 1 if its check digits are right."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97


class Mention(NamedTuple):
    """One place in a text that holds personal data."""

    start: int
    end: int
    kind: str
    value: str
    titles: str | None = None


def _confirmed(kind: str, value: str) -> str:
    """The part of ``value`` that is surely of its kind, maybe none."""
    if kind == "ipv6":
        try:
            return value if ip_address(value) and re.search(r"\d", value) else ""
        except ValueError:
            return ""
    while kind == "iban" and value and remainder(value.replace(" ", "")) != 1:
        value = value.rpartition(" ")[0]  # a word in capitals may follow the number
    return value


def _run_starts(text: str, sign: str, run: str) -> Iterator[int]:
    """Where the characters of ``run`` before each ``sign`` begin."""
    at = 0
    while (end := text.find(sign, at)) >= 0:
        yield at + len(text[at:end].rstrip(run))
        at = end + 1


def beginnings(text: str) -> Iterator[int]:
    """The places in order where an entity can begin, so that ``ENTITIES`` need not be tried at every character."""
    return merge((m.start() for m in BEGINNING.finditer(text)), *(_run_starts(text, *x) for x in RUNS.items()))


def mentions(text: str | None) -> tuple[list[Mention], dict[str, str]]:
    """The personal data of a text in order, and the role of each part of the names in it.

    A name is found after a title. Each of its parts is then found anywhere in
    the text, if it begins with a capital. Roles are ``surname``, ``given m`` and ``given f``.
    """
    text, found, at = text or "", [], 0
    for place in beginnings(text):
        if place < at or not (m := ENTITIES.match(text, place)):
            continue
        start, end = m.span(m.lastgroup)
        value = _confirmed(m.lastgroup, text[start:end])
        at = start + len(value) if value else WORD.match(text, start).end()
        if value:
            found.append(Mention(start, at, m.lastgroup, value, m["titles"]))
    roles: dict[str, str] = {}
    named = [([w for w in CAPITALISED.findall(x.value) if len(w) > 1], x.titles) for x in found if x.kind == "name"]
    for parts, titles in sorted(named, key=lambda x: (len(x[0]) < 2, not _gender(x[1]))):  # what tells most comes first
        for part in parts[:-1]:
            roles.setdefault(part.casefold(), "given " + (_gender(titles) or ("f" if part.casefold().endswith(FEMININE) else "m")))
        for part in parts[-1:]:
            roles.setdefault(part.casefold(), "surname")
    if not roles:
        return found, roles
    bare, at = [], 0
    for x in [*found, Mention(len(text), len(text), "", "")]:
        for m in CAPITALISED.finditer(text, at, x.start):
            if m.group().casefold() in roles:
                bare.append(Mention(*m.span(), "name", m.group()))
        at = x.end
    return sorted(found + bare), roles


def _gender(titles: str) -> str:
    """The gender that the titles before a name tell, or nothing."""
    return next((g for t in titles.split() if (g := TITLES.get(t) or TITLES.get(t.rstrip(".")))), "")


def canonical(kind: str, value: str) -> str:
    """What all mentions of one entity have in common."""
    if kind in ("ip", "ipv6"):
        return str(int(ip_address(value)))
    return re.sub(r"\D", "", value) if kind in ("card", "phone", "ssn", "iban") else value.casefold()


def made_up(kind: str, value: str, key: bytes, length: int) -> str:
    """The stand-in of an e-mail address or a part of a name, of ``length`` syllables."""
    script = "cyrillic" if re.search(r"[Ѐ-ӿ]", value) else "latin"
    number, made = _number(key, kind, value), ""
    for _ in range(length if kind in ("email", "surname") else length - SHORTEST):
        number, at = divmod(number, len(SYLLABLES[script]))
        made += SYLLABLES[script][at]
    if kind == "email":
        return f"{made}@mail.example"
    if kind == "surname":
        return made.capitalize()
    names = FIRST[script, kind[-1]]
    return names[number % len(names)] + made


def stand_in(kind: str, value: str, roles: dict[str, str], key: bytes, length: int) -> str:
    """The replacement of one mention. ``length`` sets how long the made-up names are."""
    same = canonical(kind, value)
    if kind == "ip":
        return str(IPv4Address(scrambled(int(same), 32, key, kind)))
    if kind == "ipv6":
        return str(IPv6Address(scrambled(int(same), 128, key, kind)))
    if kind == "email":
        return made_up(kind, same, key, length)
    if kind == "name":

        def part(m: re.Match) -> str:
            if m.group().casefold() not in roles:
                return chr(ord("А" if m.group() >= "Ѐ" else "A") + _number(key, "initial", m.group()) % 26)
            made = made_up(roles[m.group().casefold()], m.group().casefold(), key, length)
            return made.upper() if len(m.group()) > 1 and m.group().isupper() else made

        return CAPITALISED.sub(part, value)
    keep = {"card": 1, "iban": 2, "ssn": 0}.get(kind, COUNTRY.match(same).end() if value.startswith("+") else 0)
    digits = iter(same[:keep] + permuted(same[keep:], key, kind))
    made = re.sub(r"\d", lambda _: next(digits), value)
    if kind == "iban":  # right check digits for the new number
        check = 98 - remainder(made[:2] + "00" + made[4:].replace(" ", ""))
        made = f"{made[:2]}{check:02d}{made[4:]}"
    return made


def entities(text: str | None) -> list[tuple[str, str]]:
    """Kind and value of each mention of personal data in a text."""
    return [(x.kind, x.value) for x in mentions(text)[0]]


def replaced(text: str | None, key: bytes, length: int) -> tuple[str | None, int]:
    """The text with every entity replaced, and how many were; a null text stays null."""
    found, roles = mentions(text)
    parts, at = [], 0
    for x in found:
        parts += [text[at : x.start], stand_in(x.kind, x.value, roles, key, length)]
        at = x.end
    return "".join([*parts, text[at:]]) if found else text, len(found)


def _made_up(key: bytes, length: int) -> Callable[..., Column]:
    """The e-mail address or part of a name that stands for an entity."""

    @F.pandas_udf("string")
    def made(kinds: pd.Series, values: pd.Series) -> pd.Series:
        return pd.Series([made_up(k, v, key, length) for k, v in zip(kinds, values, strict=True)], dtype=object)

    return made


def name_length(docs: DataFrame, key: bytes) -> int:
    """The shortest made-up names that keep all entities of the corpus distinct.

    Digits are mapped one to one, so only e-mail addresses and names can meet.
    Their distinct values and stand-ins are compared on the executors, and
    names grow by a syllable until no two entities share one.
    """

    @F.pandas_udf("array<struct<kind:string,value:string>>")
    def named(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            rows = []
            for found, roles in map(mentions, texts):
                mails = {("email", canonical(x.kind, x.value)) for x in found if x.kind == "email"}
                rows.append([{"kind": k, "value": v} for k, v in sorted(mails | {(role, part) for part, role in roles.items()})])
            yield pd.Series(rows)

    found = docs.select(F.explode(named("text")).alias("e")).select("e.kind", "e.value").distinct()
    found = stored(found, "entities")
    length = SHORTEST
    while not found.groupBy("kind", _made_up(key, length)("kind", "value").alias("made")).count().where("count > 1").isEmpty():
        length += 1
    return length


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace personal data in ``text`` and add ``replaced``, how many mentions were.

    One entity gets one stand-in in all documents, and different ones get
    different ones, for one key. Surnames and first names have stand-ins of
    their own, so "Mr. Smith" and "Mr. John Smith" keep their surname in
    common. A first name after a title that tells no gender gets it from other
    mentions in the text, or else from its ending. Null texts stay null with 0
    mentions; rows and other columns stay, and an existing ``replaced`` is overwritten.
    """
    length = name_length(docs, key)

    @F.pandas_udf("text string, n int")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            done = [replaced(t, key, length) for t in texts]
            yield pd.DataFrame({"text": pd.Series([t for t, _ in done], dtype=object), "n": [n for _, n in done]})

    done = docs.select(F.struct("*").alias("old"), clean("text").alias("new"))
    kept = [(F.col("new.text") if c == "text" else F.col("old")[c]).alias(c) for c in docs.columns if c != "replaced"]
    return done.select(*kept, F.col("new.n").alias("replaced"))


def pseudonymous_documents(spark: SparkSession, folder: str, key: bytes | None = None) -> DataFrame:
    """Every document with its personal data replaced.

    Whoever knows ``key`` can tell the originals of numbers, so keep it secret.
    Without one, a random key is drawn and forgotten: stand-ins then agree within this result only.
    """
    return pseudonymise(table(spark, folder, "documents").select("doc_id", "text"), key or secrets.token_bytes(32))
