"""Secrets in text: known patterns, and strings that a primed compressor cannot shorten."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mlyard.llm.common import table

#: Kinds in the order that breaks ties between spans with one start.
KINDS = ("assign", "access", "hex", "novel")

#: A value given to a name that speaks of a secret; the value has 6 or more characters.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
#: A cloud access key id.
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
#: A long run of lower-case hexadecimal digits.
HEX = re.compile(r"[0-9a-f]{24,}")

#: What the novelty scan looks at, and the words that make its surroundings sensitive.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
SENSITIVE = re.compile(r"auth|bearer|credential|passphrase|private|pwd|secret|session|signature|token|passw|[ _-]key\b", re.I | re.A)
#: The words that a name is put together from.
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Characters before a candidate that must hold a sensitive word, and those on both sides that prime the compressor.
NEAR, AROUND = 48, 400
#: Share of a candidate's bytes that the primed compressor must still spend.
NOVELTY = 0.8

#: Names that fill code and settings; strings built from them are not secrets.
IDENTIFIERS = (
    "username password access_token refresh_token client_secret client_id private_key public_key authorization bearer "
    "session_id signature certificate credentials environment configuration application production development "
    "repository description documentation connection database parameters response request controller collection "
    "0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ example placeholder changeme your-key-here "
    "https://www.example.com/index.html function return import export default undefined null true false"
).encode()

SPAN = "array<struct<kind:string,start:int,end:int,value_start:int>>"


def novelty(candidate: str, around: str) -> float:
    """Marginal compressed bytes of a candidate, as a share of its length.

    The compressor is primed with common identifiers and the surrounding
    text, so that only what neither of them explains costs bytes.
    """
    primed = zstandard.ZstdCompressionDict(IDENTIFIERS + b" " + around.encode("utf-8", "replace"), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    pack = zstandard.ZstdCompressor(level=19, dict_data=primed, write_content_size=False, write_dict_id=False)
    cost = len(pack.compress(candidate.encode())) - len(pack.compress(b""))
    return cost / len(candidate)


def like_words(candidate: str) -> bool:
    """Whether a string without digits falls into words of four letters or more on average.

    The compressor cannot tell a long word that it has not met from a secret.
    """
    parts = WORDS.findall(candidate)
    return not any(c.isdigit() for c in candidate) and sum(map(len, parts)) >= 4 * len(parts)


def surroundings(text: str, start: int, end: int) -> str:
    """The text on both sides of a candidate, with other copies of it blanked out; they would explain it."""
    word, more = text[start:end], AROUND + end - start  # room for copies that the border would cut
    before, after = text[max(0, start - more) : start], text[end : end + more]
    for part in {word, *(x for x in word.split("=") if len(x) >= 16)}:
        before, after = (x.replace(part, " " * len(part)) for x in (before, after))
    return before[-AROUND:] + after[:AROUND]


def scan(text: str | None) -> list[tuple[str, int, int, int]]:
    """(kind, start, end, start of the secret value) for each span, by start and kind."""
    if not text:
        return []
    found = [("assign", m.start(), m.end(), m.start(2)) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [("access", m.start(), m.end(), m.start()) for m in ACCESS.finditer(text)]
    found += [("hex", m.start(), m.end(), m.start()) for m in HEX.finditer(text)]
    known = [(a, b) for _, a, b, _ in found]
    for m in CANDIDATE.finditer(text):
        a, b = m.span()
        word = m.group()
        if not any(c.isalpha() for c in word) or like_words(word) or not SENSITIVE.search(text, max(0, a - NEAR), a) or any(a < y and x < b for x, y in known):
            continue
        if novelty(word, surroundings(text, a, b)) >= NOVELTY:
            found.append(("novel", a, b, a))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def redacted(text: str | None, mark: str = "[SECRET]") -> str | None:
    """The text with each secret value replaced by ``mark``; names and quotes around it stay."""
    parts, at = [], 0
    for start, end in sorted((v, e) for _, _, e, v in scan(text)):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return text if not parts else "".join([*parts, text[at:]])


def find(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``secrets``, the spans in code points with exclusive ends.

    A null or empty text has none. Rows and other columns stay; an existing
    ``secrets`` is replaced. Texts are scanned whole, one Arrow batch at a time.
    """

    @F.pandas_udf(SPAN)
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        names = ("kind", "start", "end", "value_start")
        for texts in batches:
            yield pd.Series([[dict(zip(names, s, strict=True)) for s in scan(t)] for t in texts])

    return docs.withColumn("secrets", spans(F.col(text)))


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace secret values in the text; null texts stay null and no row is dropped."""

    @F.pandas_udf("string")
    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([redacted(t) for t in texts], dtype=object)

    return docs.withColumn(text, clean(F.col(text)))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scanned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of the secrets of every document."""
    found = find(table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = _listed(F.filter("secrets", lambda s: s["kind"] != "novel"))
    digest = F.sha2(base.cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", *map(count, ("assign", "access", "hex")), digest, _listed(F.col("secrets")).alias("spans"), count("novel"))
