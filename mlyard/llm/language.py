"""Language identification with blended-spectrum string kernels.

Two texts are alike when they share many character n-grams of length 1 to 3,
whatever their counts. Nyström landmarks turn this kernel into a short vector
for each text, and kernel ridge regression scores one language against the
rest. Scoring is one matrix product for each batch of texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mlyard.llm.common import table

#: Texts of each language that the model learns from; the only data that reach the driver.
PER_LANGUAGE = 300
#: Texts that serve as landmarks.
LANDMARKS = 160
#: Slots of the table into which n-grams of code points are hashed, so that letters of every script are told apart.
SLOTS = 1 << 20
RIDGE = 1e-2
#: Characters of the excerpts that stand for short texts in training.
EXCERPT = 60
#: Long texts are scored piece by piece, because almost every n-gram occurs somewhere in them.
PIECE = 1_000
UNKNOWN = "und"
#: Parts of a language in which the lowest hashes are found at once.
SLICES = 64
ROWS = 256


@dataclass
class LanguageModel:
    """Known n-grams, landmark presence and one column of weights for each language."""

    grams: np.ndarray
    landmarks: np.ndarray
    weights: np.ndarray
    languages: list[str]

    def presence(self, texts: Sequence[str]) -> np.ndarray:
        """A row for each text with 1 for each known n-gram in it."""
        rows = np.zeros((len(texts), int(self.grams.max()) + 2), np.float32)
        for row, text in zip(rows, texts, strict=True):
            row[self.grams[gram_ids(text)]] = 1
        return rows[:, :-1]  # the last column takes the unknown ones

    def kernel(self, rows: np.ndarray) -> np.ndarray:
        """Shared n-grams with each landmark, over the geometric mean of both counts."""
        size = np.sqrt(np.maximum(rows.sum(1), 1))[:, None] * np.sqrt(np.maximum(self.landmarks.sum(1), 1))[None]
        return np.hstack([rows @ self.landmarks.T / size, np.ones((len(rows), 1), np.float32)])

    def score(self, texts: list[str]) -> np.ndarray:
        """A share for each text and language: the mean over the pieces of the text, by length."""
        cut = ((i, piece) for i, text in enumerate(texts) for piece in pieces(text))  # never all at once
        out = np.zeros((len(texts), len(self.languages)))
        for some in batched(cut, ROWS):
            owners, parts = zip(*some, strict=True)
            raw = self.kernel(self.presence(parts)) @ self.weights
            e = np.exp(4 * (raw - raw.max(1, keepdims=True)))
            np.add.at(out, list(owners), e / e.sum(1, keepdims=True) * np.array([[len(x)] for x in parts]))
        return out / out.sum(1, keepdims=True)


def pieces(text: str) -> list[str]:
    """The whole text in pieces of about ``PIECE`` characters; a short rest joins the last one."""
    n = max(1, round(len(text) / PIECE))
    edges = [len(text) * i // n for i in range(n + 1)]
    return [text[a:b] for a, b in zip(edges, edges[1:], strict=False)]


def gram_ids(text: str) -> np.ndarray:
    """Slots of the n-grams of length 1 to 3; runs of other characters count as one space."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    kinds, where = np.unique(points, return_inverse=True)
    c = np.array([k if chr(k).isalpha() else 0 for k in kinds.tolist()], np.uint64)[where]
    c = np.concatenate([[0], c, [0]]).astype(np.uint64)
    c = c[np.concatenate([[True], (c[1:] != 0) | (c[:-1] != 0)])] + np.uint64(1)
    two = c[:-1] << np.uint64(21) | c[1:]  # a code point has 21 bits
    three = two[:-1] << np.uint64(21) | c[2:]
    mixed = np.concatenate([c, two, three]) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(44)).astype(np.int64)  # the upper 20 bits, one slot of SLOTS


def learn(texts: list[str], languages: list[str], landmarks: int = LANDMARKS) -> LanguageModel:
    """Fit the model to one piece of each labelled text, its middle one, and to a short excerpt."""
    middle = [p[len(p) // 2] for p in map(pieces, texts)]
    texts = [*middle, *(t[len(t) // 2 :][:EXCERPT] for t in middle)]
    languages = [*languages, *languages]
    seen = np.zeros(SLOTS, np.int64)
    for text in texts:
        seen[np.unique(gram_ids(text))] += 1
    known = np.flatnonzero(seen >= 2)
    grams = np.full(len(seen), len(known), np.int32)
    grams[known] = np.arange(len(known))
    model = LanguageModel(grams, np.zeros((0, len(known)), np.float32), np.zeros(0), sorted(set(languages)))

    picked = np.random.default_rng(7).permutation(len(texts))[:landmarks]
    model.landmarks = model.presence([texts[i] for i in picked])
    between = model.kernel(model.landmarks)[:, :-1].astype(np.float64)
    values, vectors = np.linalg.eigh(between)
    good = values > 1e-6 * values.max()
    root = np.zeros((len(picked) + 1, good.sum() + 1))
    root[:-1, :-1] = vectors[:, good] / np.sqrt(values[good])
    root[-1, -1] = 1
    rows = np.vstack([model.kernel(model.presence(texts[i : i + ROWS])) for i in range(0, len(texts), ROWS)]) @ root
    wanted = np.where(np.array(languages)[:, None] == np.array(model.languages)[None], 1.0, -1.0)
    fit = np.linalg.solve(rows.T @ rows + RIDGE * len(texts) / 100 * np.eye(rows.shape[1]), rows.T @ wanted)
    model.weights = (root @ fit).astype(np.float32)
    return model


def fit(labelled: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Learn from ``text`` and ``lang``, with up to ``per_language`` different texts of each language.

    The texts with the lowest hashes are taken, so the choice is the same
    in every run. Rows without a language or without a letter are left out.
    A table without any such row gives a model without languages.
    """
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text", F.xxhash64("text").alias("h"))
    first = rows.select("lang", "h", F.pmod("h", F.lit(SLICES)).alias("slice")).distinct()
    for keys in (("lang", "slice"), ("lang",)):  # first in slices, so that no task ranks most texts of a language
        first = first.withColumn("n", F.row_number().over(Window.partitionBy(*keys).orderBy("h"))).where(F.col("n") <= per_language)
    last = first.groupBy("lang").agg(F.max("h").alias("last"))
    taken = rows.join(F.broadcast(last), "lang").where("h <= last").groupBy("lang", "h").agg(F.min("text").alias("text"))
    sample = sorted(taken.collect(), key=lambda r: (r["lang"], r["h"]))
    if not sample:
        return LanguageModel(np.zeros(0, np.int32), np.zeros((0, 0), np.float32), np.zeros(0), [])
    return learn([r["text"] for r in sample], [r["lang"] for r in sample])


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score``, from the whole text alone.

    A text that is null or has no letter gets ``und`` and 0, and so does every
    text if the model knows no language. Rows and other columns stay; existing
    columns of these names are replaced.
    """
    docs = docs.drop("lang_pred", "lang_score")
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "lang_score": F.lit(0.0)})

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out = pd.DataFrame({"lang": UNKNOWN, "score": 0.0}, index=range(len(texts)))
            known = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
            if known:
                shares = model.score([texts.iloc[i] for i in known])
                out.loc[known, "lang"] = [model.languages[k] for k in shares.argmax(1)]
                out.loc[known, "score"] = shares.max(1).astype(float)
            yield out

    found = docs.select(F.struct("*").alias("row"), predict(F.col(text)).alias("found"))
    return found.select("row.*", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("lang_score"))


def held_out():
    """True for the fifth of the documents that training never sees."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, by a model that has not seen the held-out fifth."""
    docs = table(spark, folder, "documents").select("doc_id", "lang", "text")
    model = fit(docs.where(~held_out()))
    found = identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
