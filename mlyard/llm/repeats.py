"""Periodic runs: stretches of a text in which the same words come round again and again.

A run of period q is a longest stretch whose words each equal the word q places
on, with no smaller period, and which covers its period ``ROUNDS`` times. So each
of its words occurs ``ROUNDS`` times within it. A word that is rarer than that in
the stretch under search belongs to no run there and splits it; the parts are
searched in the same way until none has a rare word. Ordinary prose falls apart
completely. Only what is left is compared with itself, lag by lag.

Comparing whole stretches at every lag takes time with the square of their
length. A run of period q holds two neighbouring blocks of q words that start at
multiples of q and are equal, so one comparison of hashes for each block finds it:
n log n for n words. Word by word comparison then settles where a run begins and ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: A run covers its period at least so often, and has at least so many words.
ROUNDS = 4
SHORTEST = 6
#: Texts of one Arrow batch are searched together up to so many bytes; a longer text is searched alone.
SLICE_BYTES = 8 << 20
#: Blocks whose hashes are compared at once.
BLOCKS = 1 << 20
PRIME = 2**31 - 1
BASE = 1_103_515_245

RUN = ("start", "length", "period")
FOUND = T.StructType().add("runs", T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in RUN]))).add("text", "string")


def stretches(words: np.ndarray, text: np.ndarray) -> Iterator[tuple[int, int]]:
    """Bounds of the stretches in which no word is too rare for a run, for many texts at once.

    ``words`` numbers the words of all texts and ``text`` tells the texts apart.
    """
    at, part = np.arange(len(words)), text.astype(np.int64)
    kinds = int(words.max()) + 1 if len(words) else 0
    while len(at):
        _, where, times = np.unique(part * kinds + words[at], return_inverse=True, return_counts=True)
        rare = times[where] < ROUNDS
        first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        sizes = np.diff(np.append(first, len(at)))
        settled = ~np.logical_or.reduceat(rare, first)
        yield from ((int(at[a]), int(at[a]) + int(n)) for a, n in zip(first[settled], sizes[settled], strict=True))
        go_on = ~rare & ~np.repeat(settled, sizes)
        at, part = at[go_on], part[go_on]
        part = np.cumsum(np.concatenate([[0], (np.diff(at) > 1) | (np.diff(part) != 0)])) if len(at) else part
        long = np.bincount(part)[part] >= SHORTEST if len(at) else np.zeros(0, bool)
        at, part = at[long], part[long]


def equal_blocks(words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(lag, start, end) of neighbouring blocks of ``lag`` words that equal the next one, by lag and start."""
    n = len(words)
    power = np.ones(1, np.int64)
    while len(power) <= n:
        power = np.concatenate([power, power * (power[-1] * BASE % PRIME) % PRIME])
    total = np.concatenate([[0], np.cumsum((words + 1) * power[:n] % PRIME)])
    lags = np.arange(1, n // ROUNDS + 1)
    counts = n // lags - 1
    cuts = np.flatnonzero(np.diff(np.cumsum(counts) // BLOCKS)) + 1
    for q, k in zip(np.split(lags, cuts), np.split(counts, cuts), strict=True):
        lag = np.repeat(q, k)
        start = (np.arange(len(lag)) - np.repeat(np.cumsum(k) - k, k)) * lag
        one = (total[start + lag] - total[start]) % PRIME
        two = (total[start + 2 * lag] - total[start + lag]) % PRIME
        same = one * power[lag] % PRIME == two
        lag, start = lag[same], start[same]
        new = np.flatnonzero(np.concatenate([[True], (np.diff(lag) != 0) | (np.diff(start) != lag[1:])])) if len(lag) else []
        last = np.append(new[1:], len(lag)) - 1 if len(lag) else []
        yield from zip(lag[new].tolist(), start[new].tolist(), (start[last] + lag[last]).tolist(), strict=True)


def runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in numbered words, by start and period."""
    found: set[tuple[int, int, int]] = set()
    reach = np.zeros(len(words), np.int64)  # the furthest end of a run that holds the word
    for lag, start, end in equal_blocks(words):
        if reach[start] >= end + lag:  # within a run of a period that divides the lag
            continue
        low, high = max(0, start - lag), min(len(words), end + 2 * lag)
        same = np.concatenate([[False], words[low : high - lag] == words[low + lag : high], [False]])
        edges = np.flatnonzero(same[1:] != same[:-1])
        for a, b in edges.reshape(-1, 2).tolist():
            length = b - a + lag
            if length >= max(SHORTEST, ROUNDS * lag):
                found.add((low + a, length, lag))
                span = slice(low + a, low + a + length)
                reach[span] = np.maximum(reach[span], low + a + length)
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapse(texts: pa.Array) -> pa.Array:
    """The runs of each text, and the text with only the first round of each."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat, owner = pc.list_flatten(split), pc.list_parent_indices(split).to_numpy()
    real = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
    flat, owner = flat.filter(pa.array(real)), owner[real]
    words = pc.dictionary_encode(flat).indices.to_numpy().astype(np.int64)
    first = np.searchsorted(owner, np.arange(len(texts) + 1))
    kept = np.ones(len(words), bool)
    rows: list[tuple[int, int, int, int]] = []
    for low, high in stretches(words, owner):
        text = int(owner[low])
        for start, length, period in runs(words[low:high]):
            rows.append((text, low - int(first[text]) + start, length, period))
            kept[low + start + period : low + start + length] = False
    table = np.array(sorted(rows, key=lambda r: (r[0], r[1], r[3])), np.int64).reshape(-1, 4)
    ends = np.searchsorted(table[:, 0], np.arange(len(texts) + 1)).astype(np.int32)
    structs = pa.StructArray.from_arrays([pa.array(table[:, i]) for i in (1, 2, 3)], RUN)
    left = np.concatenate([[0], np.cumsum(kept)])[first].astype(np.int32)
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(left), flat.filter(pa.array(kept))), " ")
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(ends), structs), joined], ["runs", "text"])


def slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Neighbouring texts of about ``SLICE_BYTES`` together."""
    before = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    cuts = np.flatnonzero(np.diff(before // SLICE_BYTES)) + 1
    edges = [0, *cuts.tolist(), len(texts)]
    return (texts.slice(a, b - a) for a, b in zip(edges, edges[1:], strict=False))


def collapse_runs(docs: DataFrame, text: str = "text", output: str = "repeats") -> DataFrame:
    """Add ``output``: the runs of each text and the text in which each run stands once.

    ``runs`` lists start (the number of a word, from 0), length and period of
    every run, by start and period. In ``text`` a word is left out if any run
    contains it after that run's first period; the others are joined by one
    space. A null or empty text has no run and collapses to an empty one. Rows and
    other columns stay; an existing column ``output`` is replaced. Texts are
    searched whole, very long ones too.
    """

    rest = [c for c in docs.columns if c != output]
    schema = T.StructType([*docs.select(*rest).schema.fields, T.StructField(output, FOUND)])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.concat_arrays([collapse(part) for part in slices(batch.column(text))])
            yield pa.RecordBatch.from_arrays([*map(batch.column, rest), found], [*rest, output])

    return docs.mapInArrow(find, schema)
