"""Periodic runs against a search of every lag in plain Python."""

import random

import pyarrow as pa

from mlyard.llm import repeats


def plain_runs(words):
    found = []
    for lag in range(1, len(words) // 4 + 1):
        i = 0
        while i + lag < len(words):
            start = i
            while i + lag < len(words) and words[i] == words[i + lag]:
                i += 1
            length = i - start + lag
            shorter = any(all(words[j] == words[j + p] for j in range(start, start + length - p)) for p in range(1, lag))
            if i > start and length >= max(6, 4 * lag) and not shorter:
                found.append((start, length, lag))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_text(rnd):
    """Random letters with repeated phrases between them, made up for the test."""
    words = rnd.choices("abcdefgh"[: rnd.choice([1, 2, 3, 8])], k=rnd.randint(0, 50))
    for _ in range(rnd.randint(0, 3)):
        phrase = rnd.choices("abcdefgh", k=rnd.randint(1, 7))
        words += (phrase * 9)[: rnd.randint(1, 9 * len(phrase))] + rnd.choices("abyz", k=rnd.randint(0, 2))
    return words


def check(words, got):
    want = plain_runs(words)
    left_out = {i for start, length, period in want for i in range(start + period, start + length)}
    assert [(r["start"], r["length"], r["period"]) for r in got["runs"]] == want
    assert got["text"] == " ".join(w for i, w in enumerate(words) if i not in left_out)


def test_runs_match_a_search_of_every_lag(monkeypatch):
    monkeypatch.setattr(repeats, "SLICE_BYTES", 200)
    monkeypatch.setattr(repeats, "BLOCKS", 8)
    rnd = random.Random(5)
    texts = [made_up_text(rnd) for _ in range(400)]
    joined = pa.array([" \n".join(w) for w in texts])
    parts = [p for s in repeats.slices(joined) for p in repeats.collapse(s).to_pylist()]
    for words, got in zip(texts, parts, strict=True):
        check(words, got)


def test_odd_rows_on_spark(spark):
    long = ["w%d" % (i % 9000) for i in range(45_000)] + ["end"] + ["so"] * 30_000
    rows = [(1, None, "x"), (2, "", None), (3, " \t\n", "x"), (4, "no no no no no no", "x"), (4, "no no no no no no", "x"), (5, " ".join(long), "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, repeats string")  # a column of the output's name
    got = repeats.collapse_runs(docs)
    assert got.columns == ["doc_id", "text", "repeats"]
    found = sorted((r["doc_id"], [tuple(x) for x in r["repeats"]["runs"]], r["repeats"]["text"]) for r in got.collect())
    kept = " ".join(long[:9000] + ["end", "so"])
    runs = [(0, 45_000, 9000), (45_001, 30_000, 1)]
    assert found == [(1, [], ""), (2, [], ""), (3, [], ""), (4, [(0, 6, 1)], "no"), (4, [(0, 6, 1)], "no"), (5, runs, kept)]
    assert repeats.collapse_runs(docs.limit(0)).collect() == []
