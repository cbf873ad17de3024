"""Benchmark passages in documents, found by a prefix-filtered set join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mlyard.llm.common import ascii_lower, shingles, stored, table, words

#: Characters between words once A-Z is lower-cased: ASCII without digits and letters.
BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The same for text in its own case.
BREAK_ANY_CASE = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Words of a benchmark item that make one window.
WINDOW = 10
#: Words of a shingle; a shorter window is one shingle.
SHINGLE = 3
#: A list of benchmark shingles up to this length (8 bytes each) is broadcast.
BROADCAST_ROWS = 2_000_000

KEY = ["k1", "k2"]


def _content_key(text: Column) -> list[Column]:
    """96 bits that stand for a text, so that exact copies are searched once."""
    return [F.xxhash64(text).alias("k1"), F.crc32(text.cast("binary")).alias("k2")]


def item_windows(benchmark: DataFrame) -> DataFrame:
    """One row for each window of each item: item_id, window, width and its shingles by offset."""
    items = benchmark.select("item_id", words(ascii_lower(F.col("text")), BREAK).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - WINDOW + 1, F.lit(1)))
    cut = items.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("w", i, WINDOW))).alias("w"))
    return cut.select("item_id", F.xxhash64("w").alias("window"), F.size("w").alias("width"), shingles(F.col("w"), SHINGLE).alias("tokens"))


def find_windows(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Occurrences of windows in texts, as (k1, k2, window, start, width).

    1. Positions in the texts whose shingle occurs in any window are kept.
    2. Shingles are ordered by how often they occur in the texts. Exact
       containment needs every shingle, so the rarest is a sufficient prefix;
       only its positions give candidates, and the offset fixes the start.
    3. A candidate counts when all shingles of the window stand at their places.
    """
    tokens = stored(
        windows.select("window", "width", F.posexplode("tokens").alias("offset", "token")).distinct(), "window-shingles"
    )
    wanted = tokens.select("token").distinct()
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    text = words(ascii_lower(F.col("text")), BREAK)
    # A text shingle of three words never equals a window of one or two, so short windows bring their own width.
    widths = sorted({min(r["width"], SHINGLE) for r in tokens.select(F.least("width", F.lit(SHINGLE)).alias("width")).distinct().collect()})
    found = None
    for width in widths:
        keyed = docs.select(*_content_key(F.col("text")), shingles(text, width).alias("tokens"))  # one hash for a text, not for a word
        placed = keyed.select(*KEY, F.posexplode("tokens").alias("at", "token"))
        found = placed if found is None else found.unionByName(placed)
    if found is None:
        found = docs.select(*_content_key(F.col("text")), F.lit(0).alias("at"), F.lit(0).cast("long").alias("token")).limit(0)
    placed = stored(found.join(wanted, "token").distinct(), "shingle-places")

    counts = placed.groupBy("token").count()
    rarest = F.min(F.struct("count", "offset", "token")).alias("r")
    full = F.count("*") == F.max(F.greatest(F.col("width") - SHINGLE + 1, F.lit(1)))
    prefix = tokens.join(counts, "token").groupBy("window", "width").agg(rarest, full.alias("full")).where("full")
    prefix = prefix.select("window", "width", "r.token", "r.offset")
    started = placed.join(prefix, "token").withColumn("start", F.col("at") - F.col("offset")).where("start >= 0")
    expected = started.select(*KEY, "window", "width", "start").join(tokens.drop("width"), "window")
    expected = expected.withColumn("at", F.col("start") + F.col("offset"))
    held = expected.join(placed, [*KEY, "at", "token"]).groupBy(*KEY, "window", "width", "start").count()
    return held.where(F.col("count") == F.greatest(F.col("width") - SHINGLE + 1, F.lit(1))).drop("count")


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For each text that holds a benchmark window: its key, n_hit, n_items and the item ids.

    Items with under ten words are one window each; items without words are
    left out. Items without an id mark words but are not listed.
    """
    windows = stored(item_windows(benchmark), "windows")
    hits = stored(find_windows(docs, windows), "window-hits")
    covered = hits.select(*KEY, F.explode(F.sequence("start", F.col("start") + F.col("width") - 1)).alias("at")).distinct()
    n_hit = covered.groupBy(*KEY).agg(F.count("*").alias("n_hit"))
    owners = windows.select("window", F.col("item_id").cast("string").alias("item")).where("item is not null").distinct()
    pairs = hits.select(*KEY, "window").distinct().join(owners, "window").select(*KEY, "item").distinct()
    listed = pairs.groupBy(*KEY).agg(F.sort_array(F.collect_list("item")).alias("items"))
    return n_hit.join(listed, KEY, "left")


def mark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add ``n_hit`` (words inside benchmark passages) and ``items`` to every document.

    A null or empty text has no words and is never hit. Existing columns of
    these names are replaced; all rows, repeats included, and other columns stay.
    Time grows in proportion to the length of a text.
    """
    docs = docs.drop("n_hit", "items")
    found = contamination(docs, benchmark)
    keyed = docs.select(F.struct("*").alias("row"), *_content_key(F.col("text")))
    empty = F.array().cast("array<string>")
    hits, items = F.coalesce("n_hit", F.lit(0)).cast("long"), F.coalesce("items", empty)
    return keyed.join(found, KEY, "left").select("row.*", hits.alias("n_hit"), items.alias("items"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document inside benchmark passages, and the items they come from."""
    n_words = F.size(words(F.col("text"), BREAK_ANY_CASE)).cast("long")
    docs = table(spark, folder, "documents").select("doc_id", "text", n_words.alias("n_words"))
    return mark(docs, table(spark, folder, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
