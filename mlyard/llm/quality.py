"""Quality rules: one table of thresholds compiled into one projection."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mlyard.llm.common import let, shingles, table, words

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that for it with as are on be this by was "
    "der die und das den von zu mit sich des im nicht ein eine ist auf "
    "le la les de des et du un une que qui en dans pour est par "
    "el los las y una por con para del al se no"
).split()

SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rule:
    """A document passes when ``low <= measure <= high``."""

    measure: str
    low: float
    high: float


#: Ratios are shares of words, characters or lines with a word.
RULES = (
    Rule("mean_word_length", 2.0, 20.0),
    Rule("symbol_ratio", 0.0, 0.1),
    Rule("letter_ratio", 0.5, 1.0),
    Rule("stop_word_ratio", 0.02, 1.1),
    Rule("duplicate_line_ratio", 0.0, 0.3),
    Rule("bullet_line_ratio", 0.0, 0.9),
    Rule("ellipsis_line_ratio", 0.0, 0.3),
)

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20


def _ratio(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))


def _repeated_words(tokens: Column) -> Column:
    """Words inside windows of five words that occur twice or more in the text."""

    def covered(starts: Column) -> Column:
        reach = F.transform(starts, lambda s, j: F.least(F.coalesce(F.get(starts, j + 1) - s, F.lit(REPEAT_WINDOW)), F.lit(REPEAT_WINDOW)))
        return F.aggregate(reach, F.lit(0), lambda total, x: total + x)

    def repeated(pairs: Column) -> Column:
        same = lambda e, j: F.get(pairs, j)["h"].eqNullSafe(e["h"])
        return F.transform(F.filter(pairs, lambda e, j: same(e, j + 1) | same(e, j - 1)), lambda e: e["i"])

    def count(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        found = let(F.sort_array(let(pairs, repeated)), covered)
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(found)

    return F.when(F.size(tokens) >= REPEAT_WINDOW, let(shingles(tokens, REPEAT_WINDOW), count)).otherwise(F.lit(0))


def measures(text: Column, tokens: Column, lines: Column) -> dict[str, Column]:
    """The counts and ratios that rules can name, for a text with its words and non-blank lines."""
    n, n_lines, letters = F.size(tokens), F.size(lines), F.length(F.array_join(tokens, ""))
    left_by = lambda pattern: F.length(F.regexp_replace(text, pattern, ""))
    share = lambda pattern: F.size(F.filter(lines, lambda x: x.rlike(pattern)))
    counts = {
        "n_words": n,
        "word_chars": letters,
        "n_symbols": left_by(f"[^{SYMBOLS}]+"),
        "n_dup_lines": n_lines - F.size(F.array_distinct(lines)),
        "n_repeat_words": _repeated_words(tokens),
        # One more, so that a short text that happens to have none is not judged by chance.
        "n_stop_words_and_one": F.size(F.filter(tokens, lambda w: F.lower(w).isin(STOP_WORDS))) + 1,
        "n_letters": F.length(text) - left_by(r"\p{L}+"),
        "n_bullet_lines": share(r"^\s*[-*\u2022]"),
        "n_ellipsis_lines": share(r"(\.\.\.|\u2026)\s*$"),
        "n_lines": n_lines,
    }
    return {k: v.cast("long") for k, v in counts.items()}


#: Ratio name: the two counts that it divides.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "word_chars"),
    "letter_ratio": ("n_letters", "word_chars"),
    "stop_word_ratio": ("n_stop_words_and_one", "n_words"),
    "duplicate_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """Add the column ``quality``: a struct of counts, ratios, broken rules and the verdict.

    One projection without user functions does all the work, so nothing is
    shuffled. A null text counts as empty. ``base_failed`` marks documents
    with under ten words, or with over a fifth of their words inside repeated
    five-word windows; ``kept`` also needs every rule to pass. Rows, repeats
    and other columns stay as they are; an existing ``quality`` is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))

    def report(w: Column) -> Column:
        lines = F.filter(F.split(body, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
        return let(lines, lambda found: F.struct(*[v.alias(k) for k, v in measures(body, w, found).items()]))

    def verdict(c: Column) -> Column:
        ratios = {k: _ratio(c[a], c[b]) for k, (a, b) in RATIOS.items()}
        bad = (c["n_words"] < MIN_WORDS) | (100 * c["n_repeat_words"] > MAX_REPEAT_PERCENT * c["n_words"])
        value = lambda r: ratios[r.measure] if r.measure in ratios else c[r.measure]
        passed = reduce(lambda a, b: a & b, [value(r).between(r.low, r.high) for r in rules], ~bad)
        broken = F.array_compact(F.array(*[F.when(~value(r).between(r.low, r.high), F.lit(r.measure)) for r in rules]))
        return F.struct(
            *[c[k].alias(k) for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
            *[v.alias(k) for k, v in ratios.items()],
            broken.alias("broken_rules"),
            bad.alias("base_failed"),
            passed.alias("kept"),
        )

    return docs.withColumn("quality", let(let(words(body), report), verdict))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, failed rules and verdict of every document."""
    judged = judge(table(spark, folder, "documents").select("doc_id", "text"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "broken_rules")
    return judged.select("doc_id", *[F.col("quality")[k].alias(k) for k in names])
