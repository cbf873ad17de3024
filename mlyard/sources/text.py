"""Readers for the three text formats the jobs accept, each with a quarantine.

Parsing is done with SQL string functions on ``spark.read.text`` lines, so a
malformed line never fails the job: it is routed, with its text, to the
quarantine side, and well-formed lines become typed rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mlyard.functions.sparse import well_formed, zero_based
from mlyard.operators.quarantine import Checked, checked
from mlyard.sources.tables import CENSUS_COLUMNS, SHOT_WIDTH, TIMBRE_FEATURES

INTEGER = r"^[+-]?[0-9]+$"
DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


@dataclass
class Parsed:
    rows: DataFrame
    quarantine: DataFrame


def _song_lines(spark: SparkSession, path: str, width: int) -> DataFrame:
    """Song records with their line, typed fields and whether the line is valid."""
    n = width + 2
    lines = spark.read.text(path).select(F.col("value").alias("line"), F.split("value", ",", -1).alias("p"))
    middle = F.slice(F.col("p"), 2, width)
    typed = lines.select(
        "line",
        F.get("p", n - 1).try_cast("bigint").alias("song_id"),
        F.get("p", 0).try_cast("int").alias("year"),
        F.transform(middle, lambda x: x.try_cast("double")).alias("features"),
        (
            (F.size("p") == n)
            & F.get("p", 0).rlike(INTEGER)
            & F.get("p", n - 1).rlike(INTEGER)
            & F.forall(middle, lambda x: x.rlike(DECIMAL))
        ).alias("syntax_ok"),
    )
    ok = F.coalesce(F.col("syntax_ok") & F.col("song_id").isNotNull() & F.col("year").isNotNull(), F.lit(False))
    return typed.withColumn("ok", ok)


def read_song_lines(spark: SparkSession, path: str, width: int = len(TIMBRE_FEATURES)) -> Parsed:
    """Headerless comma-separated song records: year, the features, song_id.

    A line is valid with exactly ``width + 2`` fields, integer first and last
    fields (in range of their types) and decimal numbers in between; anything
    else, including an empty field, is quarantined with its text.
    """
    marked = _song_lines(spark, path, width)
    return Parsed(rows=marked.filter("ok").select("song_id", "year", "features"),
                  quarantine=marked.filter(~F.col("ok")).select("line"))


def checked_songs(spark: SparkSession, path: str, store: str | None = None, width: int = len(TIMBRE_FEATURES)) -> Checked:
    """The same records, parsed once and stored; lines without a known year are quarantined too."""
    marked = _song_lines(spark, path, width)
    problem = F.when(~F.col("ok"), "no song record").when(F.col("year") == 0, "unknown year")
    return checked(_with_line(marked, problem, ["song_id", "year", "features"]), [F.col("why")], store)


def _with_line(marked: DataFrame, problem: Column, columns: list[str]) -> DataFrame:
    """The parsed columns, and the text of those lines that have a problem."""
    rows = marked.select(*columns, "line", problem.alias("why"))
    return rows.withColumn("line", F.when(F.col("why").isNotNull(), F.col("line")))


def read_census_lines(spark: SparkSession, path: str, names: list[str] | None = None) -> DataFrame:
    """Headerless census text separated by a comma and spaces, with inferred types.

    Spaces at the start of a field are skipped, trailing ones kept, empty
    fields are null and markers such as ``?`` or ``NA`` stay strings. Columns
    inferred as anything but integers are read back as strings.
    """
    names = names or [c for c in CENSUS_COLUMNS if c != "person_id"] + ["person_id"]
    opts = dict(header=False, sep=",", ignoreLeadingWhiteSpace=True, ignoreTrailingWhiteSpace=False,
                nullValue="", emptyValue="", quote="", encoding="UTF-8", mode="FAILFAST")
    inferred = spark.read.options(**opts).option("inferSchema", True).csv(path)
    fields = []
    for f, name in zip(inferred.schema.fields, names):
        kind = f.dataType.simpleString()
        fields.append(f"`{f.name}` {kind if kind in ('int', 'bigint') else 'string'}")
    typed = spark.read.options(**opts).schema(", ".join(fields)).csv(path)
    return typed.toDF(*names)


def _sparse_lines(spark: SparkSession, path: str, width: int, label_type: str) -> DataFrame:
    """Sparse rows with their line, label, lists and whether the line is valid."""
    lines = spark.read.text(path)
    tokens = F.split(F.col("value"), " ", -1)
    pairs = F.transform(F.slice(F.col("p"), 2, F.greatest(F.size("p") - 1, F.lit(0))), lambda t: F.split(t, ":", -1))
    with_pairs = lines.select("value", tokens.alias("p")).withColumn("pairs", pairs)
    idx = F.transform("pairs", lambda q: F.get(q, 0))
    val = F.transform("pairs", lambda q: F.get(q, 1))
    label_ok = F.get("p", 0).rlike(DECIMAL if label_type == "double" else INTEGER)
    pairs_ok = F.forall("pairs", lambda q: (F.size(q) == 2) & F.get(q, 0).rlike(INTEGER) & F.get(q, 1).rlike(DECIMAL))
    parsed = with_pairs.select(
        F.col("value").alias("line"),
        F.get("p", 0).try_cast(label_type).alias("label"),
        F.transform(idx, lambda s: s.try_cast("int")).alias("idx"),
        F.transform(val, lambda s: s.try_cast("double")).alias("val"),
        F.coalesce(label_ok & pairs_ok, F.lit(False)).alias("syntax_ok"),
    )
    ok = F.col("syntax_ok") & F.col("label").isNotNull() & F.coalesce(well_formed("idx", "val", width), F.lit(False))
    return parsed.withColumn("ok", ok)


def read_sparse_lines(spark: SparkSession, path: str, width: int = SHOT_WIDTH) -> Parsed:
    """Sparse ``label index:value ...`` text (1-based ascending indices) from a folder.

    Valid lines become (label, size, 0-based indices, values); a line with a
    label only is an empty vector. Unparsable labels or pairs, and indices that
    are not strictly ascending within 1..width, send the line to quarantine.
    """
    marked = _sparse_lines(spark, path, width, "double")
    rows = marked.filter("ok").select("label", F.lit(width).alias("size"), zero_based("idx").alias("indices"),
                                      F.col("val").alias("values"))
    return Parsed(rows=rows, quarantine=marked.filter(~F.col("ok")).select("line"))


def checked_shots(spark: SparkSession, path: str, store: str | None = None, width: int = SHOT_WIDTH) -> Checked:
    """Sparse rows with a shot's id in the label position, parsed once and stored."""
    marked = _sparse_lines(spark, path, width, "bigint").withColumnRenamed("label", "shot_id")
    problem = F.when(~F.col("ok"), "no sparse vector")
    return checked(_with_line(marked, problem, ["shot_id", "idx", "val"]), [F.col("why")], store)
