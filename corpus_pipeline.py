"""From crawled documents to a training mix, one stored table after the other.

Every stage takes the session, the documents that its predecessor kept and the
folder of the raw tables, and returns documents again. The first stage numbers
the rows, because ids of documents may be missing or repeated; the last one drops the numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mlyard.llm import decontaminate, language, mixing, secrets, similar
from mlyard.llm.common import stored, table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
#: Tells the rows apart between the first stage and the last.
ROW = "row_number"


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set ``lang`` to the identified language; documents in none go."""
    found = language.identify(docs, language.fit(docs)).where(F.col("lang_pred") != language.UNKNOWN)
    return found.withColumn("lang", F.col("lang_pred")).select(*COLUMNS, F.monotonically_increasing_id().alias(ROW))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of nearly equal ones, that of the smallest id."""
    groups = similar.similar(docs.select(F.col(ROW).alias("doc_id"), "text")).select(F.col("doc_id").alias(ROW), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW))
    kept = docs.select("doc_id", ROW).join(groups, ROW).groupBy("component_id").agg(first.alias("first")).select(f"first.{ROW}")
    return docs.join(kept, ROW, "left_semi").select(*COLUMNS, ROW)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontaminate.mark(docs, table(spark, folder, "benchmark")).where("n_hit = 0").select(*COLUMNS, ROW)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Blank out secrets; every document stays."""
    return secrets.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*COLUMNS, ROW)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    sizes = mixing.word_counts(docs.withColumn("doc_id", F.col(ROW)))
    copies = mixing.mix(sizes).where("copies > 0").select(F.col("doc_id").alias(ROW), "copies")
    each = docs.join(copies, ROW).withColumn("epoch", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return each.select(*COLUMNS, "epoch")


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("benchmarks", without_benchmarks),
    ("secrets", without_secrets),
    ("mixing", mixed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents below ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
