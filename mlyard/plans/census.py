"""Jobs on the raw census table: levels, dummy coding, export, income models.

The encoded export is the census table with the six numeric fields, one 0/1
indicator per listed level of the seven categorical fields (baseline level
and unknown marker ``?`` left out) and the trimmed income text. It is written
as headerless CSV with the record key first, and the income models read that
file back with a fixed schema, so the hand-over between the encoding job and
the modelling jobs is an ordinary file.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mlyard.functions import labels
from mlyard.functions.keys import fold_of, split_side
from mlyard.functions.labels import stripped
from mlyard.operators import encode, linear, metrics, split, trees, tuning
from mlyard.operators.quarantine import checked, missing
from mlyard.session import fresh_path, written
from mlyard.sources.tables import CENSUS_CATEGORICAL, CENSUS_NUMERIC, census

SEED = 11
CHAIN_THRESHOLD = 0.2
AUDITED = CENSUS_CATEGORICAL + ["income"]
APPROX_COLUMNS = ["workclass", "education", "marital_status", "occupation", "relationship", "race", "sex",
                  "native_country", "income"]


def export_names() -> list[str]:
    """Indicator column names of the export, in export order."""
    return [encode.indicator_name(c, lv) for c, lvs in encode.EXPORT_LEVELS.items() for lv in lvs]


def export_features() -> list[str]:
    return CENSUS_NUMERIC + export_names()


def encodable(df: DataFrame) -> Column:
    """A record can be encoded and labelled: numeric fields and income present."""
    cond = F.col("income").isNotNull()
    for c in CENSUS_NUMERIC:
        cond = cond & F.col(c).isNotNull()
    return cond


# ---------------------------------------------------------------- small views

def income_label(spark: SparkSession, folder: str) -> DataFrame:
    """Every row: person_id, raw income and the 0/1 label (0 only for exactly <=50K)."""
    df = census(spark, folder)
    return df.select("person_id", "income", labels.income_label("income").alias("label"))


def drop_encoded_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The census rows without education and the seven categorical source columns."""
    return encode.drop_columns(census(spark, folder), ["education"] + CENSUS_CATEGORICAL)


def attach_indicator_block(spark: SparkSession, folder: str) -> DataFrame:
    """Census rows with a separately built block of workclass indicators joined on person_id.

    The block has one row per distinct key (copies of a record are equal), so
    the left join neither drops nor multiplies rows.
    """
    df = census(spark, folder)
    trimmed = labels.stripped(F.first("workclass"))
    block = df.groupBy("person_id").agg(*[
        F.coalesce((trimmed == F.lit(lv)).cast("int"), F.lit(0)).alias(encode.indicator_name("workclass", lv))
        for lv in encode.EXPORT_LEVELS["workclass"]
    ])
    path = fresh_path(spark, "indicator-block")  # a plain table, so that the join can split a repeated key
    block.write.parquet(path)
    return encode.attach_block(df, spark.read.parquet(path), "person_id")


def census_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted distinct trimmed levels per categorical column, with position and row count."""
    return encode.ranked_levels(encode.level_counts(census(spark, folder))).select(
        "column", "level", F.col("position").cast("int"), F.col("n_rows").cast("bigint"))


def census_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's active indicator among all levels found, per categorical column."""
    df = census(spark, folder)
    return encode.sparse_codes(df, "person_id", encode.level_counts(df))


def census_dummy_code(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's active indicator among the retained levels (baseline and ? dropped)."""
    df = census(spark, folder)
    return encode.sparse_codes(df, "person_id", encode.retained_levels(encode.level_counts(df)))


def census_value_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of raw values (null included) per field, flagging values that are not known levels."""
    df = census(spark, folder)
    long = encode.unpivot(df.select(*AUDITED), AUDITED, [])
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n_rows"))
    known_sets = {c: encode.EXPORT_LEVELS[c] + [encode.BASELINES[c], encode.UNKNOWN] for c in CENSUS_CATEGORICAL}
    known_sets["income"] = ["<=50K", ">50K"]
    trimmed = labels.stripped(F.col("value"))
    known = F.lit(False)
    for c, levels in known_sets.items():
        known = F.when(F.col("column") == c, trimmed.isin(levels)).otherwise(known)
    return counts.select("column", "value", F.col("n_rows").cast("bigint"),
                         F.coalesce(known, F.lit(False)).alias("known"))


def census_level_count_approx(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate (1 % standard error) of distinct trimmed levels per text column."""
    return encode.approx_distinct_levels(census(spark, folder), APPROX_COLUMNS)


# ---------------------------------------------------------------- export

def encoded_table(sound: DataFrame) -> DataFrame:
    """Rows without missing numbers or income: key, six numbers, listed indicators (0/1), trimmed income."""
    inds = encode.indicator_columns(encode.EXPORT_LEVELS)
    return sound.select(
        "person_id",
        *[F.col(c).cast("double").alias(c) for c in CENSUS_NUMERIC],
        *[c.cast("double") for c in inds],
        labels.stripped(F.col("income")).alias("income"),
    )


def export_schema() -> T.StructType:
    fields = [T.StructField("person_id", T.LongType())]
    fields += [T.StructField(c, T.DoubleType()) for c in export_features()]
    fields += [T.StructField("income", T.StringType())]
    return T.StructType(fields)


def write_export(sound: DataFrame, path: str) -> str:
    """Headerless CSV, key first; text fields are written exactly (no trimming on write)."""
    (encoded_table(sound).write.mode("errorifexists")
     .option("header", "false").option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(path))
    return path


def read_export(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.schema(export_schema()).option("header", "false").option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))


def census_encode_export(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Encode the census table, write it as CSV and return the file's rows.

    Records without a number or the income are quarantined in ``store``.
    """
    sound = checked(census(spark, folder), [missing([*CENSUS_NUMERIC, "income"])], store).rows
    path = write_export(sound, fresh_path(spark, "census-export"))
    return read_export(spark, path)


def _exported(spark: SparkSession, folder: str) -> DataFrame:
    return census_encode_export(spark, folder)


def _modelling_rows(exported: DataFrame) -> DataFrame:
    feats = array_to_vector(F.array(*[F.col(c) for c in export_features()]))
    out = exported.select(
        "person_id",
        feats.alias("features"),
        (F.col("income") != F.lit(labels.NEGATIVE_INCOME)).cast("double").alias("label"),
        split_side("person_id", SEED).alias("split"),
        fold_of("person_id", SEED).alias("fold"),
    )
    return out.persist()


def assemble_encoded_vector(spark: SparkSession, folder: str) -> DataFrame:
    """Exported rows as (person_id, 82 features as an array, label)."""
    exported = _exported(spark, folder)
    return exported.select(
        "person_id",
        F.array(*[F.col(c) for c in export_features()]).alias("features"),
        (F.col("income") != F.lit(labels.NEGATIVE_INCOME)).cast("double").alias("label"),
    )


# ---------------------------------------------------------------- models

def _auc_report(rows: DataFrame, model) -> DataFrame:
    scored = model.transform(rows).withColumn("raw", vector_to_array("rawPrediction")[1])
    out = metrics.exact_auc(scored, "raw", "label", ["split"])
    return out.select("split", (F.col("n_pos") + F.col("n_neg")).alias("n_rows"), "auc")


def _tune(rows: DataFrame, est, grid) -> tuning.Tuned:
    split.require_two_classes(rows)
    return tuning.grid_search(est, grid, tuning.auc_evaluator(), rows.filter(F.col("split") == "train"))


def income_logistic_cv(spark: SparkSession, folder: str) -> DataFrame:
    """Income classifier on the exported file, tuned over regParam {0.1, 0.01}; train and test AUC."""
    rows = _modelling_rows(_exported(spark, folder))
    est = linear.logistic(0.01, 10, CHAIN_THRESHOLD)
    grid = ParamGridBuilder().addGrid(est.threshold, [CHAIN_THRESHOLD]).addGrid(est.regParam, [0.1, 0.01]).build()
    tuned = _tune(rows, est, grid)
    reg = tuned.candidates[tuned.best_index]["regParam"]
    return written(_auc_report(rows, tuned.best).withColumn("reg_param", F.lit(float(reg))), rows)


def income_gbt_cv(spark: SparkSession, folder: str) -> DataFrame:
    """Boosted classification trees on the exported file, one candidate scored on 3 folds."""
    rows = _modelling_rows(_exported(spark, folder))
    est = trees.gbt_classifier(seed=SEED)
    grid = ParamGridBuilder().addGrid(est.stepSize, [0.1]).build()
    return written(_auc_report(rows, _tune(rows, est, grid).best), rows)


def income_gbt_classify(spark: SparkSession, folder: str) -> DataFrame:
    """One boosted classifier fitted on the training rows; P(1) and class of each test row."""
    rows = _modelling_rows(_exported(spark, folder))
    model = trees.gbt_classifier(seed=SEED).fit(rows.filter(F.col("split") == "train"))
    scored = model.transform(rows.filter(F.col("split") == "test"))
    return written(scored.select("person_id", "label", vector_to_array("probability")[1].alias("probability"), "prediction"), rows)


# ---------------------------------------------------------------- chain

def chain(reg_param: float = 0.01) -> Pipeline:
    """Encoder (listed levels, numbers first) followed by logistic regression at threshold 0.2."""
    coder = encode.DummyCoder(levelsJson=json.dumps(encode.EXPORT_LEVELS), numericCols=CENSUS_NUMERIC,
                              outputCol="features")
    return Pipeline(stages=[coder, linear.logistic(reg_param, 10, CHAIN_THRESHOLD)])


def raw_modelling_rows(df: DataFrame) -> DataFrame:
    """Raw census rows that pass the export's checks, with label and split."""
    ok = df.filter(encodable(df))
    return ok.withColumn("label", labels.income_label("income")).withColumn("split", split_side("person_id", SEED))


def fit_chain(spark: SparkSession, folder: str) -> tuple[PipelineModel, str]:
    """Fit the chain on raw training rows and save it; returns the model and its path."""
    rows = raw_modelling_rows(census(spark, folder))
    model = chain().fit(rows.filter(F.col("split") == "train"))
    path = fresh_path(spark, "income-chain")
    model.write().save(path)
    return model, path


def score_with_chain(model: PipelineModel, rows: DataFrame, more: list[str] | None = None) -> DataFrame:
    scored = model.transform(rows)
    return scored.select("person_id", *(more or []), "label", vector_to_array("probability")[1].alias("probability"), "prediction")


def _chain_scores(spark: SparkSession, folder: str, more: list[str] | None = None) -> DataFrame:
    _, path = fit_chain(spark, folder)
    test = raw_modelling_rows(census(spark, folder)).filter(F.col("split") == "test")
    return score_with_chain(PipelineModel.load(path), test, more)


def income_chain_fit_score(spark: SparkSession, folder: str) -> DataFrame:
    """Encoder and logistic model fitted together on raw training rows, saved, reloaded,
    and applied to the raw test rows."""
    return _chain_scores(spark, folder)


AUDITED_GROUPS = ["sex", "race"]


def group_errors(scored: DataFrame, attributes: list[str]) -> DataFrame:
    """Predictions and error rates for each level of each attribute, in one pass over the scored rows.

    A level is a value without outer white space, in lower case; null is a level
    of its own. ``tpr`` and ``fpr`` are null where no row of that class exists.
    """
    levels = scored.select("label", "prediction", *[F.lower(stripped(c)).alias(c) for c in attributes])
    count = lambda *conditions: F.coalesce(F.sum(reduce(Column.__and__, conditions).cast("int")), F.lit(0))
    positive, predicted = F.col("label") == 1.0, F.col("prediction") == 1.0
    sets = levels.groupingSets([[F.col(c)] for c in attributes], *map(F.col, attributes)).agg(
        F.grouping_id().alias("set"), F.count("*").alias("n_rows"), count(positive).alias("positives"), count(predicted).alias("predicted"),
        count(positive, predicted).alias("hits"), count(~positive, predicted).alias("alarms"))
    # In the set of one attribute, the bits of all others are 1, the first attribute's being the highest.
    every = 2 ** len(attributes) - 1
    own = {c: every - 2 ** (len(attributes) - 1 - i) for i, c in enumerate(attributes)}
    pick = lambda value: F.coalesce(*[F.when(F.col("set") == bits, value(c)) for c, bits in own.items()])
    negatives = F.col("n_rows") - F.col("positives")
    return sets.select(
        pick(F.lit).alias("attribute"), pick(F.col).alias("level"), "n_rows", "positives", "predicted",
        F.when(F.col("positives") > 0, F.col("hits") / F.col("positives")).alias("tpr"),
        F.when(negatives > 0, F.col("alarms") / negatives).alias("fpr"))


def income_group_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Error rates of the income model on the test rows, by sex and by race."""
    return group_errors(_chain_scores(spark, folder, AUDITED_GROUPS), AUDITED_GROUPS)


# ---------------------------------------------------------------- expected results in SQL
# Independent statements of what the simpler jobs return, for DuckDB over the
# raw tables registered under their own names.

def _sql_list(values: list[str]) -> str:
    return "[" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + "]"


def _sql_in(values: list[str]) -> str:
    return "(" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + ")"


_CATS = ", ".join(CENSUS_CATEGORICAL)
_LONG = f"(SELECT * FROM (SELECT person_id, {_CATS} FROM census_records) " \
        f"UNPIVOT INCLUDE NULLS (value FOR \"column\" IN ({_CATS})))"
_LEVELS = (
    "(SELECT \"column\", level, CAST(row_number() OVER (PARTITION BY \"column\" ORDER BY level) AS INTEGER) "
    f"AS position, n_rows FROM (SELECT \"column\", trim(value) AS level, count(*) AS n_rows FROM {_LONG} "
    "WHERE value IS NOT NULL GROUP BY \"column\", trim(value)))"
)
_DROPPED = " OR ".join(
    [f"(\"column\" = '{c}' AND level = '{b}')" for c, b in encode.BASELINES.items()]
    + [f"(\"column\" = '{c}' AND level = '?')" for c in encode.UNKNOWN_DROPPED]
)
_KEPT = (
    "(SELECT \"column\", level, CAST(row_number() OVER (PARTITION BY \"column\" ORDER BY level) AS INTEGER) "
    f"AS position FROM {_LEVELS} WHERE NOT ({_DROPPED}))"
)


def _codes_sql(levels: str) -> str:
    return (
        f"SELECT l.person_id, l.\"column\", v.position, CAST(n.n_levels AS INTEGER) AS n_levels FROM {_LONG} l "
        f"LEFT JOIN {levels} v ON v.\"column\" = l.\"column\" AND v.level = trim(l.value) "
        f"LEFT JOIN (SELECT \"column\", count(*) AS n_levels FROM {levels} GROUP BY \"column\") n "
        "ON n.\"column\" = l.\"column\""
    )


INCOME_LABEL_SQL = (
    "SELECT person_id, income, CAST(CASE WHEN income IS NULL THEN NULL WHEN trim(income) = '<=50K' THEN 0.0 "
    "ELSE 1.0 END AS DOUBLE) AS label FROM census_records"
)
DROP_ENCODED_SOURCES_SQL = (
    "SELECT person_id, age, fnlwgt, education_num, capital_gain, capital_loss, hours_per_week, income "
    "FROM census_records"
)
ATTACH_INDICATOR_BLOCK_SQL = (
    "SELECT r.*, " + ", ".join(f"b.{encode.indicator_name('workclass', lv)}" for lv in encode.EXPORT_LEVELS["workclass"])
    + " FROM census_records r LEFT JOIN (SELECT person_id, "
    + ", ".join(
        f"CAST(max(CASE WHEN trim(workclass) = '{lv}' THEN 1 ELSE 0 END) AS INTEGER) AS "
        f"{encode.indicator_name('workclass', lv)}" for lv in encode.EXPORT_LEVELS["workclass"])
    + " FROM census_records GROUP BY person_id) b ON r.person_id = b.person_id"
)
CENSUS_LEVELS_SQL = f"SELECT \"column\", level, position, n_rows FROM {_LEVELS}"
CENSUS_ONE_HOT_SQL = _codes_sql(_LEVELS)
CENSUS_DUMMY_CODE_SQL = _codes_sql(_KEPT)
CENSUS_VALUE_AUDIT_SQL = (
    f"SELECT \"column\", value, count(*) AS n_rows, coalesce(CASE "
    + " ".join(
        f"WHEN \"column\" = '{c}' THEN trim(value) IN "
        + _sql_in(encode.EXPORT_LEVELS[c] + [encode.BASELINES[c], encode.UNKNOWN]) for c in CENSUS_CATEGORICAL)
    + " WHEN \"column\" = 'income' THEN trim(value) IN ('<=50K', '>50K') END, false) AS known FROM "
    f"(SELECT {_CATS}, income FROM census_records) UNPIVOT INCLUDE NULLS (value FOR \"column\" IN ({_CATS}, income)) "
    "GROUP BY \"column\", value"
)
_EXPORT_ROWS = (
    "SELECT person_id, "
    + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in CENSUS_NUMERIC) + ", "
    + ", ".join(
        f"CAST(CASE WHEN trim({c}) = '{lv}' THEN 1 ELSE 0 END AS DOUBLE) AS {encode.indicator_name(c, lv)}"
        for c, lvs in encode.EXPORT_LEVELS.items() for lv in lvs)
    + ", trim(income) AS income FROM census_records WHERE income IS NOT NULL AND "
    + " AND ".join(f"{c} IS NOT NULL" for c in CENSUS_NUMERIC)
)
CENSUS_ENCODE_EXPORT_SQL = _EXPORT_ROWS
ASSEMBLE_ENCODED_VECTOR_SQL = (
    f"SELECT person_id, [{', '.join(export_features())}] AS features, "
    f"CAST(CASE WHEN income = '<=50K' THEN 0.0 ELSE 1.0 END AS DOUBLE) AS label FROM ({_EXPORT_ROWS})"
)
