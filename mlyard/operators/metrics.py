"""Evaluation metrics computed as distributed aggregations.

``exact_auc`` is the Mann-Whitney statistic with ties counting half. It needs
the number of negatives below each score, a prefix sum over sorted scores.
Instead of one global window (which would pull every row into one task) the
distinct scores are cut into quantile buckets: prefix sums run per bucket in
parallel and a small table of bucket totals supplies each bucket's offset.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mlyard.session import written

#: Distinct scores that are sorted in one bucket, on average.
SCORES_PER_BUCKET = 200_000


def _score_counts(df: DataFrame, score: str, label: str, by: list[str]) -> DataFrame:
    return (
        df.filter(F.col(score).isNotNull() & F.col(label).isNotNull())
        .groupBy(*by, F.col(score).cast("double").alias("score"))
        .agg(
            F.sum(F.when(F.col(label) == 1.0, 1).otherwise(0)).cast("bigint").alias("pos"),
            F.sum(F.when(F.col(label) == 1.0, 0).otherwise(1)).cast("bigint").alias("neg"),
        )
    )


def _bucket_splits(counts: DataFrame, n_buckets: int) -> list[float]:
    """Quantile cut points of the distinct scores; ``n_buckets`` values at most."""
    probs = [i / n_buckets for i in range(1, n_buckets)]
    row = counts.agg(F.percentile_approx("score", probs, 10 * n_buckets).alias("q")).first()
    cuts = sorted({float(x) for x in (row["q"] or [])}) or [0.0]
    return [float("-inf")] + cuts + [float("inf")]


def area(wins: Column, n_pos: Column, n_neg: Column) -> Column:
    """Won pairs over all pairs, null without one; the number of pairs may exceed a bigint."""
    pairs = n_pos.cast("double") * n_neg
    return F.when(pairs > 0, wins / pairs)


def exact_auc(df: DataFrame, score: str, label: str, by: list[str] | None = None,
              n_buckets: int | None = None) -> DataFrame:
    """Exact area under the ROC curve per group of ``by``.

    Returns ``by`` columns, ``n_pos``, ``n_neg`` and ``auc`` (null when a class
    is empty). Labels are 1.0 for positives; anything else is a negative. The
    number of buckets follows the number of distinct scores unless it is given.
    """
    keep = list(by or [])
    by = keep or ["_all"]
    if not keep:
        df = df.withColumn("_all", F.lit(0))
    # Written, so that the model behind the scores runs once for the buckets and the result.
    counts = written(_score_counts(df, score, label, by))
    splits = _bucket_splits(counts, n_buckets or counts.count() // SCORES_PER_BUCKET + 1)
    bucketed = Bucketizer(splits=splits, inputCol="score", outputCol="bucket", handleInvalid="keep").transform(counts)

    in_bucket = Window.partitionBy(*by, "bucket").orderBy("score").rowsBetween(Window.unboundedPreceding, 0)
    running = bucketed.withColumn("neg_upto", F.sum("neg").over(in_bucket))

    per_bucket = bucketed.groupBy(*by, "bucket").agg(F.sum("neg").alias("bucket_neg"))
    earlier = Window.partitionBy(*by).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.withColumn("offset", F.coalesce(F.sum("bucket_neg").over(earlier), F.lit(0)))
    # One row per (group, bucket): bounded by the bucket count times the groups.
    joined = running.join(F.broadcast(offsets.select(*by, "bucket", "offset")), by + ["bucket"])

    below = F.col("offset") + F.col("neg_upto") - F.col("neg")
    sums = [
        F.sum(F.col("pos") * (below + 0.5 * F.col("neg"))).alias("wins"),
        F.coalesce(F.sum("pos"), F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("bigint").alias("n_neg"),
    ]
    # Without groups a global aggregate still returns its one row on empty input.
    out = joined.groupBy(*keep).agg(*sums) if keep else joined.agg(*sums)
    auc = area(F.col("wins"), F.col("n_pos"), F.col("n_neg"))
    return out.select(*keep, "n_pos", "n_neg", auc.alias("auc"))


def binned_auc(df: DataFrame, score: str, label: str, n_bins: int = 1000, accuracy: int = 100_000) -> DataFrame:
    """Approximate AUC from at most ``n_bins`` equal-count score bins.

    Pairs inside one bin count as ties, so the error is at most half the share
    of positive-negative pairs that share a bin. Two passes: one quantile
    sketch, one aggregation to ``n_bins`` rows; the final sum runs on that
    bounded table.
    """
    rows = df.filter(F.col(score).isNotNull() & F.col(label).isNotNull())
    probs = [i / n_bins for i in range(1, n_bins)]
    q = rows.agg(F.percentile_approx(score, probs, accuracy).alias("q")).first()["q"] or []
    splits = [float("-inf")] + (sorted({float(x) for x in q}) or [0.0]) + [float("inf")]
    binned = Bucketizer(splits=splits, inputCol=score, outputCol="bin", handleInvalid="keep").transform(
        rows.select(F.col(score).cast("double").alias(score), label)
    )
    per_bin = binned.groupBy("bin").agg(
        F.sum(F.when(F.col(label) == 1.0, 1).otherwise(0)).cast("bigint").alias("pos"),
        F.sum(F.when(F.col(label) == 1.0, 0).otherwise(1)).cast("bigint").alias("neg"),
    )
    # At most n_bins rows, so a single ordered window is bounded.
    earlier = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    scored = per_bin.withColumn("below", F.coalesce(F.sum("neg").over(earlier), F.lit(0)))
    agg = scored.agg(
        F.sum(F.col("pos") * (F.col("below") + 0.5 * F.col("neg"))).alias("wins"),
        F.sum("pos").alias("n_pos"),
        F.sum("neg").alias("n_neg"),
    )
    auc = area(F.col("wins"), F.col("n_pos"), F.col("n_neg"))
    n_rows = F.coalesce(F.col("n_pos"), F.lit(0)) + F.coalesce(F.col("n_neg"), F.lit(0))
    return agg.select(n_rows.cast("bigint").alias("n_rows"), auc.alias("auc"))


def rmse_by(df: DataFrame, label: str, prediction: str, by: list[str] | None = None) -> DataFrame:
    """Row count and root mean squared error per group."""
    by = list(by or [])
    err = F.col(prediction) - F.col(label)
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    )


def confusion_counts(df: DataFrame, probability: str, label: str, thresholds: list[float]) -> DataFrame:
    """tp, fp, tn, fn per threshold; a row is predicted 1 when probability > t."""
    aggs = []
    for i, t in enumerate(thresholds):
        pred = F.col(probability) > F.lit(t)
        pos = F.col(label) == 1.0
        for name, cond in (("tp", pred & pos), ("fp", pred & ~pos), ("tn", ~pred & ~pos), ("fn", ~pred & pos)):
            aggs.append(F.sum(F.when(cond, 1).otherwise(0)).cast("bigint").alias(f"{name}_{i}"))
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(float(t)).alias("threshold"), *[F.col(f"{n}_{i}").alias(n) for n in ("tp", "fp", "tn", "fn")])
        for i, t in enumerate(thresholds)
    ])
    return wide.select(F.inline(rows))
