"""Daily airtime and commercials of each channel, kept up to date while shots arrive.

The totals follow the log of changes that the shot ingest writes: every row adds
a shot to the day on which it aired, and takes off the one that it replaced. Spark keeps the totals as
state and hands on the days that changed. They are appended to a table of
revisions, in which the latest of a channel and day counts; a batch that runs
again after a failure only repeats its revisions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mlyard.streaming.common import StreamPaths, drain, read_stream
from mlyard.streaming.shots import LOG_SCHEMA, ingest_shots

DAY = 86_400
TOTALS = ["n_shots", "frames", "n_timed", "ad_frames", "n_timed_ads"]


def local_date(aired_at: Column, offset_minutes: Column) -> Column:
    """The date at a fixed distance from UTC, whatever the session's time zone."""
    local = F.unix_seconds(aired_at) + 60 * F.coalesce(offset_minutes, F.lit(0))
    return F.date_from_unix_date(F.floor(local / DAY).cast("int"))


def daily_totals(log: DataFrame, channels: DataFrame) -> DataFrame:
    """Shots and frames by channel and local date, from a log of changes (a table or a stream)."""
    fact = lambda sign, row: F.struct(
        F.lit(sign).alias("sign"), *[(F.col(f"{row}{c}")).alias(c) for c in ("channel_id", "aired_at", "label", "frames")])
    changes = log.select(F.explode(F.array(fact(1, ""), F.when(F.col("replaced").isNotNull(), fact(-1, "replaced.")))).alias("c"))
    offsets = channels.select("channel_id", "utc_offset_minutes")
    dated = changes.where("c IS NOT NULL").select("c.*").join(offsets, "channel_id", "left")
    timed, ad = F.col("frames") != 0, F.col("label") == 1.0
    total = lambda value, when, name: F.sum(F.when(when, F.col("sign") * value).otherwise(0)).alias(name)
    # Frames are sums of fractions, so taking some off may leave a trace; counts tell when nothing is left.
    return dated.groupBy("channel_id", local_date(F.col("aired_at"), F.col("utc_offset_minutes")).alias("local_date")).agg(
        F.sum("sign").alias("n_shots"),
        total(F.col("frames"), timed, "frames"), total(F.lit(1), timed, "n_timed"),
        total(F.col("frames"), timed & ad, "ad_frames"), total(F.lit(1), timed & ad, "n_timed_ads"))


def follow_ad_load(spark: SparkSession, source: str, channels: DataFrame, paths: StreamPaths, revisions: str,
                   max_files: int | None = None) -> str:
    """Ingest the shots available now and bring the totals up to date; returns the folder of revisions."""
    log = read_stream(spark, ingest_shots(spark, source, paths, max_files), LOG_SCHEMA, max_files)
    totals = daily_totals(log, channels)

    def append(changed: DataFrame, batch: int) -> None:
        changed.withColumn("batch", F.lit(batch).cast("long")).write.mode("append").parquet(revisions)

    append(spark.createDataFrame([], totals.schema), -1)  # so that there is a table even if no shot arrives
    query = (totals.writeStream.outputMode("update").foreachBatch(append)
             .option("checkpointLocation", f"{paths.checkpoint}/ad-load").trigger(availableNow=True).start())
    drain(query)
    return revisions


def ad_load(revisions: DataFrame, channels: DataFrame) -> DataFrame:
    """The current share of commercials by channel and day, from the revisions written so far."""
    latest = F.max_by(F.struct(*TOTALS), "batch").alias("t")
    days = revisions.groupBy("channel_id", "local_date").agg(latest).select("channel_id", "local_date", "t.*").where("n_shots > 0")
    frames = F.when(F.col("n_timed") > 0, F.col("frames")).otherwise(0.0)
    ads = F.when(F.col("n_timed_ads") > 0, F.col("ad_frames")).otherwise(0.0)
    return days.join(channels.select("channel_id", "code"), "channel_id", "left").select(
        "channel_id", "local_date", "code", "n_shots", frames.alias("frames"), ads.alias("ad_frames"),
        F.when(frames != 0, ads / frames).alias("ad_share"))
