"""Shot ingest: quarantine malformed rows and keep the earliest-received copy per shot.

Copies of a shot can arrive days later and in any order, so no event-time
watermark can bound how long a shot must be remembered. The state keeps little of
each shot: when the copy written so far was received, and the few facts that
daily totals need. A copy that was received later changes nothing. One that was
received earlier is written as well, with ``replaced``, the facts of the row whose
place it takes. So the output is a log of changes that file sinks can append to:
``standing`` gives the table that it stands for, and totals can follow it by adding
each row and taking off what it replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from mlyard.functions import sparse
from mlyard.operators import shots as shot_ops
from mlyard.sources.tables import SHOT_WIDTH
from mlyard.streaming.common import StreamPaths, drain, read_stream, to_parquet

SHOT_SCHEMA = ("shot_id bigint, channel_id int, aired_at timestamp, received_at timestamp, label double, "
               "idx array<int>, val array<double>")
OUT_COLUMNS = ["shot_id", "channel_id", "aired_at", "received_at", "label", "indices", "values"]
LOG_SCHEMA = ("shot_id bigint, channel_id int, aired_at timestamp, received_at timestamp, label double, "
              "indices array<int>, values array<double>, frames double, "
              "replaced struct<received_at: timestamp, channel_id: int, aired_at: timestamp, label: double, frames: double>")

# Python only compares when copies were received. All else passes through it as text, because every column
# costs time for every shot. Times travel as microseconds, which no time zone can shift.
_FACTS = "received bigint, channel_id int, aired bigint, label double, frames double"
_VECTOR = "indices array<int>, values array<double>"

#: Groups of shots that share a state entry. A call of Python costs milliseconds, so there is one for a group and not
#: for every shot. Checkpoints depend on this number.
GROUPS = 1 << 14


def _first_copy_fn():
    """The state function of a group of shots, built as a closure so workers receive it by value."""

    def first_copy(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        # Keep only the running earliest copies, so a shot re-sent very many
        # times never has all its copies in memory at once.
        known = {shot: old for shot, *old in zip(*state.get, strict=True)} if state.exists else {}
        best = {}
        for chunk in batches:
            for shot, received, facts, vector in zip(chunk["shot"], chunk["received"], chunk["facts"], chunk["vector"], strict=True):
                earliest = best.get(shot) or known.get(shot)
                if earliest is None or received < earliest[0]:
                    best[shot] = int(received), facts, vector
        if not best:
            return
        log = [(shot, facts, vector, known.get(shot, (None, None))[1]) for shot, (_, facts, vector) in best.items()]
        known.update((shot, copy[:2]) for shot, copy in best.items())
        state.update((list(known), *map(list, zip(*known.values(), strict=True))))
        yield pd.DataFrame(log, columns=["shot", "facts", "vector", "old"], dtype=object)

    return first_copy


def first_copies(valid: DataFrame) -> DataFrame:
    """The log of changes to the table of each shot's earliest-received copy."""
    frames = F.when(F.get("idx", F.lit(0)) == 1, F.get("val", F.lit(0))).otherwise(0.0)  # shot length is the first feature
    received = F.unix_micros("received_at").alias("received")
    facts = F.struct(received, "channel_id", F.unix_micros("aired_at").alias("aired"), "label", frames.alias("frames"))
    vector = F.struct(sparse.zero_based("idx").alias("indices"), F.col("val").alias("values"))
    group = F.pmod(F.xxhash64("shot_id"), F.lit(GROUPS)).alias("group")
    shaped = valid.select(group, F.col("shot_id").cast("string").alias("shot"), received, F.to_json(facts).alias("facts"), F.to_json(vector).alias("vector"))
    changes = shaped.groupBy("group").applyInPandasWithState(
        _first_copy_fn(), outputStructType="shot string, facts string, vector string, old string",
        stateStructType="shots array<string>, received array<bigint>, facts array<string>", outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout)
    read = changes.select(F.col("shot").cast("bigint").alias("shot_id"), F.from_json("facts", _FACTS).alias("now"), F.from_json("vector", _VECTOR).alias("vector"),
                          F.from_json("old", _FACTS).alias("old"))
    old = F.struct(F.timestamp_micros("old.received").alias("received_at"), F.col("old.channel_id").alias("channel_id"),
                   F.timestamp_micros("old.aired").alias("aired_at"), F.col("old.label").alias("label"), F.col("old.frames").alias("frames"))
    return read.select(
        "shot_id", "now.channel_id", F.timestamp_micros("now.aired").alias("aired_at"), F.timestamp_micros("now.received").alias("received_at"),
        "now.label", "vector.indices", "vector.values", "now.frames", F.when(F.col("old.received").isNotNull(), old).alias("replaced"))


def standing(log: DataFrame) -> DataFrame:
    """The rows of a log that no later row replaced: one for each shot.

    Replaced rows are few, so the planner can send them to the log instead of shuffling it.
    """
    gone = log.where("replaced IS NOT NULL").select("shot_id", F.col("replaced.received_at").alias("received_at"))
    return log.join(gone, ["shot_id", "received_at"], "left_anti").drop("replaced")


def _split(stream: DataFrame) -> tuple[DataFrame, DataFrame]:
    ok = sparse.well_formed("idx", "val", SHOT_WIDTH)
    return stream.filter(ok), stream.filter(~ok)


def ingest_shots(spark: SparkSession, source: str, paths: StreamPaths, max_files: int | None = None) -> str:
    """Run the ingest until the input available now is consumed; returns the folder of the log."""
    stream = read_stream(spark, source, SHOT_SCHEMA, max_files)
    valid, bad = _split(stream)
    q1 = to_parquet(bad, paths.quarantine, paths.checkpoint, "quarantine")
    q2 = to_parquet(first_copies(valid), paths.output, paths.checkpoint, "output")
    drain(q1, q2)
    return paths.output


def assign_shots(spark: SparkSession, source: str, model_path: str, paths: StreamPaths,
                 max_files: int | None = None) -> str:
    """Assign each shot's earliest copy to the nearest centre of a saved k-means model; returns the folder of the log."""
    model = KMeansModel.load(model_path)
    stream = read_stream(spark, source, SHOT_SCHEMA, max_files)
    valid, bad = _split(stream)
    firsts = shot_ops.with_vector(shot_ops.l2_normalized(first_copies(valid)), SHOT_WIDTH)
    scored = model.setFeaturesCol("features").setPredictionCol("cluster").transform(firsts)
    out = scored.select("shot_id", "received_at", F.col("cluster").cast("int").alias("cluster"), "replaced")
    q1 = to_parquet(bad, paths.quarantine, paths.checkpoint, "quarantine")
    q2 = to_parquet(out, paths.output, paths.checkpoint, "output")
    drain(q1, q2)
    return paths.output
