"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


@dataclass
class StreamPaths:
    """Where a streaming job writes: its result, its quarantine and their checkpoints."""

    output: str
    quarantine: str
    checkpoint: str

    @classmethod
    def under(cls, base: str) -> "StreamPaths":
        base = base.rstrip("/")
        return cls(output=f"{base}/output", quarantine=f"{base}/quarantine", checkpoint=f"{base}/checkpoint")


def read_stream(spark: SparkSession, source: str, schema, max_files: int | None = None) -> DataFrame:
    """File stream over a folder of Parquet files, or over one Parquet file.

    A single file is streamed through a glob that matches only that file, since
    the file source lists folders.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if source.rstrip("/").endswith(".parquet") and not _is_dir(spark, source):
        source = f"{source[:-1]}[{source[-1]}]"
    return reader.parquet(source)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def to_parquet(df: DataFrame, path: str, checkpoint: str, name: str) -> StreamingQuery:
    """Append to a Parquet folder; the sink's log makes replayed batches idempotent."""
    return (df.writeStream.format("parquet").outputMode("append").option("path", path)
            .option("checkpointLocation", f"{checkpoint}/{name}").trigger(availableNow=True).start())


def drain(*queries: StreamingQuery) -> None:
    """Wait until every query has processed all input available at its start."""
    for q in queries:
        q.awaitTermination()
        err = q.exception()
        if err is not None:
            raise RuntimeError(f"streaming query failed: {err}")
