"""Stream sources and idempotent sinks."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark import schemas
from tidemark.session import use_utc


def stream_log(spark: SparkSession, folder: str, name: str, *, files_per_batch: int | None = None) -> DataFrame:
    """A log table delivered as Parquet files into ``folder``, read as a stream
    under the log's declared schema. A micro-batch takes all files that have
    arrived, or the oldest ``files_per_batch``."""
    use_utc(spark)
    reader = spark.readStream.schema(schemas.TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def start_files(df: DataFrame, out: str, checkpoint: str, *, mode: str = "append",
                available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Append a streaming result to Parquet files (exactly once via the sink log)."""
    w = df.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    w = w.outputMode(mode)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def batch_folder(out: str, batch_id: int) -> str:
    return f"{out}/batch={batch_id:012d}"


def write_batch(df: DataFrame, out: str, batch_id: int) -> None:
    """Write one micro-batch's rows to a new attempt folder under its batch id.

    A micro-batch re-run after a failure writes another attempt instead of
    deleting the first; readers take exactly one committed attempt per batch
    id (``committed_attempts``), so every batch counts once and nothing is
    ever removed."""
    df.write.mode("errorifexists").parquet(f"{batch_folder(out, batch_id)}/attempt={uuid.uuid4().hex}")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_attempts(spark: SparkSession, out: str, *, after: int = -1, latest: bool = False) -> dict[int, str]:
    """Per batch id above ``after`` under ``out``, the path of its first committed attempt
    (one with a ``_SUCCESS`` marker); with ``latest``, only the highest such id."""
    jvm, root, fs = _fs(spark, out)
    found: dict[int, str] = {}
    if not fs.exists(root):
        return found
    names = {b.getPath().getName(): b for b in fs.listStatus(root)}
    for name in sorted((n for n in names if n.startswith("batch=")), reverse=True):
        b, bid = names[name], int(name[len("batch="):])
        if bid <= after or (latest and found):
            break
        attempts = sorted(a.getPath().toString() for a in fs.listStatus(b.getPath())
                          if a.getPath().getName().startswith("attempt=")
                          and fs.exists(jvm.org.apache.hadoop.fs.Path(a.getPath(), "_SUCCESS")))
        if attempts:
            found[bid] = attempts[0]
    return found


def start_batches(df: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, *,
                  mode: str = "append", available_now: bool = True) -> StreamingQuery:
    """Run ``handle(batch_df, batch_id)`` for every micro-batch."""
    w = df.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).outputMode(mode)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def read_batches(spark: SparkSession, out: str, schema=None, *, with_batch_id: bool = False) -> DataFrame:
    """All rows written by ``write_batch`` under ``out``, one committed attempt
    per batch id; ``with_batch_id`` adds the id as ``batch_id``."""
    paths = [p for _, p in sorted(committed_attempts(spark, out).items())]
    if not paths:
        raise FileNotFoundError(f"no committed batches under {out}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.parquet(*paths)
    if with_batch_id and "batch_id" not in df.columns:
        df = df.withColumn("batch_id", F.regexp_extract(F.input_file_name(), r"batch=([0-9]+)", 1).cast("long"))
    return df
