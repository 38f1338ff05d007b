"""Continuous upsert of arriving ratings into the clean ratings table.

The stream keeps, per (user_id, item_id), the best ``ts * 8 + rating`` seen
so far as streaming aggregation state (checkpointed, restored on restart). In
update mode every micro-batch emits only the pairs whose value changed; the
sink writes them under ``changes/batch=<id>``, overwriting on replay, so the
write is idempotent. The clean table is the latest value per pair over the
change log, which equals the batch job's result whatever the batching.
:func:`compact` writes a snapshot so that reads skip older change folders.
Invalid rows go to a quarantine file sink (exactly-once by its own log).

For very large tables the state store should be RocksDB
(``spark.sql.streaming.stateStore.providerClass``), set before the first run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.operators import ratings as rt
from orchard.session import exists, scratch_path
from orchard.streaming.common import source_glob, source_schema


def start(spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str,
          max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the upsert and quarantine streams; returns the two queries."""
    reader = spark.readStream.schema(source_schema(spark, source))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(source_glob(spark, source))

    best = (raw.where(rt.is_valid())
            .groupBy("user_id", "item_id")
            .agg(F.max(F.col("ts") * 8 + F.col("rating").cast("long")).alias("_k")))

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_dir}/changes/batch={batch_id}")

    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    upsert = (best.writeStream.outputMode("update").foreachBatch(write_changes)
              .option("checkpointLocation", f"{checkpoint_dir}/upsert")
              .trigger(**trigger).start())
    quarantine = (rt.rejected_ratings(raw).writeStream.format("parquet")
                  .option("path", f"{table_dir}/quarantine")
                  .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
                  .trigger(**trigger).start())
    return upsert, quarantine


def _latest_keys(spark: SparkSession, table_dir: str) -> DataFrame:
    """user_id, item_id, _k: the newest snapshot plus the changes written after it."""
    changes = spark.read.parquet(f"{table_dir}/changes")
    if exists(spark, f"{table_dir}/snapshots"):
        snaps = spark.read.parquet(f"{table_dir}/snapshots")
        upto = snaps.agg(F.max("upto")).first()[0]
        base = snaps.where(F.col("upto") == upto).select("user_id", "item_id", "_k")
        newer = changes.where(F.col("batch") > upto).select("user_id", "item_id", "_k")
        rows = base.unionByName(newer)
    else:
        rows = changes.select("user_id", "item_id", "_k")
    return rows.groupBy("user_id", "item_id").agg(F.max("_k").alias("_k"))


def read_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The clean ratings table: the latest value per pair over the change log."""
    latest = _latest_keys(spark, table_dir)
    return latest.select(
        "user_id", "item_id",
        F.pmod(F.col("_k"), F.lit(8)).cast("double").alias("rating"),
        F.expr(f"timestampadd(SECOND, (_k - pmod(_k, 8)) div 8, {rt.EPOCH_NTZ})").alias("rated_at"))


def compact(spark: SparkSession, table_dir: str) -> int:
    """Write a snapshot of the table as of the newest batch; returns that batch.

    Later reads start from the newest snapshot and read only change folders
    written after it (the batch folders are pruned by their partition value).
    Nothing is deleted.
    """
    upto = spark.read.parquet(f"{table_dir}/changes").agg(F.max("batch")).first()[0]
    _latest_keys(spark, table_dir).write.mode("overwrite").parquet(
        f"{table_dir}/snapshots/upto={upto}")
    return int(upto)


def run(spark: SparkSession, source: str, table_dir: str, checkpoint_dir: str,
        max_files_per_trigger: int | None = None) -> DataFrame:
    """Process everything available at ``source`` and return the table."""
    for q in start(spark, source, table_dir, checkpoint_dir, max_files_per_trigger):
        q.awaitTermination()
    return read_table(spark, table_dir)


def stream_ratings_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Consume the ratings table as a stream and return the upserted clean table."""
    out = out_dir or scratch_path(spark, "ratings_stream")
    return run(spark, f"{data_dir.rstrip('/')}/ratings.parquet", f"{out}/table", f"{out}/checkpoint")
