"""Incremental anchored member baskets as till lines are uploaded.

The stream itself keeps no state. Lines, windows and cuts lie in segments under
the output folder, ``<table>/<first batch>-<last batch>``. Whenever eight
segments of one size are complete they are merged into one, so a batch reads a
few segments however many batches came before. Segments are never changed; a
batch replayed after a restart reads what it read before and writes the same.

Each micro-batch:

1. drops lines whose ``log_id`` is stored already (re-sent lines are copies, so
   only stored lines from the earliest new time on can match) and stores the
   others by member bucket;
2. for every member it touched, finds the *cut*: the start of the current window
   that takes in their earliest new line, or that line if there is none. A
   window's start depends on earlier lines only, so new lines change nothing
   before the cut;
3. rebuilds the member's windows from their lines at or after the cut.

A batch without new lines changes nothing. A window is current unless a later
segment cut the same member at or before its start.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orchard.operators import anchored, shoplog
from orchard.session import exists, names_in, scratch_path
from orchard.streaming.common import source_glob, source_schema

THRESHOLD_S = 6000
MEMBER_BUCKETS = 64
FAN = 8  # segments merged into one

SCHEMAS = {
    "lines": "log_id bigint, member_id bigint, logged_at timestamp_ntz, item string, mb int",
    "windows": "member_id bigint, window_start timestamp_ntz, n_lines bigint, items array<string>",
    "cuts": "member_id bigint, cut_at timestamp_ntz",
}


def segments(batches: int) -> list[tuple[int, int]]:
    """First and last batch of the segments that hold the first ``batches`` batches, oldest first."""
    out, first, size = [], 0, 1
    while size * FAN <= batches:
        size *= FAN
    while first < batches:
        while first + size > batches:
            size //= FAN
        out.append((first, first + size - 1))
        first += size
    return out


def read_segments(spark: SparkSession, out_dir: str, table: str, held: list[tuple[int, int]]) -> DataFrame:
    """Rows of a table's segments with ``segment``, the last batch of theirs."""
    parts = [spark.read.schema(SCHEMAS[table]).parquet(path).withColumn("segment", F.lit(last))
             for first, last in held if exists(spark, path := f"{out_dir}/{table}/{first}-{last}")]
    empty = spark.createDataFrame([], SCHEMAS[table] + ", segment int")
    return reduce(DataFrame.unionByName, parts or [empty])


def write_segment(rows: DataFrame, out_dir: str, table: str, first: int, last: int) -> None:
    """Write one segment, lines by member bucket, in order of time, which lets later scans skip older rows."""
    path = f"{out_dir}/{table}/{first}-{last}"
    if table == "lines":
        rows.repartition("mb").sortWithinPartitions("mb", "logged_at").write.mode("overwrite").partitionBy("mb").parquet(path)
    else:
        rows.sortWithinPartitions({"windows": "window_start", "cuts": "cut_at"}[table]).write.mode("overwrite").parquet(path)


def current_windows(windows: DataFrame, cuts: DataFrame) -> DataFrame:
    """Windows that no later segment has cut away."""
    later = (Window.partitionBy("member_id").orderBy(F.col("segment").desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    replaced = cuts.select("member_id", "segment", F.min("cut_at").over(later).alias("next_cut"))
    return (windows.join(replaced, ["member_id", "segment"])
            .where(F.col("next_cut").isNull() | (F.col("window_start") < F.col("next_cut")))
            .select("member_id", "window_start", "n_lines", "items"))


def cuts_of(first_new: DataFrame, windows: DataFrame, threshold_s: int = THRESHOLD_S) -> DataFrame:
    """member_id, cut_at: where each member's windows must be rebuilt from.

    ``first_new`` has each member's earliest new line as ``first_at``;
    ``windows`` are the current ones. Only a window that starts less than the
    threshold before that line takes it in.
    """
    reach = F.expr(f"first_at - INTERVAL {threshold_s} SECONDS")
    held = (windows.join(first_new, "member_id")
            .where((F.col("window_start") <= F.col("first_at")) & (F.col("window_start") > reach))
            .groupBy("member_id").agg(F.max("window_start").alias("held_from")))
    return first_new.join(held, "member_id", "left").select(
        "member_id", F.coalesce("held_from", "first_at").alias("cut_at"))


def add_batch(spark: SparkSession, batch: DataFrame, n: int, out_dir: str, threshold_s: int) -> None:
    """Store the new lines of batch ``n`` and rebuild the windows that they change."""
    before = segments(n)
    new = batch.dropDuplicates(["log_id"]).withColumn("mb", F.pmod(F.xxhash64("member_id"), F.lit(MEMBER_BUCKETS)).cast("int"))
    known = read_segments(spark, out_dir, "lines", before)
    earliest = batch.agg(F.min("logged_at").cast("string")).first()[0]
    if earliest is None:
        return
    sent = known.where(F.col("logged_at") >= F.lit(earliest).cast("timestamp_ntz")).select("log_id")
    write_segment(new.join(sent, "log_id", "left_anti"), out_dir, "lines", n, n)

    stored = read_segments(spark, out_dir, "lines", [(n, n)])
    first_new = stored.groupBy("member_id", "mb").agg(F.min("logged_at").alias("first_at"))
    # at most MEMBER_BUCKETS small ints: used to prune the stored lines
    buckets = [r["mb"] for r in first_new.select("mb").distinct().collect()]
    if not buckets:
        return
    since = F.expr(f"TIMESTAMP_NTZ'{earliest}' - INTERVAL {threshold_s} SECONDS")
    windows = current_windows(read_segments(spark, out_dir, "windows", before).where(F.col("window_start") > since),
                              read_segments(spark, out_dir, "cuts", before))
    write_segment(cuts_of(first_new.drop("mb"), windows, threshold_s), out_dir, "cuts", n, n)
    cuts = read_segments(spark, out_dir, "cuts", [(n, n)]).drop("segment")
    touched = known.unionByName(stored).where(F.col("mb").isin(buckets) & (F.col("logged_at") > since))
    rebuild = touched.join(cuts, "member_id").where(F.col("logged_at") >= F.col("cut_at")).select("member_id", "logged_at", "item")
    write_segment(anchored.anchored_baskets(rebuild, ["member_id"], "logged_at", "item", threshold_s), out_dir, "windows", n, n)


def merge_segments(spark: SparkSession, n: int, out_dir: str) -> None:
    """Merge the segments that batch ``n`` completes, if any, into one."""
    first, last = segments(n + 1)[-1]
    if first == last:
        return
    parts = [s for s in segments(n) if s[0] >= first] + [(n, n)]
    lines, windows, cuts = (read_segments(spark, out_dir, table, parts) for table in ("lines", "windows", "cuts"))
    write_segment(lines.drop("segment"), out_dir, "lines", first, last)
    write_segment(current_windows(windows, cuts), out_dir, "windows", first, last)
    write_segment(cuts.groupBy("member_id").agg(F.min("cut_at").alias("cut_at")), out_dir, "cuts", first, last)


def start(spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str,
          max_files_per_trigger: int | None = None, threshold_s: int = THRESHOLD_S,
          available_now: bool = True):
    """Start the basket stream over ``source``; returns the running query."""
    reader = spark.readStream.schema(source_schema(spark, source))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    uploads = reader.parquet(source_glob(spark, source))
    lines = shoplog.basket_columns(shoplog.typed_of(shoplog.parsed_lines(uploads)))

    def process(batch: DataFrame, batch_id: int) -> None:
        batch.persist(StorageLevel.MEMORY_AND_DISK)  # read twice, parsed once
        add_batch(spark, batch, batch_id, out_dir, threshold_s)
        batch.unpersist()
        merge_segments(spark, batch_id, out_dir)

    trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    return (lines.writeStream.foreachBatch(process)
            .option("checkpointLocation", f"{checkpoint_dir}/baskets")
            .trigger(**trigger).start())


def read_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current windows of all members."""
    last = max((int(name.split("-")[1]) for name in names_in(spark, f"{out_dir}/windows")), default=-1)
    held = segments(last + 1)
    return current_windows(read_segments(spark, out_dir, "windows", held), read_segments(spark, out_dir, "cuts", held))


def run(spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str,
        max_files_per_trigger: int | None = None) -> DataFrame:
    """Process everything available at ``source`` and return the current baskets."""
    start(spark, source, out_dir, checkpoint_dir, max_files_per_trigger).awaitTermination()
    return read_table(spark, out_dir)


def stream_shop_baskets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Consume the till log as a stream and return the current member baskets."""
    out = out_dir or scratch_path(spark, "basket_stream")
    return run(spark, f"{data_dir.rstrip('/')}/shop_log.parquet", f"{out}/table", f"{out}/checkpoint")
