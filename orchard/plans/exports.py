"""Loading of text exports: ratings, catalog, genre dictionary and churn accounts.

Each file is parsed by :mod:`orchard.sources.text`, which never drops a line.
Lines that can't be parsed, and records that the tables don't admit, go to a
quarantine with their text and the reason; the others go through the same
cleaning as the Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orchard.operators import catalog as cat
from orchard.operators import churn as ch
from orchard.operators import ratings as rt
from orchard.session import scratch_path
from orchard.sources import text


def set_aside(records: DataFrame, rule: Column, path: str) -> tuple[DataFrame, dict]:
    """Write the records with a ``reason`` to ``path``; return the others, and how many were read and rejected.

    ``rule`` is the reason why a parsed record is not admitted, or null. Records are counted while they are written.
    """
    judged = records.withColumn("reason", F.coalesce("reason", rule))
    seen = Observation()
    counted = judged.observe(seen, F.count(F.lit(1)).alias("n_read"), F.count("reason").alias("n_rejected"))
    counted.where("reason is not null").select("line", "reason").write.parquet(path)
    return judged.where("reason is null").drop("line", "reason"), seen.get


def load_text_exports(spark: SparkSession, ratings: str, catalog: str, genres: str, churn: str,
                      out_dir: str | None = None, encoding: str = "UTF-8") -> DataFrame:
    """Load four text exports into clean tables and count what became of their records.

    Takes the paths of the files or folders; ``encoding`` is the catalog's.
    Writes ``clean_ratings``, ``catalog``, ``genres`` and ``examples`` under
    ``out_dir``, and each file's rejected lines with their reasons under
    ``rejected/<file>``. Returns one row per file: ``file``, ``n_read``
    (records; headers and blank lines are none), ``n_rejected`` and
    ``n_loaded`` (rows of the table). What is neither was repeated or replaced
    by a later record.
    """
    out = out_dir or scratch_path(spark, "text_exports")
    unnamed = F.when(~(F.length("tag") > 0) | F.col("tag").isNull() | F.col("idx").isNull(), F.lit("no tag or position"))
    undated = F.when(F.col("ts").isNull(), F.lit("missing ts"))
    no_item = F.when(F.col("item_id").isNull(), F.lit("missing item_id"))
    no_account = F.when(F.col("account_id").isNull(), F.lit("missing account_id"))
    files = {
        "ratings": (text.rating_records(spark, ratings), F.coalesce(rt.rejection_reason(), undated)),
        "genres": (text.tag_records(spark, genres), unnamed),
        "catalog": (text.catalog_records(spark, catalog, encoding), no_item),
        "churn": (text.churn_records(spark, churn), F.coalesce(no_account, ch.missing_usage())),
    }
    good, counts = {}, {}
    for name, (records, rule) in files.items():
        good[name], counts[name] = set_aside(records, rule, f"{out}/rejected/{name}")
    tables = {
        "ratings": ("clean_ratings", rt.clean_ratings(good["ratings"])),
        "genres": ("genres", cat.genre_dictionary(good["genres"])),
        "catalog": ("catalog", cat.decoded_catalog(good["catalog"], good["genres"])),
        "churn": ("examples", ch.labeled_examples(good["churn"])),
    }
    report = []
    for name, (table, rows) in tables.items():
        rows.write.parquet(f"{out}/{table}")
        loaded = spark.read.parquet(f"{out}/{table}").count()  # read from the files' footers
        report.append((name, counts[name]["n_read"], counts[name]["n_rejected"], loaded))
    return spark.createDataFrame(report, "file string, n_read bigint, n_rejected bigint, n_loaded bigint")
