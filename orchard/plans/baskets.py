"""Till-log and basket jobs: typed log, anchored baskets, frequent itemsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.functions.timeparse import TILL_TIME_PATTERN
from orchard.operators import anchored, itemsets, shoplog
from orchard.session import checkpoint, scratch_path
from orchard.sources import tables, text

THRESHOLD_S = 6000
MIN_SUPPORT = 0.1

# ---------------------------------------------------------------- reference SQL

TYPED_LOG_CTE = r"""
parts AS (
  SELECT *, regexp_extract(logged_at,
      '__TILL_TIME_PATTERN__',
      ['y', 'mo', 'd', 'mk', 'h', 'mi', 's']) AS g
  FROM (SELECT DISTINCT ON (log_id) * FROM shop_log ORDER BY log_id)
),
nums AS (
  SELECT *, TRY_CAST(g.y AS INT) AS y, TRY_CAST(g.mo AS INT) AS mo, TRY_CAST(g.d AS INT) AS d,
         g.mk AS mk, TRY_CAST(g.h AS INT) AS h, TRY_CAST(g.mi AS INT) AS mi, TRY_CAST(g.s AS INT) AS s
  FROM parts
),
hours AS (
  SELECT *, CASE WHEN mk = '' THEN h
                 WHEN h BETWEEN 1 AND 12 THEN h % 12 + CASE WHEN mk = '下午' THEN 12 ELSE 0 END
            END AS h24
  FROM nums
),
typed_log AS (
  SELECT log_id, member_id,
         try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d', y, mo, d, h24, mi, s),
                      '%Y-%m-%d %H:%M:%S') AS logged_at,
         nullif(regexp_replace(item_code, '^[\s\pZ\x{0B}\x{85}]+|[\s\pZ\x{0B}\x{85}]+$', '', 'g'),
                '') AS item,
         store_code, receipt_no, qty, unit_price
  FROM hours
  WHERE y IS NOT NULL AND h24 BETWEEN 0 AND 23 AND mi < 60 AND s < 60
)""".replace("__TILL_TIME_PATTERN__", TILL_TIME_PATTERN)

TYPED_LOG_SQL = f"""
WITH {TYPED_LOG_CTE}
SELECT * FROM typed_log WHERE logged_at IS NOT NULL"""

def _anchored_sql(key: str | None) -> str:
    """Anchored windows by recursion over next(t) = first time >= t + 6000 s."""
    k = f"{key}, " if key else ""
    part = f"PARTITION BY {key} " if key else ""
    on = f"n.{key} = x.{key} AND " if key else ""
    lk = f"l.{key} = x.{key} AND " if key else ""
    first = f"SELECT {key}, min(t) FROM d GROUP BY {key}" if key else "SELECT min(t) FROM d"
    return f"""
WITH RECURSIVE {TYPED_LOG_CTE},
lines AS (SELECT {k}logged_at AS t, item FROM typed_log
          WHERE logged_at IS NOT NULL AND item IS NOT NULL),
d AS (SELECT DISTINCT {k}t FROM lines),
probes AS (SELECT {k}t AS src, t + INTERVAL 6000 SECOND AS tm, 0 AS kind FROM d
           UNION ALL SELECT {k}NULL, t, 1 FROM d),
nxt AS (SELECT {k}src AS t, hit AS n FROM (
          SELECT {k}src, kind,
                 min(CASE WHEN kind = 1 THEN tm END) OVER (
                   {part}ORDER BY tm, kind ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS hit
          FROM probes) WHERE kind = 0),
anchor({k}a) AS (
  {first}
  UNION ALL
  SELECT {"n." + key + ", " if key else ""}n.n FROM anchor x JOIN nxt n ON {on}n.t = x.a
  WHERE n.n IS NOT NULL),
assigned AS (SELECT {"l." + key + ", " if key else ""}x.a AS window_start, l.item
             FROM lines l JOIN anchor x
             ON {lk}l.t >= x.a AND l.t < x.a + INTERVAL 6000 SECOND)
SELECT {k}window_start, count(*) AS n_lines, list_sort(list(DISTINCT item)) AS items
FROM assigned GROUP BY {k}window_start"""


ANCHORED_MEMBER_BASKETS_SQL = _anchored_sql("member_id")

ANCHORED_LOG_BASKETS_SQL = _anchored_sql(None)

TILL_TIME_REJECTIONS_SQL = f"""
WITH {TYPED_LOG_CTE}
SELECT reason, count(*) AS n_lines FROM (
  SELECT CASE
      WHEN logged_at IS NULL THEN 'missing'
      WHEN logged_at = '' THEN 'empty'
      WHEN NOT regexp_matches(logged_at, '{TILL_TIME_PATTERN}') THEN 'unrecognised form'
      ELSE 'impossible date or time' END AS reason
  FROM (SELECT DISTINCT ON (log_id) * FROM shop_log ORDER BY log_id) s
  WHERE log_id NOT IN (SELECT log_id FROM typed_log WHERE logged_at IS NOT NULL))
GROUP BY reason"""

BASKET_FILE_CTE = """
baskets AS (
  SELECT line_no AS bid,
         list_sort(list_distinct(list_filter(string_split(line, ' '), lambda x: x <> ''))) AS items
  FROM basket_lines)"""


def apriori_sql(baskets_cte: str) -> str:
    """Every itemset in at least ceil(N / 10) baskets, level by level."""
    return f"""
WITH RECURSIVE {baskets_cte},
need AS (SELECT CAST(ceil(count(*) / 10) AS BIGINT) AS m FROM baskets),
bi AS (SELECT DISTINCT bid, unnest(items) AS item FROM baskets),
f1 AS (SELECT item, count(*) AS freq FROM bi GROUP BY item
       HAVING count(*) >= (SELECT m FROM need)),
sets(items, freq) AS (
  SELECT [item], freq FROM f1
  UNION ALL
  SELECT c.items, c.freq FROM (
    SELECT list_append(s.items, f.item) AS items,
           (SELECT count(*) FROM baskets b
            WHERE list_has_all(b.items, list_append(s.items, f.item))) AS freq
    FROM sets s JOIN f1 f ON f.item > s.items[len(s.items)]) c
  WHERE c.freq >= (SELECT m FROM need))
SELECT items, CAST(len(items) AS INTEGER) AS size, CAST(freq AS BIGINT) AS freq FROM sets"""


BASKET_FILE_ITEMSETS_SQL = apriori_sql(BASKET_FILE_CTE)

MEMBER_BASKETS_CTE = f"""
baskets AS (
  SELECT row_number() OVER () AS bid, items FROM ({ANCHORED_MEMBER_BASKETS_SQL}) w)"""

LOG_ITEMSETS_SQL = apriori_sql(MEMBER_BASKETS_CTE)

MULTI_ITEM_ITEMSETS_SQL = f"""
WITH s AS ({BASKET_FILE_ITEMSETS_SQL})
SELECT items, '[' || array_to_string(items, ',') || ']' AS label, freq FROM s WHERE size >= 2"""

# ---------------------------------------------------------------- jobs


def ingest_shop_log(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the typed log and quarantine lines whose time does not parse."""
    out = out_dir or scratch_path(spark, "typed_log")
    parsed = shoplog.parsed_log(tables.shop_log(spark, data_dir)).persist()
    shoplog.unparseable_of(parsed).write.mode("overwrite").parquet(f"{out}/quarantine")
    shoplog.typed_of(parsed).write.mode("overwrite").parquet(f"{out}/typed_log")
    parsed.unpersist()
    return spark.read.parquet(f"{out}/typed_log")


def till_time_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Till lines whose time text does not parse, counted by cause (one line per log_id)."""
    rejected = shoplog.unparseable_lines(tables.shop_log(spark, data_dir))
    return rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("n_lines"))


def member_baskets(spark: SparkSession, data_dir: str, threshold_s: int = THRESHOLD_S) -> DataFrame:
    """Anchored windows of each member's lines, one basket per window."""
    lines = shoplog.basket_lines_of(tables.shop_log(spark, data_dir))
    return anchored.anchored_baskets(lines, ["member_id"], "logged_at", "item", threshold_s)


def log_to_basket_file(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       threshold_s: int = THRESHOLD_S) -> DataFrame:
    """Write member baskets as a table and as text, one space-joined basket per line."""
    out = out_dir or scratch_path(spark, "member_baskets")
    return write_basket_file(member_baskets(spark, data_dir, threshold_s), out)


def write_basket_file(baskets: DataFrame, out: str) -> DataFrame:
    """Write baskets as ``<out>/windows`` and as text in ``<out>/baskets.txt``; returns them as written."""
    baskets.write.mode("overwrite").parquet(f"{out}/windows")
    windows = baskets.sparkSession.read.parquet(f"{out}/windows")
    text.write_baskets(windows, f"{out}/baskets.txt")
    return windows


def mine_till_export(spark: SparkSession, export: str, encoding: str = "Big5", out_dir: str | None = None,
                     min_support: float = MIN_SUPPORT, threshold_s: int = THRESHOLD_S) -> DataFrame:
    """From a till export in text to frequent itemsets, by way of a basket file.

    Cuts the export's lines into member baskets, writes those as text, one
    basket per line, and mines that file as written: an item that holds white
    space reads back as several.
    """
    out = out_dir or scratch_path(spark, "till_export")
    lines = shoplog.basket_lines_of(text.read_till_export(spark, export, encoding))
    write_basket_file(anchored.anchored_baskets(lines, ["member_id"], "logged_at", "item", threshold_s), out)
    return itemsets.frequent_itemsets(text.read_baskets(spark, f"{out}/baskets.txt"), "items", min_support)


def anchored_windows_unkeyed(spark: SparkSession, data_dir: str,
                             threshold_s: int = THRESHOLD_S) -> DataFrame:
    """Anchored windows over the whole log, all members together."""
    lines = shoplog.basket_lines_of(tables.shop_log(spark, data_dir))
    return anchored.anchored_baskets(lines, [], "logged_at", "item", threshold_s)


def log_to_itemsets(spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT,
                    threshold_s: int = THRESHOLD_S) -> DataFrame:
    """Member baskets from the raw log, then every frequent itemset across them."""
    baskets = checkpoint(member_baskets(spark, data_dir, threshold_s).select("items"))
    return itemsets.frequent_itemsets(baskets, "items", min_support)


def basket_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """line_no and items (sorted set of codes) for every basket line; blank lines are empty baskets."""
    lines = tables.basket_lines(spark, data_dir)
    return lines.select("line_no", itemsets.split_basket("line").alias("items"))


def basket_file_itemsets(spark: SparkSession, data_dir: str,
                         min_support: float = MIN_SUPPORT) -> DataFrame:
    """Every itemset in at least a tenth (``min_support``) of the basket lines, empty lines counted."""
    return itemsets.frequent_itemsets(basket_file(spark, data_dir), "items", min_support)


def multi_item_itemsets(spark: SparkSession, data_dir: str,
                        min_support: float = MIN_SUPPORT) -> DataFrame:
    """The frequent itemsets of two or more items, each with a readable ``[a,b]`` label."""
    sets = basket_file_itemsets(spark, data_dir, min_support)
    return sets.where(F.col("size") >= 2).select(
        "items", itemsets.itemset_label("items").alias("label"), "freq")


BASKET_SIZES_SQL = f"""
WITH w AS ({ANCHORED_MEMBER_BASKETS_SQL}),
v AS (SELECT 'items' AS measure, CAST(len(items) AS BIGINT) AS value FROM w
      UNION ALL SELECT 'lines', CAST(n_lines AS BIGINT) FROM w)
SELECT measure, value, count(*) AS n_baskets, count(*) / (SELECT count(*) FROM w) AS share FROM v GROUP BY measure, value"""

ASSOCIATION_RULES_SQL = f"""
WITH s AS ({BASKET_FILE_ITEMSETS_SQL}), n AS (SELECT count(*) AS n FROM basket_lines),
r AS (SELECT items, freq, unnest(items) AS consequent FROM s WHERE size >= 2),
a AS (SELECT list_filter(items, lambda x: x <> consequent) AS antecedent, consequent, freq FROM r)
SELECT a.antecedent, a.consequent, a.freq, a.freq / n AS support, a.freq / l.freq AS confidence,
       a.freq / l.freq / (c.freq / n) AS lift
FROM a JOIN s l ON l.items = a.antecedent JOIN s c ON c.items = [a.consequent], n"""


def basket_size_profile(spark: SparkSession, data_dir: str, threshold_s: int = THRESHOLD_S) -> DataFrame:
    """How many member baskets hold each number of distinct items, and of till lines."""
    sizes = member_baskets(spark, data_dir, threshold_s).select(F.explode(F.array(
        F.struct(F.lit("items").alias("measure"), F.size("items").cast("long").alias("value")),
        F.struct(F.lit("lines").alias("measure"), F.col("n_lines").alias("value")))).alias("m"))
    counts = checkpoint(sizes.groupBy("m.measure", "m.value").agg(F.count(F.lit(1)).alias("n_baskets")))
    total = counts.where("measure = 'items'").agg(F.sum("n_baskets")).scalar()
    return counts.withColumn("share", F.col("n_baskets") / total)


def basket_association_rules(spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Rules "baskets with these items also hold that one" from every frequent itemset."""
    return mined_rules(basket_file(spark, data_dir), min_support)


def mined_rules(baskets: DataFrame, min_support: float) -> DataFrame:
    """Rules of all frequent itemsets of ``baskets`` (items)."""
    sets = checkpoint(itemsets.frequent_itemsets(baskets, "items", min_support))
    return itemsets.association_rules(sets, baskets.count())


BASKET_SUGGESTIONS_SQL = f"""
WITH rules AS ({ASSOCIATION_RULES_SQL}),
b AS (SELECT line_no, list_distinct(list_filter(string_split(line, ' '), lambda x: x <> '')) AS items FROM basket_lines),
s AS (SELECT line_no, consequent AS item, max(confidence) AS confidence FROM b, rules
      WHERE list_has_all(items, antecedent) AND NOT list_contains(items, consequent) GROUP BY line_no, consequent)
SELECT line_no, CAST(row_number() OVER (PARTITION BY line_no ORDER BY confidence DESC, item) AS INTEGER) AS rank,
       item, confidence FROM s"""


def basket_suggestions(spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT) -> DataFrame:
    """For every basket of the basket file, the items that its rules suggest and it lacks, best first."""
    baskets = basket_file(spark, data_dir)
    return itemsets.suggestions(baskets, mined_rules(baskets, min_support))
