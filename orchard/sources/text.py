r"""Readers and writers for the plain-text exchange formats.

The formats are positional and fixed, so every reader declares its fields
instead of inferring them. A line may be too short or hold something else
where a number is required. The ``..._records`` readers return every line with
the ``reason`` why it can't be used, so that a job can set it aside; the
``read_...`` ones fail instead. Neither turns bad values into silent nulls.

A field spells null as ``\N``, which keeps it apart from empty text, and
escapes line ends, backslashes and its separator (:func:`encode_field`).

* ratings: tab-separated ``user, item, rating, time``; extra fields ignored
* catalog: pipe-separated ``id|title|release|video release|url|flag...``
* tag dictionary: pipe-separated ``name|index``; blank lines skipped
* churn export: comma-separated with a header and quoted strings
* baskets: one basket per line, codes separated by one space
* till log: comma-separated with a header; time text in field 0, item in field 4
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.operators.churn import FLAG_FIELDS, LABEL_FIELD, USAGE_FIELDS
from orchard.operators.itemsets import split_basket

#: How a field spells null, and characters that it can't hold as they are.
NULL_FIELD = "\\N"
ESCAPES = {"\\": "\\\\", "\n": "\\n", "\r": "\\r", "\t": "\\x09", "|": "\\x7C", ",": "\\x2C", '"': "\\x22"}

RATING_SCHEMA = "user_id bigint, item_id bigint, rating double, ts bigint"
CATALOG_SCHEMA = "item_id bigint, title string, release_date string, video_release string, url string"
TAG_SCHEMA = "tag string, idx int"
CHURN_SCHEMA = ", ".join(
    ["account_id bigint", "state string", "account_length int", "area_code int",
     "phone_number string"]
    + [f"{c} string" for c in FLAG_FIELDS]
    + [f"{c} double" for c in USAGE_FIELDS]
    + [f"{LABEL_FIELD} string"])

#: Time text comes first and the item fifth.
TILL_SCHEMA = ("logged_at string, store_code string, receipt_no string, member_id bigint, item_code string, "
               "log_id bigint, qty int, unit_price double")


def scan_text(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """One row per line, column ``value``; blank lines are kept.

    Lines are cut at line feeds as bytes and decoded afterwards, so any
    encoding works whose characters contain no line feed byte, Big5 included.
    Bytes that the encoding does not know become U+FFFD.
    """
    lines = spark.read.text(path)
    if encoding.upper().replace("-", "") == "UTF8":
        return lines

    def decode(batches):
        for batch in batches:
            values = [x.decode(encoding, "replace") for x in batch.column(0).to_pylist()]
            yield pa.record_batch([pa.array(values, pa.string())], ["value"])

    return lines.select(F.col("value").cast("binary").alias("value")).mapInArrow(decode, "value string")


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.length("value") > 0)


def encode_field(value: Column, sep: str) -> Column:
    """A value as one field of a line: ``\\N`` for null, and escapes for what would end the field or the line."""
    text = value.cast("string")
    for char in ("\\", "\n", "\r", sep, *('"' if sep == "," else "")):
        text = F.replace(text, F.lit(char), F.lit(ESCAPES[char]))
    return F.coalesce(text, F.lit(NULL_FIELD))


def decode_field(field: Column) -> Column:
    """The text that :func:`encode_field` was given; fields without a backslash are taken as they are."""
    def plain(piece: Column) -> Column:
        for char, code in ESCAPES.items():
            if char != "\\":
                piece = F.replace(piece, F.lit(code), F.lit(char))
        return piece

    pieces = F.transform(F.split(field, r"\\\\", -1), plain)  # between escaped backslashes
    return F.when(field == NULL_FIELD, None).when(F.contains(field, F.lit("\\")), F.array_join(pieces, "\\")).otherwise(field)


def _typed(fields: dict[str, Column], schema: str, problem: Column) -> list[Column]:
    """Fields with their types, the line, and the reason why it can't be used (null if it can)."""
    out, reason = [], [problem]
    for name, kind in (x.split() for x in schema.split(", ")):
        text = decode_field(fields[name])
        if kind != "string":  # an empty field holds no number
            text = F.nullif(F.trim(text), F.lit(""))
            reason.append(F.when(text.isNotNull() & text.try_cast(kind).isNull(), F.lit(f"{name} is not a {kind}")))
        out.append(text.try_cast(kind).alias(name))
    return [*out, F.col("value").alias("line"), F.coalesce(*reason).alias("reason")]


def _split_records(lines: DataFrame, sep: str, schema: str, required: int, more: list[Column] = ()) -> DataFrame:
    """Typed records of lines whose fields stand between single separators; blank lines are no records."""
    rows = drop_blank_lines(lines).withColumn("f", F.split("value", "\\" + sep if sep == "|" else sep, -1))
    few = F.when(F.size("f") < required, F.concat(F.size("f").cast("string"), F.lit(f" fields instead of {required}")))
    names = [x.split()[0] for x in schema.split(", ")]
    return rows.select(*_typed({n: F.get("f", F.lit(i)) for i, n in enumerate(names)}, schema, few), *more)


def rating_records(spark: SparkSession, path: str) -> DataFrame:
    """user_id, item_id, rating, ts of every tab-separated line, with ``line`` and ``reason``."""
    return _split_records(spark.read.text(path), "\t", RATING_SCHEMA, 3)


def catalog_records(spark: SparkSession, path: str, encoding: str = "UTF-8", dated: bool = True) -> DataFrame:
    """item_id, title, release_date, video_release, url, genre_flags and updated_at of every pipe-separated line.

    The flags are all fields after the url, or all but the last where lines are ``dated``: that one is ``updated_at``.
    """
    f = F.slice("f", F.lit(6), F.greatest(F.size("f") - (6 if dated else 5), F.lit(0)))
    flags = F.when((F.size(f) == 1) & (F.get(f, F.lit(0)) == NULL_FIELD), None).otherwise(F.transform(f, lambda x: x.try_cast("int")))
    stamp = F.get("f", F.size("f") - 1) if dated else F.lit(None).cast("string")
    rows = _split_records(scan_text(spark, path, encoding), "|", CATALOG_SCHEMA, 6 if dated else 5,
                          [flags.alias("genre_flags"), stamp.try_cast("timestamp_ntz").alias("updated_at"),
                           F.exists(f, lambda x: ~x.isin("", NULL_FIELD) & x.try_cast("int").isNull()).alias("odd_flag")])
    reason = F.coalesce("reason", F.when(F.col("odd_flag"), "a genre flag is not an int"))
    if dated:
        reason = F.coalesce(reason, F.when(F.col("updated_at").isNull(), "updated_at is not a timestamp"))
    return rows.withColumn("reason", reason).drop("odd_flag")


def tag_records(spark: SparkSession, path: str) -> DataFrame:
    """tag and idx of every pipe-separated line, with ``line`` and ``reason``."""
    return _split_records(spark.read.text(path), "|", TAG_SCHEMA, 2)


def churn_records(spark: SparkSession, path: str) -> DataFrame:
    """The churn export's fields with ``line`` and ``reason``. Fields may be quoted; an empty one is null, ``""`` is empty text.

    Every file of a folder may have its own header line.
    """
    names = [x.split()[0] for x in CHURN_SCHEMA.split(", ")]
    lines = drop_blank_lines(spark.read.text(path)).where(F.col("value") != ",".join(names))
    # a quote inside quotes is doubled, so backslashes are left to decode_field
    options = {"nullValue": NULL_FIELD, "escape": '"', "columnNameOfCorruptRecord": "_line"}
    rows = lines.withColumn("f", F.from_csv("value", ", ".join(f"{n} string" for n in [*names, "_line"]), options))
    wrong = F.when(F.col("f._line").isNotNull(), F.lit(f"not {len(names)} fields"))
    return rows.select(*_typed({n: F.col(f"f.{n}") for n in names}, CHURN_SCHEMA, wrong))


def _all_usable(records: DataFrame) -> DataFrame:
    """Records without their lines; the first one that can't be used fails the read."""
    kept = F.when(F.col("reason").isNull(), F.lit(True)).otherwise(F.raise_error(F.concat("reason", F.lit(": "), "line")).cast("boolean"))
    return records.where(kept).drop("line", "reason")


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """user_id, item_id, rating, ts from tab-separated lines."""
    return _all_usable(rating_records(spark, path))


def read_catalog(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """item_id, title, release_date, video_release, url, genre_flags (from field 5 on); an empty date is null."""
    rows = _all_usable(catalog_records(spark, path, encoding, dated=False)).drop("updated_at")
    return rows.withColumns({c: F.nullif(c, F.lit("")) for c in ("release_date", "video_release")})


def read_tag_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """tag, idx; blank lines are skipped."""
    return _all_usable(tag_records(spark, path))


def read_labeled_csv(spark: SparkSession, path: str) -> DataFrame:
    """The churn export: header line, real CSV quoting, fixed schema."""
    return _all_usable(churn_records(spark, path))


def read_baskets(spark: SparkSession, path: str) -> DataFrame:
    """line_no-free basket table: items as a sorted set; blank lines are empty baskets."""
    return spark.read.text(path).select(split_basket("value").alias("items"))


def read_event_log(spark: SparkSession, path: str, encoding: str = "UTF-8",
                   time_field: int = 0, item_field: int = 4) -> DataFrame:
    """logged_at (text) and item_code from a headed CSV log."""
    lines = scan_text(spark, path, encoding)
    header = lines.first()
    width = len(header["value"].split(",")) if header else 1
    fields = ", ".join(f"c{i} string" for i in range(width))
    parsed = drop_blank_lines(lines).where(F.col("value") != (header["value"] if header else "")).select(
        F.from_csv("value", fields, {"mode": "FAILFAST"}).alias("f"))
    return parsed.select(F.col(f"f.c{time_field}").alias("logged_at"),
                         F.col(f"f.c{item_field}").alias("item_code"))


def read_till_export(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """The till log from headed CSV lines with the fields of ``TILL_SCHEMA`` in order.

    Every file of a folder may have its own header line. An empty field is null.
    """
    header = ",".join(field.split()[0] for field in TILL_SCHEMA.split(", "))
    lines = drop_blank_lines(scan_text(spark, path, encoding)).where(F.col("value") != header)
    # Spark may parse a line before it applies these filters, so what is no record is parsed as null
    record = F.when((F.length("value") > 0) & (F.col("value") != header), F.col("value"))
    return lines.select(F.from_csv(record, TILL_SCHEMA, {"mode": "FAILFAST"}).alias("f")).select("f.*")


def write_baskets(baskets: DataFrame, path: str, items_col: str = "items") -> None:
    """One space-joined basket per line, the format :func:`read_baskets` reads."""
    baskets.select(F.array_join(items_col, " ").alias("value")).write.mode(
        "overwrite").text(path)


def write_ratings(ratings: DataFrame, path: str) -> None:
    """Tab-separated user, item, rating, time lines."""
    ratings.select(F.concat_ws("\t", F.col("user_id").cast("string"),
                               F.col("item_id").cast("string"),
                               F.col("rating").cast("string"),
                               F.col("ts").cast("string")).alias("value")
                   ).write.mode("overwrite").text(path)
