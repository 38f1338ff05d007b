"""Typed till log.

One row per log_id (re-sent lines are identical copies). ``logged_at`` text is
parsed with :func:`orchard.functions.timeparse.parse_till_time`; rows whose
time does not parse are quarantined. Item codes lose surrounding white space
and an empty code becomes null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.functions.timeparse import TILL_TIME_PATTERN, parse_till_time

TYPED_COLUMNS = ["log_id", "member_id", "logged_at", "item", "store_code",
                 "receipt_no", "qty", "unit_price"]


def parsed_log(shop_log: DataFrame) -> DataFrame:
    """One row per log_id with the parsed time (null when unparseable)."""
    # re-sent lines are verbatim copies, so a distinct over the used columns
    # drops them with a hash aggregate (dropDuplicates on one key would keep
    # the other string columns with first(), which forces a sort aggregate)
    lines = shop_log.select("log_id", "member_id", "logged_at", "item_code", "store_code",
                            "receipt_no", "qty", "unit_price").distinct()
    return parsed_lines(lines)


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Every line with the parsed time (null when unparseable); re-sent lines are kept."""
    # Unicode-aware: full-width and no-break spaces are white space too
    item = F.regexp_replace(F.col("item_code"), r"(?U)^\s+|\s+$", "")
    return (lines
            .select("log_id", "member_id",
                    parse_till_time("logged_at").alias("parsed_at"),
                    F.col("logged_at").alias("logged_at_text"),
                    F.when(item != "", item).alias("item"),
                    "store_code", "receipt_no", "qty", "unit_price"))


def typed_of(parsed: DataFrame) -> DataFrame:
    return (parsed.where(F.col("parsed_at").isNotNull())
            .select("log_id", "member_id", F.col("parsed_at").alias("logged_at"),
                    "item", "store_code", "receipt_no", "qty", "unit_price"))


def typed_log(shop_log: DataFrame) -> DataFrame:
    """The typed log: rows with a parseable time, one per log_id."""
    return typed_of(parsed_log(shop_log))


def unparseable_lines(shop_log: DataFrame) -> DataFrame:
    """Quarantine: lines whose time text does not parse, with the raw text."""
    return unparseable_of(parsed_log(shop_log))


def time_rejection_reason(text: str = "logged_at_text") -> F.Column:
    """Why a time text did not parse: missing, empty, unrecognised form, or a
    recognised form holding an impossible date or time."""
    t = F.col(text)
    return (F.when(t.isNull(), F.lit("missing"))
            .when(t == "", F.lit("empty"))
            .when(~t.rlike(TILL_TIME_PATTERN), F.lit("unrecognised form"))
            .otherwise(F.lit("impossible date or time")))


def unparseable_of(parsed: DataFrame) -> DataFrame:
    return (parsed.where(F.col("parsed_at").isNull())
            .select("log_id", "member_id", "logged_at_text",
                    time_rejection_reason().alias("reason")))


def basket_lines_of(shop_log: DataFrame) -> DataFrame:
    """Typed rows usable for baskets, one per log_id: parseable time and a non-empty item."""
    # re-sent lines are copies, so they are equal in these columns too; the other columns are not exchanged
    return basket_columns(typed_of(parsed_lines(shop_log))).distinct()


def basket_columns(typed: DataFrame) -> DataFrame:
    return typed.where(F.col("item").isNotNull()).select("log_id", "member_id", "logged_at", "item")
