"""Till-time parsing against a plain reading of the clock rules."""

from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orchard.functions.timeparse import AFTERNOON, MORNING, parse_till_time


def expected(y, mo, d, marker, h, mi, s):
    if marker:
        if not 1 <= h <= 12:
            return None
        h = h % 12 + (12 if marker == AFTERNOON else 0)
    try:
        return datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None


texts = st.tuples(
    st.integers(1999, 2030), st.integers(0, 13), st.integers(0, 32),
    st.sampled_from(["", MORNING, AFTERNOON]), st.integers(0, 25),
    st.integers(0, 61), st.integers(0, 61), st.booleans(), st.booleans())


@settings(max_examples=1, deadline=None)
@given(st.lists(texts, min_size=300, max_size=300))
def test_parse_matches_rules(spark, cases):
    rows, want = [], {}
    for y, mo, d, marker, h, mi, s, pad_month, pad_hour in cases:
        month = f"{mo:02d}" if pad_month else str(mo)
        hour = f"{h:02d}" if pad_hour else str(h)
        clock = f"{marker} " if marker else ""
        text = f"{y}/{month}/{d} {clock}{hour}:{mi:02d}:{s:02d}"
        rows.append((text,))
        want[text] = expected(y, mo, d, marker, h, mi, s)
    df = spark.createDataFrame(rows, "t string")
    got = {r.t: r.p for r in df.select("t", parse_till_time("t").alias("p")).collect()}
    assert got == want


def test_a_text_is_matched_once(spark):
    """Matching is most of the cost of reading a till log."""
    plan = spark.range(1).select(parse_till_time(F.concat(F.col("id").cast("string"), F.lit("/1/1 08:00:00"))).alias("t"))
    shown = plan._jdf.queryExecution().optimizedPlan().toString()
    assert shown.count("RLIKE") + shown.count("regexp_extract") == 1
