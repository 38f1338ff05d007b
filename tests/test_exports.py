"""Text exports: broken lines are set aside with their reason, and every other record is loaded."""

import pytest
from pyspark.sql import functions as F
from orchard.plans.exports import load_text_exports
from orchard.sources import text

HEADER = ",".join(x.split()[0] for x in text.CHURN_SCHEMA.split(", "))


def test_fields_keep_null_empty_and_separators_apart(spark):
    values = [None, "", "\\N", "N", "a|b", "a\tb", 'say "x", y', "line\nend\r", "\\", "\\\\n", "\\x7C", " padded "]
    rows = spark.createDataFrame([(v,) for v in values], "v string")
    for sep in ("|", "\t", ","):
        line = rows.withColumn("field", text.encode_field(F.col("v"), sep))
        assert line.where(F.col("field").contains(sep) | F.col("field").rlike(r"[\r\n]")).isEmpty()
        assert [r[0] for r in line.select(text.decode_field(F.col("field"))).collect()] == values
