import math

import pytest
from pyspark.sql import functions as F
from orchard.plans import catalog
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_catalog_matches_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_same_rows(catalog.ingest_catalog(spark, data), catalog.DECODED_CATALOG_SQL, data)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_lookup_item_matches_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_same_rows(catalog.lookup_item(spark, data), catalog.LOOKUP_ITEM_SQL, data)


def test_flag_decoding_edges(spark):
    from orchard.operators.catalog import decoded_catalog
    # made-up listings: re-listed item, null flags, short flags, all zero
    movies = spark.createDataFrame(
        [(1, "A", "01-Jan-2000", [0, 1, 1], "2024-01-01 00:00:00"),
         (1, "A [re-release]", None, [1, 0, 0, 1], "2024-02-01 00:00:00"),
         (2, "B", "", None, "2024-01-01 00:00:00"),
         (3, "C", None, [0, 0], "2024-01-01 00:00:00")],
        "item_id long, title string, release_date string, genre_flags array<int>, updated_at string",
    ).withColumn("updated_at", F.to_timestamp("updated_at"))
    genres = spark.createDataFrame([("x", 0), ("y", 1), ("z", 3), ("", None)], "tag string, idx int")
    got = {r.item_id: (r.title, r.genres) for r in decoded_catalog(movies, genres).collect()}
    assert got == {1: ("A [re-release]", ["x", "z"]), 2: ("B", []), 3: ("C", [])}
