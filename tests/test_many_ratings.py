"""Work on very many ratings is split into more tasks than the session's exchanges have."""

from orchard.plans import ratings
from tests.conftest import assert_same_rows


def test_titled_ratings_are_spread_by_their_number(spark, tiny, monkeypatch):
    monkeypatch.setattr(ratings, "RATINGS_PER_TASK", 100)
    titled = ratings.titled_ratings(spark, tiny)
    assert titled.rdd.getNumPartitions() > 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert_same_rows(titled, ratings.TITLED_RATINGS_SQL, tiny)
