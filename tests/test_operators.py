"""Direct checks of shared operators against plain recomputation."""

import numpy as np
from pyspark.sql import functions as F

from orchard.operators import ranking, scoring
from orchard.plans import vectors


def test_global_positions_across_partitions(spark):
    # made-up counts with many ties, spread over more partitions than rows need
    rng = np.random.default_rng(5)
    rows = [(int(i), int(rng.integers(0, 7))) for i in rng.permutation(500)]
    df = spark.createDataFrame(rows, "item_id long, n long").repartition(11)
    got = ranking.global_positions(df, [F.col("n").desc(), F.col("item_id")], partitions=13)
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert [(r.item_id, r.pos) for r in got.orderBy("pos").collect()] == \
        [(item, p) for p, (item, _) in enumerate(want, start=1)]


def test_predict_rating_and_recommend_for_user(spark, small):
    vecs = vectors.load_vectors(spark, small)
    mat = {r.id: np.array(r.v) for r in vecs.collect()}
    one = scoring.predict_rating(vecs, vecs, 3, 7).collect()
    assert len(one) == 1 and abs(one[0].prediction - float(mat[3] @ mat[7])) < 1e-9
    assert scoring.predict_rating(vecs, vecs, 3, 10 ** 9).count() == 0
    recs = scoring.recommend_for_user(vecs, vecs, 3, 10).orderBy("rank").collect()
    ids = np.array(sorted(mat))
    scores = np.array([mat[3] @ mat[i] for i in ids])
    want = list(ids[np.lexsort((ids, -scores))][:10])
    assert [r.item_id for r in recs] == want
