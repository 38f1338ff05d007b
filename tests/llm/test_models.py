"""Trained operators by their accuracy on documents that they did not learn from, and their passes by brute force."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orchard.llm import byte_language, queries, quality_votes, toxic_spans

ODD = [(-1, None), (-2, ""), (-3, " 12 -- "), (-4, "x" * 100_000), (-5, "\u0301 \u0308\u0301")]


@pytest.fixture(scope="module")
def docs(spark, small):
    rows = spark.read.parquet(f"{small}/documents.parquet").withColumn("carried", F.lit(1))
    return rows.unionByName(spark.createDataFrame(ODD, "doc_id long, text string"), allowMissingColumns=True)


@pytest.fixture(scope="module")
def labels(spark, small):
    return spark.read.parquet(f"{small}/labels.parquet")


def test_languages_of_unseen_documents(spark, docs):
    found = {r.doc_id: r for r in byte_language.identify_language(docs, ~queries.in_fold(3, 1)).collect()}
    assert [found[i].lang_pred for i in (-1, -2, -3, -5)] == ["und"] * 4 and found[-4].lang_pred != "und"
    unseen = docs.where(queries.in_fold(3, 1) & F.col("lang").isNotNull()).select("doc_id", "lang").collect()
    assert np.mean([found[i].lang_pred == lang for i, lang in unseen]) > 0.97
    nothing = byte_language.identify_language(docs.limit(5), F.lit(False)).collect()
    assert {r.lang_pred for r in nothing} == {"und"}


def test_network_gradient_matches_differences():
    rng = np.random.default_rng(0)
    x = rng.integers(97, 100, (4, 3))
    table, inner = rng.normal(0, 0.5, (256, 6)), rng.normal(0, 0.5, (2, 6))
    pull = rng.normal(0, 1, (4, 3, 2)).astype(np.float32)
    loss = lambda: float((byte_language.recur(x, table, inner).astype(float) * pull).sum())
    _, gates = byte_language.recur(x, table, inner, keep=True)
    grads = byte_language.back(x, inner, gates, pull)
    for values, grad, at in ((table, grads[0], (98, 1)), (table, grads[0], (97, 4)), (inner, grads[1], (1, 2)), (inner, grads[1], (0, 5))):
        base = values[at]
        values[at] = base + 1e-2
        high = loss()
        values[at] = base - 1e-2
        low = loss()
        values[at] = base
        assert grad[at] == pytest.approx((high - low) / 2e-2, rel=0.02, abs=2e-3)


def test_toxic_chances_match_all_tag_sequences():
    rng = np.random.default_rng(1)
    field = toxic_spans.Field(np.array([[0, -1.5], [0.3, 0.8]]), -1.0, np.array([2.0, 3.0, -1.0]))
    weight = np.concatenate([[0.0], field.words])
    lengths = np.array([7, 1, 5, 9, 0, 3])
    number, place, starts, want = [], [], [0], []
    for n in lengths:
        text = rng.integers(0, 4, n) * (rng.random(n) < 0.5)
        total, toxic = 0.0, np.zeros(n)
        for tags in product((0, 1), repeat=int(n)):
            score = np.exp(sum((field.other + weight[w]) * t for w, t in zip(text, tags))
                           + sum(field.moves[a, b] for a, b in zip(tags, tags[1:])))
            total, toxic = total + score, toxic + score * np.array(tags)
        at = np.flatnonzero(text)
        number += text[at].tolist()
        place += at.tolist()
        want += (toxic[at] / total).tolist()
        starts.append(len(number))
    got = toxic_spans.toxic_chances(np.array(number), np.array(place), np.array(starts), lengths, field)
    assert got == pytest.approx(want)


def ranking(scores, positive):
    """Chance that a positive document outranks a negative one."""
    scores, positive = np.array(scores), np.array(positive, bool)
    return np.mean((scores[positive][:, None] > scores[~positive]) + 0.5 * (scores[positive][:, None] == scores[~positive]))


@pytest.mark.parametrize("label, operator", [("toxic", toxic_spans.score_toxicity), ("quality", quality_votes.score_quality)])
def test_scores_of_unseen_documents(spark, docs, labels, label, operator):
    found = {r.doc_id: r.score for r in operator(docs, labels, ~queries.in_fold(3, 1)).collect()}
    assert len(found) == docs.count() and all(0 <= s <= 1 for s in found.values())
    unseen = labels.where(queries.in_fold(3, 1)).select("doc_id", label).collect()
    assert ranking([found[i] for i, _ in unseen], [y for _, y in unseen]) > 0.8
    assert len(operator(docs, labels.limit(0), F.lit(True)).collect()) == len(found)


def test_toxicity_without_two_kinds_of_texts_is_the_share_of_labels(spark):
    docs = spark.createDataFrame([(i, "one and the same text") for i in range(100)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") == 7).cast("int").alias("toxic"))
    assert {r.score for r in toxic_spans.score_toxicity(docs, labels, F.lit(True)).collect()} == {0.01}


@pytest.mark.parametrize("parts", [1, 7])
def test_quality_of_empty_texts_is_that_of_labelled_ones(spark, parts):
    rows = [(i, f"word{i % 9} {'good' if i % 2 else 'bad'} text") for i in range(60)] + [(i, None if i % 2 else " ") for i in range(60, 70)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)
    labels = spark.createDataFrame([(i, int(i % 2 if i < 60 else i == 60)) for i in range(68)], "doc_id long, quality int")
    found = {r.doc_id: r.score for r in quality_votes.score_quality(docs, labels, F.lit(True)).collect()}
    assert all(abs(found[i] - 1 / 8) < 1e-9 for i in range(60, 70))
    assert all((found[i] > 0.5) == (i % 2 == 1) for i in range(60))


def test_pipeline_stages_keep_columns_and_act(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").limit(300)
    extra = [(-1, None, None, None, None), (-2, "12 34", None, None, 5), (5000, docs.first().text, "en", "copy", 1)]
    docs = docs.unionByName(spark.createDataFrame(extra, docs.schema))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = spark.createDataFrame(stage(spark, docs, small).collect(), docs.schema)
        assert after.columns == docs.columns and 0 < after.count() < docs.count(), name
        docs = after
    assert not docs.where("doc_id in (-1, -2, 5000)").count()
    assert docs.where("n_chars <> char_length(text)").count() == 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_pipeline_keeps_documents_when_no_language_is_given(spark):
    docs = spark.createDataFrame([(1, "A clean text.", None), (2, "12 34", None), (3, None, None), (4, "Ж", None)],
                                 "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.known_languages(spark, docs, "").collect()} == {1, 4}


def test_pipeline_judges_texts_that_share_an_id_each_by_itself(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(30)) for x in "abcd")
    rows = [(1, a), (1, a), (1, b), (2, a), (3, b), (4, c), (5, c), (5, d), (None, d)]
    kept = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, d), (1, a), (1, b), (4, c), (5, d)]
