"""Operators that need corpus-wide counts, against direct computations on small made-up texts."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from orchard.llm import queries
from orchard.llm.backoff_lm import score_texts
from orchard.llm.repeated_windows import remove_repeated_windows
from orchard.llm.token_counts import MARK, Vocabulary, count_text_tokens

SCHEMA = "doc_id long, text string, block string, carried int"  # the last two clash with names used inside


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: shared passages, copies, odd white space, empty and null texts, one long text."""
    rng = np.random.default_rng(5)
    draw = lambda n: " ".join(rng.choice(["a", "B", "cé", "d.", "e"], n))
    shared = draw(12)
    rows = [draw(30), f"{draw(9)}\n{shared}\t{draw(7)}", f"  {shared} {draw(20)} ", "x " * 40, "", None, " \n ", "one",
            shared, shared, draw(9000)]
    return [(i, t, "b", 1) for i, t in enumerate(rows)] + [(None, draw(15), None, None)]


def test_repeated_windows_match_direct_search(spark, texts):
    window = 6
    seen = Counter(tuple(w[i:i + window]) for _, t, *_ in texts for w in [words(t)] for i in range(len(w) - window + 1))
    got = {r.doc_id: r for r in remove_repeated_windows(spark.createDataFrame(texts, SCHEMA), window, ("block",)).collect()}
    assert len(got) == len(texts)
    for doc_id, text, *_ in texts:
        w = words(text)
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1 for j in range(i, i + window)}
        row = got[doc_id]
        assert words(row.text) == [x for i, x in enumerate(w) if i not in gone]
        assert (row.n_words, row.n_removed) == (len(w), len(gone))
        assert {i for s in row.spans for i in range(s.start, s.end)} == gone
        assert all(a.end < b.start for a, b in zip(row.spans, row.spans[1:]))  # spans are maximal
        if not gone:
            assert row.text == text


def direct_scores(texts, order, prior):
    """The same model by dictionaries, one text and one word at a time."""
    lower = lambda t: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words(t)] + ["</s>"]
    learned = [lower(t) for i, t, *_ in texts if i is not None and i % 3]
    counts = [Counter(tuple(w[i:i + n]) for w in learned for i in range(len(w) - n + 1)) for n in range(1, order + 1)]
    n, v = sum(counts[0].values()), len(counts[0])
    once, twice = (sum(c == k for c in counts[0].values()) for k in (1, 2))
    d = min(0.9, max(0.1, once / max(1, once + 2 * twice)))

    def chance(history, word):
        if not history:
            c = counts[0][(word,)]
            return (c - d) / n if c else d * v / n
        shorter = chance(history[1:], word)
        context = counts[len(history) - 1][history]
        return (counts[len(history)][(*history, word)] + prior * shorter) / (context + prior)

    return {i: sum(np.log10(chance(tuple(w[max(0, k - order + 1):k]), w[k])) for k in range(len(w)))
            for i, t, *_ in texts for w in [lower(t)]}, n, v, Counter({w: c for (w,), c in counts[0].items()}), lower


@pytest.mark.parametrize("order", [1, 2, 3])
def test_backoff_scores_match_direct_model(spark, texts, order):
    want, n, v, single, lower = direct_scores(texts, order, 4.0)
    got = score_texts(spark.createDataFrame(texts, SCHEMA), F.col("doc_id") % 3 != 0, order, 4.0).collect()
    assert len(got) == len(texts)
    by_id = {i: t for i, t, *_ in texts}
    for row in got:
        tokens = lower(by_id[row.doc_id])
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(single[w] > 0 for w in tokens), n)
        assert row.base_score == pytest.approx(sum(np.log10((single[w] + 1) / (n + v + 1)) for w in tokens))
        assert row.score == pytest.approx(want[row.doc_id])


def test_scores_without_anything_to_learn_from(spark, texts):
    docs = spark.createDataFrame(texts, SCHEMA)
    assert {r.score for r in score_texts(docs, F.lit(False)).collect()} == {0.0}
    assert score_texts(docs.limit(0), F.lit(True)).collect() == []
    assert remove_repeated_windows(docs.limit(0)).collect() == []


def test_token_counts_match_search_over_all_segmentations(spark, texts):
    pieces = {"a": -1.0, "b": -1.5, "ab": -2.0, MARK: -1.0, MARK + "a": -1.8, "é": -2.0, "x": -3.0, "d.": -2.5}
    vocabulary = Vocabulary(pieces)
    spelled = {p.encode(): s for p, s in pieces.items()}

    def best(word):
        found = [(0.0, 0)]
        for i in range(1, len(word) + 1):
            found.append(max([(found[j][0] + spelled[word[j:i]], found[j][1] - 1) for j in range(i) if word[j:i] in spelled]
                             + [(found[i - 1][0] + vocabulary.byte, found[i - 1][1] - 1)]))
        return -found[-1][1]

    got = {r.doc_id: r for r in count_text_tokens(spark.createDataFrame(texts, SCHEMA), vocabulary).collect()}
    for doc_id, text, *_ in texts:
        assert got[doc_id].n_tokens == sum(best((MARK + w).encode()) for w in words(text))


def test_document_scores_use_three_words(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    want = {r.doc_id: r.score for r in score_texts(docs, ~queries.in_fold(7, 2), order=3).collect()}
    assert {r.doc_id: r.score for r in queries.language_model_scores(spark, tiny).collect()} == pytest.approx(want)
