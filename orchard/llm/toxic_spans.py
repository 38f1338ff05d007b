"""Toxic words and documents by a linear-chain conditional random field.

Labels mark documents, so word labels are derived first: a word counts as
offending if it is far more frequent in toxic documents than in clean ones.
The field has two tags per word, clean and toxic, with a weight for each
offending word, a weight for all others, and weights between neighbouring
tags. Forward-backward gives every word's probability of the toxic tag in its
context; their sum and maximum, with the text's length, give the document's
score by logistic regression.

All other words weigh the same, so the chain crosses a stretch of them by a
power of one 2 x 2 matrix. The passes visit offending words only, and the
result is that of visiting every word.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.llm.labelled import labelled_sample, letters, word_list
from orchard.llm.words import in_slices, side_by_side, split_words

PIECE = 64  # the field is trained on pieces of so many words


class Field(NamedTuple):
    """``moves``: log-weights between tags [from, to]; ``other``, ``words``: log-weights of the toxic tag."""

    moves: np.ndarray
    other: float
    words: np.ndarray


def fit_field(pieces: np.ndarray, toxic: np.ndarray, n_words: int, steps: int = 120, rate: float = 0.1) -> Field:
    """Maximum likelihood by gradient ascent. ``pieces``: word numbers, 0 for any other word, -1 past the end."""
    x, there = pieces.T, pieces.T >= 0
    tag = (x > 0) & toxic
    theta = np.concatenate([[0.0, -3.0, 0.0, 0.0, -3.0], np.zeros(n_words)])  # moves, other, words
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    pair = np.where(there[1:], tag[:-1] * 2 + tag[1:], 4)
    seen_pairs = np.bincount(pair.ravel(), minlength=5)[:4]
    seen_words = np.bincount(np.where(there & tag, x, -1).ravel() + 1, minlength=n_words + 2)[1:]
    for step in range(1, steps + 1):
        moves = np.exp(theta[:4].reshape(2, 2))
        weight = np.exp(np.where(there, theta[4] + np.concatenate([[0.0], theta[5:]])[np.maximum(x, 0)], 0.0))
        ahead = np.empty((len(x), 2, x.shape[1]))
        for t in range(len(x)):
            now = np.stack([np.ones(x.shape[1]), weight[t]])
            if t:
                now = np.where(there[t], now * (moves.T @ ahead[t - 1]), ahead[t - 1])
            ahead[t] = now / now.sum(0)
        behind, expected_pairs = np.ones((2, x.shape[1])), np.zeros((2, 2))
        expected_words = np.zeros(n_words + 1)
        for t in range(len(x) - 1, -1, -1):
            chance = ahead[t] * behind
            chance = chance[1] / chance.sum(0)
            expected_words += np.bincount(x[t][there[t]], weights=chance[there[t]], minlength=n_words + 1)
            if t:
                after = np.stack([behind[0], behind[1] * weight[t]])
                both = ahead[t - 1][:, None] * moves[:, :, None] * after[None]
                expected_pairs += (both / both.sum((0, 1)))[:, :, there[t]].sum(2)
                new = moves @ after
                behind = np.where(there[t], new / new.sum(0), behind)
        grad = np.concatenate([seen_pairs - expected_pairs.ravel(), [(seen_words - expected_words).sum()],
                               (seen_words - expected_words)[1:]]) - np.concatenate([np.zeros(5), 0.05 * theta[5:]])
        grad[0] = 0.0  # only differences count
        mean += 0.1 * (grad - mean)
        square += 0.01 * (grad * grad - square)
        theta += rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return Field(theta[:4].reshape(2, 2), float(theta[4]), theta[5:])


def toxic_chances(number: np.ndarray, place: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
                  field: Field) -> np.ndarray:
    """Probability of the toxic tag at every offending word.

    ``number`` and ``place`` are the offending words and their positions in
    their documents, ``starts`` where each document's begin, ``lengths`` the
    documents' word counts.
    """
    moves = np.exp(field.moves)
    plain = moves * np.exp([0.0, field.other])
    root, vectors = np.linalg.eig(plain)
    order = np.argsort(-root)
    root, vectors = root[order], vectors[:, order]
    inverse = np.linalg.inv(vectors)
    lasting, fading = (np.outer(vectors[:, i], inverse[i]) for i in (0, 1))

    def across(gap: np.ndarray) -> np.ndarray:
        return lasting[:, :, None] + fading[:, :, None] * (root[1] / root[0]) ** gap

    size = np.diff(starts)
    weight = np.exp(field.other + np.concatenate([[0.0], field.words])[number])
    first = starts[:-1][size > 0]
    gap = np.diff(place, prepend=-1) - 1
    gap[first] = place[first]
    held, steps = side_by_side(starts[:-1], size)
    steps = list(steps)
    ahead, behind = np.empty((2, len(number))), np.empty((2, len(number)))
    entry = np.array([1.0, np.exp(field.other)])  # tags of a text's first word, when it is an ordinary one
    for t, (live, at) in enumerate(steps):
        if t:
            before = np.einsum("ftn,fn->tn", across(gap[at]), ahead[:, at - 1])
        else:
            before = np.einsum("ftn,fn->tn", across(np.maximum(gap[at] - 1, 0)), np.repeat(entry[:, None], live, 1))
        now = moves.T @ before
        if not t:
            now = np.where(gap[at] == 0, 1.0, now)
        now[1] *= weight[at]
        ahead[:, at] = now / now.sum(0)
    last = lengths[held][:steps[0][0]] if steps else np.zeros(0, int)
    for t in range(len(steps) - 1, -1, -1):
        live, at = steps[t]
        more = steps[t + 1][0] if t + 1 < len(steps) else 0
        later = np.einsum("ftn,t->fn", across(last[more:live] - 1 - place[at[more:]]), np.ones(2))
        if more:
            after = behind[:, at[:more] + 1] * np.stack([np.ones(more), weight[at[:more] + 1]])
            later = np.concatenate([np.einsum("ftn,tn->fn", across(gap[at[:more] + 1]), moves @ after), later], 1)
        behind[:, at] = later / later.sum(0)
    both = ahead * behind
    return both[1] / both.sum(0)


def document_features(chance: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Per document: one, expected number of offending words, its share, and the highest probability."""
    some = np.diff(starts) > 0
    total, top = np.zeros(len(lengths)), np.zeros(len(lengths))
    total[some], top[some] = np.add.reduceat(chance, starts[:-1][some]), np.maximum.reduceat(chance, starts[:-1][some])
    return np.stack([np.ones(len(lengths)), np.log1p(total), np.log1p(1000 * total / (lengths + 20)), top], 1)


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weighted logistic regression by Newton's method."""
    theta = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
        curve = (x * (weight * p * (1 - p) + 1e-6)[:, None]).T @ x + ridge * np.eye(x.shape[1])
        theta += np.linalg.solve(curve, x.T @ (weight * (y - p)) - ridge * theta)
    return theta


def score_toxicity(docs: DataFrame, labels: DataFrame, training: Column, documents_per_class: int = 4000,
                   max_words: int = 5000, max_pieces: int = 32_000) -> DataFrame:
    """Learn from labelled rows where ``training`` holds; tag and score every text.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``toxic`` (0 or 1). Learns from about ``documents_per_class`` whole texts
    of each class, a fixed bound; of texts that share their least hash of three
    words, near copies as a rule, the one with the smallest ``doc_id`` is used.
    The field knows at most ``max_words`` offending words and is fitted on at
    most ``max_pieces`` pieces of ``PIECE`` words, drawn by a hash from those
    that hold one and the first of each text. Returns per row ``doc_id``, ``score`` (0 to
    1) and ``offending``, the positions of words whose toxic tag has a
    probability of a half or more. Null and empty texts get the score of a
    text without offending words. If the texts used have labels of one class
    only, every score is the share of toxic labels, or 0 without any.
    """
    sample, counts = labelled_sample(docs, labels, "toxic", training, documents_per_class)
    # Copies and near copies of one text would lend their weight to each of its words.
    triples = F.when(F.size("words") > 2, F.array_min(F.transform(
        F.sequence(F.lit(0), F.size("words") - 3), lambda i: F.xxhash64(F.slice("words", i + 1, 3)))))
    sample = (sample.select("doc_id", "toxic", word_list().alias("words"))
              .groupBy(F.coalesce(triples, F.xxhash64("words")).alias("sketch"))
              .agg(F.min(F.struct("doc_id", "toxic", "words")).alias("one")).select("one.*")).persist()
    found = {r[0]: r[1] for r in sample.groupBy("toxic").count().collect()}
    if len(found) < 2:
        share = counts.get(1, 0) / max(1, sum(counts.values()))
        return docs.select("doc_id", F.lit(share).alias("score"), F.array().cast("array<long>").alias("offending"))

    toxic, clean = F.sum("toxic"), F.sum(1 - F.col("toxic"))
    odds = F.log((toxic + 0.5) / (found[1] + 1)) - F.log((clean + 0.5) / (found[0] + 1))
    offending = [r["word"] for r in (
        sample.select("toxic", F.explode(F.array_distinct("words")).alias("word"))
        .groupBy("word").agg(toxic.alias("n"), odds.alias("odds"))
        .where("n >= 3 and odds >= 1.5").orderBy(F.desc(F.col("n") * F.col("odds")), "word").limit(max_words).collect())]
    vocabulary = pa.array(offending, pa.string())

    def number_words(words: pa.Array) -> np.ndarray:
        return pc.fill_null(pc.index_in(words, vocabulary), -1).to_numpy(zero_copy_only=False).astype(np.int64) + 1

    def cut(batches):
        """Pieces of the sample's texts that hold an offending word, and the first of each text."""
        for batch in batches:
            ids, label, rows = batch.column("doc_id"), batch.column("toxic").to_numpy(), batch.column("words")
            numbers = number_words(pc.list_flatten(rows))
            ends = np.cumsum(pc.list_value_length(rows).to_numpy())
            size, owner, pieces = ends - np.concatenate([[0], ends[:-1]]), [], []
            for i, (end, n) in enumerate(zip(ends.tolist(), size.tolist())):
                padded = np.full((-(-n // PIECE) or 1) * PIECE, -1, np.int32)
                padded[:n] = numbers[end - n:end]
                for k, piece in enumerate(padded.reshape(-1, PIECE)):
                    if k == 0 or piece.max() > 0:
                        owner.append(i)
                        pieces.append(piece.tobytes())
            yield pa.record_batch([ids.take(pa.array(owner, pa.int64())), pa.array(label[owner].astype(np.int32)),
                                   pa.array(pieces, pa.binary())], ["doc_id", "toxic", "piece"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = (sample.select("doc_id", "toxic", "words").mapInArrow(cut, f"doc_id {id_type}, toxic int, piece binary")
            .orderBy(F.xxhash64("piece", "doc_id")).limit(max_pieces).toArrow())
    pieces = np.stack([np.frombuffer(x, np.int32) for x in rows.column("piece").to_pylist()])
    field = fit_field(pieces, rows.column("toxic").to_numpy() == 1, len(offending))

    def read(words: pa.Array, codes: np.ndarray, starts: np.ndarray):
        """Offending words' positions, probabilities and starts by document, and the documents' features."""
        numbers = number_words(words)[codes]
        real = np.concatenate([[0], np.cumsum(pc.not_equal(words, "").to_numpy(zero_copy_only=False)[codes])])
        at = np.flatnonzero(numbers)
        bounds = np.searchsorted(at, starts)
        owner = np.repeat(np.arange(len(starts) - 1), np.diff(bounds))
        lengths = np.diff(real[starts])
        chance = toxic_chances(numbers[at], real[at] - real[starts[owner]], bounds, lengths, field)
        return at - starts[owner], chance, bounds, document_features(chance, bounds, lengths)

    def features(batches):
        for batch in batches:
            rows = batch.column("words")
            coded = pc.list_flatten(rows).dictionary_encode()
            starts = np.concatenate([[0], np.cumsum(pc.list_value_length(rows).to_numpy())])
            x = read(coded.dictionary, coded.indices.to_numpy(), starts)[3]
            yield pa.record_batch([batch.column("toxic"), pa.array(x.tolist(), pa.list_(pa.float64()))], ["toxic", "x"])

    judged = sample.select("toxic", "words").mapInArrow(features, "toxic int, x array<double>").toArrow()
    sample.unpersist()
    y = judged.column("toxic").to_numpy()
    theta = fit_logistic(np.array(judged.column("x").to_pylist()), y, np.where(y == 1, *(counts[k] / found[k] for k in (1, 0)))
                         * len(y) / sum(counts.values()))

    def score(batches):
        for batch in in_slices(batches, "text", 8_000_000):
            words = split_words(batch.column("text"))
            place, chance, bounds, x = read(letters(words.distinct), words.codes, words.starts)
            sure = chance >= 0.5
            spans = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sure)])[bounds], pa.int32()),
                                             pa.array(place[sure]))
            yield pa.record_batch([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))), spans],
                                  ["doc_id", "score", "offending"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {id_type}, score double, offending array<long>")
