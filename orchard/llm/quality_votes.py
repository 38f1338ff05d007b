"""Document quality by the votes of labelled neighbours in a latent semantic space.

A text is described by how often it uses each of a bounded set of terms: words,
word shapes (capitals, small letters, digits and symbols) and immediate
repetitions. A singular value decomposition of the labelled sample's term
table gives the latent space. The labelled vectors travel to every task, which
takes the exact cosine of each of its documents with all of them, in blocks,
and lets the nearest ones vote with the weight of their similarity.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.llm.labelled import labelled_sample, letters
from orchard.llm.words import in_slices, split_words

REPEAT = "="  # the term of a word that equals the two before it


class Neighbours(NamedTuple):
    terms: list[str]
    rarity: np.ndarray   # weight of each term
    axes: np.ndarray     # [terms, latent dimensions]
    vectors: np.ndarray  # [labelled documents, latent dimensions], of length one
    votes: np.ndarray    # [labelled documents, 2]: weight of a vote by label
    blank: float         # score of texts without any of the terms


def shapes(words: pa.Array) -> pa.Array:
    """``Word!!`` becomes ``#Aa!!``: runs of capitals, small letters and digits shrink to one character."""
    for pattern, mark in ((r"\p{Lu}+", "A"), (r"[\p{Ll}\p{Lo}\p{M}]+", "a"), (r"\p{N}+", "0")):
        words = pc.replace_substring_regex(words, pattern, mark)
    return pc.binary_join_element_wise("#", pc.utf8_slice_codeunits(words, 0, 8), "")


def count_terms(texts, terms: list[str] | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str]]:
    """How often each text uses each term: text, term, count. Without ``terms`` every term is numbered."""
    words = split_words(texts)
    named = [pc.binary_join_element_wise("w", letters(words.distinct), ""),
             shapes(words.distinct)]
    coded = pa.concat_arrays([*named, pa.array([REPEAT])]).dictionary_encode()
    found = coded.dictionary.to_pylist()
    number = np.arange(len(found))
    if terms is not None:
        number = pc.fill_null(pc.index_in(coded.dictionary, pa.array(terms, pa.string())), -1).to_numpy(zero_copy_only=False)
        found = terms
    term = number[coded.indices.to_numpy()]
    n, text = len(words.distinct), np.repeat(np.arange(len(words.lengths)), words.lengths)
    same = (words.codes[1:] == words.codes[:-1]) & (text[1:] == text[:-1])
    again = np.flatnonzero(same[1:] & same[:-1]) + 2
    key = np.concatenate([text * len(found) + term[words.codes + shift] for shift in (0, n)] +
                         [text[again] * len(found) + term[-1]])
    used = np.concatenate([term[words.codes], term[words.codes + n], np.full(len(again), term[-1])]) >= 0
    key = np.sort(key[used])
    new = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
    return key[new] // max(1, len(found)), key[new] % max(1, len(found)), np.diff(np.append(new, len(key))), found


def project(texts, terms: list[str], rarity: np.ndarray, axes: np.ndarray | None) -> np.ndarray:
    """Term vectors of length one, in the latent space if ``axes`` are given."""
    text, term, count, _ = count_terms(texts, terms)
    weight = ((1 + np.log(count)) * rarity[term]).astype(np.float32)
    out = np.zeros((len(texts), len(terms) if axes is None else axes.shape[1]), np.float32)
    if axes is None:
        out[text, term] = weight
    elif len(text):
        first = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
        out[text[first]] = np.add.reduceat(axes[term] * weight[:, None], first)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def vote(vectors: np.ndarray, model: Neighbours, nearest: int) -> np.ndarray:
    """Share of label 1 among the nearest labelled documents, weighted by cosine."""
    score = np.empty(len(vectors))
    k = min(nearest, len(model.vectors))
    for at in range(0, len(vectors), 1024):
        close = vectors[at:at + 1024] @ model.vectors.T
        best = np.argpartition(-close, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(close, best, 1), 1e-6)
        votes = np.einsum("nk,nkl->nl", weight, model.votes[best])
        score[at:at + 1024] = votes[:, 1] / votes.sum(1)
    return np.where(vectors.any(1), score, model.blank)


def score_quality(docs: DataFrame, labels: DataFrame, training: Column, documents_per_class: int = 1500,
                  max_terms: int = 1000, dimensions: int = 48, nearest: int = 15) -> DataFrame:
    """Learn from labelled rows where ``training`` holds and score every text.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``quality`` (0 or 1). Neighbours are about ``documents_per_class`` whole
    labelled texts of each class, a fixed bound; a vote counts as many
    documents as it stands for. Returns per row ``doc_id`` and ``score`` (0 to
    1). Texts without any term, null and empty ones among them, have no
    neighbours and get the share of good ones among such labelled texts, or
    among all where there are none. If a class has no labels, every score is
    that of the other, or 0 without any.
    """
    sample, counts = labelled_sample(docs, labels, "quality", training, documents_per_class)
    sample = sample.persist()
    found = {r[0]: r[1] for r in sample.groupBy("quality").count().collect()}
    if len(found) < 2:
        return docs.select("doc_id", F.lit(float(max(found, default=0))).alias("score"))

    def used(batches):
        for batch in in_slices(batches, "text"):
            _, term, _, names = count_terms(batch.column("text"), None)
            n = np.bincount(term, minlength=len(names))
            yield pa.record_batch([pa.array(names, pa.string()), pa.array(n)], ["term", "n"])

    frequent = (sample.select("text").mapInArrow(used, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))
                .where("n > 0").orderBy(F.desc("n"), "term").limit(max_terms).collect())
    terms = [r["term"] for r in frequent]
    rarity = np.log(1 + sum(found.values()) / np.array([r["n"] for r in frequent], float))

    def describe(batches):
        for batch in in_slices(batches, "text"):
            rows = project(batch.column("text"), terms, rarity, None)
            yield pa.record_batch([batch.column("quality"), pa.array([x.tobytes() for x in rows], pa.binary())], ["quality", "x"])

    rows = sample.select("quality", "text").mapInArrow(describe, "quality int, x binary").toArrow()
    rows = rows.sort_by([("x", "ascending"), ("quality", "ascending")])  # so that equal distances rank alike every time
    sample.unpersist()
    table = np.stack([np.frombuffer(x, np.float32) for x in rows.column("x").to_pylist()])
    label = rows.column("quality").to_numpy()
    strength, axes = np.linalg.eigh(table.T @ table)  # the right singular vectors of the table
    axes = axes[:, np.argsort(-strength)[:dimensions]].astype(np.float32)
    latent = table @ axes
    latent /= np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
    votes = np.eye(2)[label] * np.array([counts[k] / found[k] for k in (0, 1)])
    alike = votes[~table.any(1)] if not table.any(1).all() else votes
    model = Neighbours(terms, rarity, axes, latent, votes, float(alike[:, 1].sum() / alike.sum()))

    def score(batches):
        for batch in in_slices(batches, "text"):
            vectors = project(batch.column("text"), model.terms, model.rarity, model.axes)
            yield pa.record_batch([batch.column("doc_id"), pa.array(vote(vectors, model, nearest))], ["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {id_type}, score double")
