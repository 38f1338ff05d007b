"""Scoring of texts by a smoothed n-gram model held as a weighted automaton.

A state stands for the longest run of previous words that training has seen.
An arc for the next word carries that word's log-probability after the state;
where a state has no such arc, its failure arc carries a backoff weight to the
state of one word less. A text is read once from left to right: the state is
carried along and the weights of the arcs taken are summed.

The probabilities: the model of one word discounts every training count by d
and gives the freed mass to one class of unknown words, and a longer history h
adds ``prior`` expected words of the shorter model to its own counts,
``P(w|h) = (c(hw) + prior * P(w|h')) / (c(h) + prior)``. They sum to one.

The automaton of a large corpus fits no single machine. Each block of
documents receives the corpus-wide counts of just those word sequences that it
holds, and builds the part of the automaton that its own texts walk through.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.llm.block_counts import answers, deal_into_blocks, totals_by_key
from orchard.llm.words import hashes, side_by_side, sorted_groups, split_words

END = np.uint64(0x5851F42D4C957F2D)  # stands for the end of a text
STEP = np.uint64(0xD6E8FEB86659FD93)  # any odd number
RUN = 2048  # long texts are read in runs of so many tokens, each from the state that precedes it


def ngrams(texts, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of the texts' tokens (words, then an end), and for n = 1..order the hash and validity of
    the n-gram that ends at each token. The two lowest bits of a hash hold n - 1; sequences of several words
    keep 58 bits of theirs, so that each takes less room on its way between blocks."""
    words = split_words(texts, lower="ascii")
    starts = words.starts + np.arange(len(words.starts))
    token = np.full(starts[-1], END)
    token[np.arange(len(words.codes)) + np.repeat(np.arange(len(words.lengths)), words.lengths)] = \
        hashes(words.distinct)[words.codes]
    place = np.arange(len(token)) - np.repeat(starts[:-1], np.diff(starts))
    grams, valid = [token], [np.ones(len(token), bool)]
    for n in range(1, order):
        grams.append(np.concatenate([token[:1], grams[-1][:-1] * STEP + token[1:]]))
        valid.append(place >= n)
    marked = [(g & ~np.uint64(63 if n else 3)) | np.uint64(n) for n, g in enumerate(grams)]
    return starts, np.stack(marked), np.stack(valid)


class Automaton(NamedTuple):
    """One row per word sequence, which is both the arc of its last word and the state after it.

    ``arc``: log10 probability of the last word after the words before it.
    ``fail``: weight of the state's failure arc, which leads to ``shorter``,
    the sequence without its first word (-1: the state without words).
    ``seen``: whether training has the sequence; others have no arc.
    """

    arc: np.ndarray
    fail: np.ndarray
    shorter: np.ndarray
    seen: np.ndarray


def build_automaton(sequence: np.ndarray, count: np.ndarray, prior: float, corpus: tuple[int, ...]) -> Automaton:
    """``sequence[n]``: the row of the n + 1 words that end at each token, or -1. ``count``: each row's
    occurrences in training. ``corpus``: tokens, distinct tokens, those seen once, those seen twice."""
    tokens, distinct, once, twice = corpus
    discount = min(0.9, max(0.1, once / max(1, once + 2 * twice)))
    chance, shorter = np.ones(len(count)), np.full(len(count), -1)
    for n, rows in enumerate(sequence):
        at = np.full(len(count), -1)  # a token where each sequence of this length ends
        at[rows[rows >= 0]] = np.flatnonzero(rows >= 0)
        new = np.flatnonzero(at >= 0)
        if n:
            shorter[new] = sequence[n - 1][at[new]]
            before = count[sequence[n - 1][at[new] - 1]]
            chance[new] = (count[new] + prior * chance[shorter[new]]) / (before + prior)
        elif tokens:
            chance[new] = np.where(count[new] > 0, count[new] - discount, discount * distinct) / tokens
    return Automaton(np.log10(chance), np.log10(prior / (count + prior)), shorter, count > 0)


def walk(starts: np.ndarray, sequence: np.ndarray, model: Automaton) -> np.ndarray:
    """Sum of the weights of all arcs that each text takes from left to right."""
    order = len(sequence)
    sizes = np.diff(starts)
    runs = -(-sizes // RUN)
    text = np.repeat(np.arange(len(sizes)), runs)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs)
    first = starts[text] + nth * RUN
    held, steps = side_by_side(first, np.minimum(RUN, starts[text + 1] - first))
    state, length = np.full(len(text), -1), np.zeros(len(text), np.int64)
    for n in range(order - 1):  # a later run starts in the longest state that the words before it reach
        rows = sequence[n][first - 1]
        reached = (nth > 0) & (rows >= 0) & model.seen[rows]
        state[reached], length[reached] = rows[reached], n + 1
    state, length = state[held], length[held]
    total = np.zeros(len(text))
    for live, at in steps:
        now, words, gain = state[:live], length[:live], total[:live]
        waiting = np.ones(live, bool)
        for n in range(order - 1, -1, -1):
            here = waiting & (words == n)
            arc = sequence[n][at]
            known = here & model.seen[arc]
            taken = known if n else here  # without words, one arc serves all unknown words
            gain += np.where(taken, model.arc[arc], np.where(here, model.fail[now], 0.0))
            words[:] = np.where(known, n + 1, np.where(here, max(0, n - 1), words))
            now[:] = np.where(known, arc, np.where(here & (now >= 0), model.shorter[now], now))
            waiting &= ~taken
        full = words == order
        now[:] = np.where(full, model.shorter[now], now)
        words[full] = order - 1
    return np.bincount(text[held], weights=total, minlength=len(sizes))


def score_texts(docs: DataFrame, training: Column, order: int = 2, prior: float = 100.0) -> DataFrame:
    """Learn from the rows where ``training`` holds and score every text.

    Takes ``doc_id`` and ``text``; A-Z count as lower case. ``order`` is the
    longest word sequence, 4 at most. Returns per row ``doc_id``,
    ``training``, ``n_tokens`` (words and the end), ``n_known``,
    ``train_tokens``, ``base_score`` (one-word model with one added to every
    count) and ``score``, both log10 probabilities. A null text is an empty
    one: just its end. A null in ``training`` counts as false. If nothing is
    there to learn from, every token is of the unknown class, with
    probability 1. An empty table gives an empty result.
    """
    blocks, n_blocks = deal_into_blocks(
        docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training")))

    def keys_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        starts, grams, valid = ngrams(table.column("text"), order)
        learned = np.repeat(table.column("training").to_numpy(), np.diff(starts))
        keys, place = sorted_groups(grams[valid])
        return keys, np.bincount(place, weights=np.broadcast_to(learned, valid.shape)[valid], minlength=len(keys))

    def tally(keys: np.ndarray, totals: np.ndarray) -> list[int]:
        """Tokens, distinct tokens, and distinct tokens seen once and twice."""
        single = totals[(keys & np.uint64(3)) == 0]
        return [int(x) for x in (single.sum(), (single > 0).sum(), (single == 1).sum(), (single == 2).sum())]

    def read(table: pa.Table, totals: pa.Table) -> pa.Table:
        corpus = totals.column("corpus")[0].as_py()
        n, v = corpus[:2]
        starts, grams, valid = ngrams(table.column("text"), order)
        sequence = np.full(grams.shape, -1)
        sequence[valid] = sorted_groups(grams[valid])[1]
        del grams, valid
        count = answers(totals)
        single = count[sequence[0]]
        model = build_automaton(sequence, count, prior, corpus)
        sizes = np.diff(starts)
        base = np.add.reduceat(np.log10(single + 1), starts[:-1]) - sizes * np.log10(n + v + 1)
        return pa.table({
            "doc_id": table.column("doc_id"), "training": table.column("training"), "n_tokens": pa.array(sizes),
            "n_known": pa.array(np.add.reduceat((single > 0).astype(np.int64), starts[:-1])),
            "train_tokens": pa.array(np.full(len(sizes), n)), "base_score": pa.array(base),
            "score": pa.array(walk(starts, sequence, model))})

    totals = totals_by_key(blocks, n_blocks, keys_of, tally)
    corpus = totals.agg(F.array(*(F.coalesce(F.sum(F.col("tally")[i]), F.lit(0)) for i in range(4))).alias("corpus"))
    totals = totals.withColumn("corpus", corpus.scalar())
    id_type = blocks.schema["doc_id"].dataType.simpleString()
    return blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(
        read, f"doc_id {id_type}, training boolean, n_tokens long, n_known long, train_tokens long, "
              "base_score double, score double")
