"""Token counts under a unigram vocabulary, shared over common beginnings of words.

A text's tokens are those of its most probable segmentation into vocabulary
pieces. White space always separates tokens, so it is enough to segment each
distinct word. The distinct words of a batch form a trie: the best score of
every prefix is computed once, from shorter prefixes and the pieces that lead
on from them, and serves all words that begin with it. A word's count stands
at the trie node where it ends.
"""

from __future__ import annotations

import math
from collections import deque
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orchard.llm.words import in_slices, split_words

MARK = "▁"  # stands for the space before a word, as in the vocabulary
BASE = np.uint64(0x9E3779B97F4A7C15)
SLOTS = 22  # bits of a piece hash that a lookup tests first


class Vocabulary:
    """Pieces with log-probabilities, found by hash. A byte outside every piece is one token of its own."""

    def __init__(self, pieces: dict[str, float]):
        spelled = {p.encode(): score for p, score in pieces.items() if p}
        self.longest = max(map(len, spelled), default=1)
        self.power = [np.uint64(pow(int(BASE), k, 2**64)) for k in range(self.longest + 1)]
        self.byte = min(spelled.values(), default=0.0) - 10.0
        hashed = np.array([self.hash_of(p) for p in spelled], np.uint64)
        order = np.argsort(hashed)
        self.hashes, self.scores = hashed[order], np.array(list(spelled.values()), float)[order]
        self.slots = np.zeros(1 << SLOTS, bool)
        self.slots[hashed >> np.uint64(64 - SLOTS)] = True

    @staticmethod
    def hash_of(piece: bytes) -> int:
        value = 0
        for byte in piece:
            value = (value * int(BASE) + byte + 1) % 2**64
        return value

    def find(self, hashed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``hashed`` that are pieces, and their scores."""
        maybe = np.flatnonzero(self.slots[hashed >> np.uint64(64 - SLOTS)])
        at = np.minimum(np.searchsorted(self.hashes, hashed[maybe]), len(self.hashes) - 1)
        real = self.hashes[at] == hashed[maybe]
        return maybe[real], self.scores[at[real]]


def zipf_scores(pieces: list[str]) -> dict[str, float]:
    """Log-probabilities by Zipf's law for a vocabulary in order of frequency."""
    total = math.log(sum(1 / rank for rank in range(1, len(pieces) + 1))) if pieces else 0.0
    return {piece: -math.log(rank) - total for rank, piece in enumerate(pieces, 1)}


def read_pieces(path: str) -> list[str]:
    """Ordinary pieces of a SentencePiece model file, in its order."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return [model.id_to_piece(i) for i in range(len(model))
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]


class Level(NamedTuple):
    """The trie's nodes at one depth: prefix hash, best score, its number of tokens, and parent one level up."""

    hashed: np.ndarray
    best: np.ndarray
    tokens: np.ndarray
    parent: np.ndarray


def count_tokens(words: list[bytes], vocabulary: Vocabulary) -> np.ndarray:
    """Tokens in the best segmentation of each word (of two equally good ones, the shorter).

    The words must be distinct and in byte order, so that words with a common
    beginning stand together.
    """
    size = np.fromiter(map(len, words), np.int64, len(words))
    text, begins = np.frombuffer(b"".join(words), np.uint8), np.cumsum(size) - size
    result, node = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
    levels = deque([Level(np.zeros(1, np.uint64), np.zeros(1), np.zeros(1, np.int64), np.zeros(1, np.int64))],
                   maxlen=vocabulary.longest)
    rows, depth = np.flatnonzero(size > 0), 0
    while len(rows):
        byte = text[begins[rows] + depth]
        new = np.concatenate([[True], (node[rows][1:] != node[rows][:-1]) | (byte[1:] != byte[:-1])])
        above = parent = node[rows][new]
        hashed = levels[-1].hashed[parent] * BASE + byte[new] + np.uint64(1)
        best = levels[-1].best[parent] + vocabulary.byte
        tokens = levels[-1].tokens[parent] + 1
        for length, level in enumerate(reversed(levels), 1):
            at, score = vocabulary.find(hashed - level.hashed[above] * vocabulary.power[length])
            score, count = score + level.best[above[at]], level.tokens[above[at]] + 1
            better = (score > best[at]) | ((score == best[at]) & (count < tokens[at]))
            best[at[better]], tokens[at[better]] = score[better], count[better]
            above = level.parent[above]
        levels.append(Level(hashed, best, tokens, parent))
        node[rows] = np.cumsum(new) - 1
        depth += 1
        ended = size[rows] == depth
        result[rows[ended]] = tokens[node[rows[ended]]]
        rows = rows[~ended]
    return result


def count_text_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokens of every whole text: ``doc_id``, ``n_words`` and ``n_tokens``. Null and empty texts have none."""
    def read(batches):
        for batch in in_slices(batches, "text", 8_000_000):
            words = split_words(batch.column("text"))
            spelled = [(MARK + w).encode() for w in words.distinct.to_pylist()]
            order = sorted(range(len(spelled)), key=spelled.__getitem__)
            count = np.zeros(len(spelled), np.int64)
            count[order] = count_tokens([spelled[i] for i in order], vocabulary)
            total = np.concatenate([[0], np.cumsum(count[words.codes])])
            yield pa.record_batch([batch.column("doc_id"), pa.array(words.lengths), pa.array(np.diff(total[words.starts]))],
                                  ["doc_id", "n_words", "n_tokens"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(read, f"doc_id {id_type}, n_words long, n_tokens long")
