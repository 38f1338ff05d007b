"""Passages in which a stretch of words repeats again and again, found by exact block convolution.

A run is a stretch of words with a period: words one period apart are equal. A
text is searched at dyadic scales. At the scale of L words it is cut into
blocks of L, and each block is looked for in the words that follow it, at
distances from L to 2L. The squared differences of word numbers, summed over
the block, are zero where it occurs again. A number-theoretic transform gives
these sums for all distances at once, as whole numbers, so a zero is certain.

A run of four periods or more covers two neighbouring blocks that recur at the
same distance. Such pairs are the seeds; each is extended to both sides until
words differ. Blocks are left out where they can't recur (a word of theirs does
not return in time) or lie in a run of a shorter period, which is known by then.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orchard.llm.repeated_windows import WORD_AND_SPACE
from orchard.llm.words import in_slices, one_array, split_words

#: Primes p with a generator of their multiplicative groups; 2**25 divides p - 1.
PRIMES = ((2013265921, 31), (469762049, 3), (167772161, 3))
CHUNK = 1 << 18  # numbers handled at once


def transform(rows: np.ndarray, prime: int, root: int) -> np.ndarray:
    """Number-theoretic transform of each row, in bit-reversed order."""
    n, size = rows.shape
    half = size // 2
    while half:
        pairs = rows.reshape(n, -1, 2, half)
        left, right = pairs[:, :, 0], pairs[:, :, 1]
        turned = (left + prime - right) % prime * powers(root, half, prime) % prime
        rows = np.stack([(left + right) % prime, turned], 2).reshape(n, size)
        half, root = half // 2, root * root % prime
    return rows


def restore(rows: np.ndarray, prime: int, root: int) -> np.ndarray:
    """The rows whose :func:`transform` is given."""
    n, size = rows.shape
    back, half = pow(root, -1, prime), 1
    while half < size:
        pairs = rows.reshape(n, -1, 2, half)
        left, right = pairs[:, :, 0], pairs[:, :, 1] * powers(pow(back, size // (2 * half), prime), half, prime) % prime
        rows = np.stack([(left + right) % prime, (left + prime - right) % prime], 2).reshape(n, size)
        half *= 2
    return rows * pow(size, -1, prime) % prime


def powers(base: int, count: int, prime: int) -> np.ndarray:
    """base**0 .. base**(count - 1) modulo ``prime``; ``count`` is a power of two."""
    out = np.ones(1, np.int64)
    while len(out) < count:
        out = np.concatenate([out, out * pow(base, len(out), prime) % prime])
    return out


def recurrences(blocks: np.ndarray, following: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each block of L numbers occurs in the 2L that follow it: row and offset, below L."""
    n, size = following.shape
    length = size // 2
    limit = length * int(max(blocks.max(initial=0), following.max(initial=0))) ** 2  # no sum is larger
    zero, product = np.ones((n, length), bool), 1
    for prime, generator in PRIMES:
        root = pow(generator, (prime - 1) // size, prime)
        turned = np.zeros((n, size), np.int64)
        turned[:, 0], turned[:, size - length + 1:] = blocks[:, 0], blocks[:, :0:-1]
        both = transform(turned, prime, root) * transform(following, prime, root) % prime
        crossed = restore(both, prime, root)[:, :length]
        own = (blocks * blocks % prime).sum(1, keepdims=True)
        theirs = np.cumsum(np.pad(following * following % prime, ((0, 0), (1, 0))), axis=1)
        zero &= (own + theirs[:, length:size] - theirs[:, :length] - 2 * crossed) % prime == 0
        product *= prime
        if product > limit:  # a sum that all these primes divide is zero
            return np.nonzero(zero)
    raise ValueError(f"Blocks of {length} words with numbers up to {limit} are too long to compare exactly")


def reach(codes: np.ndarray, at: np.ndarray, distance: np.ndarray, bound: np.ndarray, step: int, most: int) -> np.ndarray:
    """How many words from ``at`` on, going by ``step``, equal the word ``distance`` later; ``most`` at most."""
    out = np.zeros(len(at), np.int64)
    for a in range(0, len(at), max(1, CHUNK // most)):
        part = slice(a, a + max(1, CHUNK // most))
        place = at[part, None] + step * np.arange(most + 1)
        later = place + distance[part, None]
        inside = (place >= bound[part, None]) if step < 0 else (later < bound[part, None])
        inside[:, -1] = False
        same = codes[np.clip(place, 0, len(codes) - 1)] == codes[np.clip(later, 0, len(codes) - 1)]
        out[part] = np.argmin(same & inside, axis=1)
    return out


def find_periods(codes: np.ndarray, starts: np.ndarray, least: int = 6, periods: int = 4) -> np.ndarray:
    """All runs of ``periods`` (4 or more) periods and ``least`` words: rows of start, end and period.

    ``codes[starts[i]:starts[i + 1]]`` are text i's words as numbers; runs are in ascending order of start, then period.
    """
    codes = codes + 1  # zero stands for no word
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    order = np.lexsort((codes, text))
    again = (codes[order[1:]] == codes[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    gap = np.full(len(codes), len(codes))
    gap[order[:-1][again]] = np.diff(order)[again]  # from each word to its next occurrence
    runs = np.zeros((0, 3), np.int64)
    longest, length = int(np.diff(starts).max(initial=0)), 1
    while periods * length <= longest:
        far = np.concatenate([[0], np.cumsum(gap >= 2 * length)])
        count = np.maximum(np.diff(starts) // length - 1, 0)  # a text's last block has no room to recur
        first = np.repeat(starts[:-1], count) + length * (np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count))
        first = first[far[first + length] == far[first]]
        known = runs[runs[:, 1] - runs[:, 0] >= 3 * length]
        depth = np.zeros(len(codes) + 1, np.int64)
        np.add.at(depth, known[:, 0], 1)
        np.add.at(depth, known[:, 1] - 3 * length + 1, -1)
        first = first[np.cumsum(depth)[first] == 0]

        seeds = []
        for a in range(0, len(first), max(1, CHUNK // length)):
            block = first[a:a + max(1, CHUNK // length)]
            place = block[:, None] + np.arange(length, 3 * length)
            there = place < starts[text[block] + 1][:, None]
            row, offset = recurrences(codes[block[:, None] + np.arange(length)],
                                      np.where(there, codes[np.minimum(place, len(codes) - 1)], 0))
            seeds.append(np.stack([offset + length, block[row]], 1))
        found = np.concatenate([np.zeros((0, 2), np.int64), *seeds])
        distance, block = found[np.lexsort((found[:, 1], found[:, 0]))].T
        joined = (np.diff(distance) == 0) & (np.diff(block) == length)  # neighbours that recur at one distance
        begins = np.flatnonzero(np.concatenate([[True], ~joined])) if len(block) else np.zeros(0, np.int64)
        ends = np.append(begins[1:], len(block))[:len(begins)] - 1
        begins, ends = begins[ends > begins], ends[ends > begins]
        distance, low, high = distance[begins], block[begins], block[ends] + length
        owner = text[low]
        before = reach(codes, low - 1, distance, starts[owner], -1, length)
        after = reach(codes, high, distance, starts[owner + 1], 1, length)
        low, high = low - before, high + after + distance
        # one that could go on for a whole block belongs to a run of a shorter period
        whole = (before < length) & (after < length) & (high - low >= np.maximum(least, periods * distance))
        runs = np.concatenate([runs, np.stack([low, high, distance], 1)[whole]])
        length *= 2
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_runs(docs: DataFrame, least: int = 6) -> DataFrame:
    """Find every run of four periods or more and ``least`` words, and cut all but its first period.

    Takes ``doc_id`` and ``text``; returns one row per input row: ``doc_id``,
    ``n_words``, ``runs`` (``start``, ``length`` and ``period`` in words, by
    start, then period) and ``text``: the words that no run holds after its first
    period, each with the white space after it (unchanged if nothing went). Runs are maximal and have
    their smallest period; they may overlap. A null text stays null and has no
    words. Repeated rows are judged each by itself, and an empty table gives an
    empty result.
    """
    def search(batches):
        for batch in in_slices(batches, "text"):
            texts = one_array(batch.column("text"))
            words = split_words(texts)
            low, high, period = find_periods(words.codes, words.starts, least).T
            depth = np.zeros(len(words.codes) + 1, np.int64)
            np.add.at(depth, low + period, 1)
            np.add.at(depth, high, -1)
            gone = np.cumsum(depth)[:-1] > 0
            owner = np.searchsorted(words.starts, low, side="right") - 1
            kept = texts.to_pylist()
            for i in np.unique(owner).tolist():
                parts = WORD_AND_SPACE.findall(kept[i].encode())
                kept[i] = b"".join(compress(parts, ~gone[words.starts[i]:words.starts[i + 1]])).decode()
            runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(low, words.starts), pa.int32()), pa.StructArray.from_arrays(
                [pa.array(x) for x in (low - words.starts[owner], high - low, period)], ["start", "length", "period"]))
            yield pa.record_batch([batch.column("doc_id"), pa.array(words.lengths), runs, pa.array(kept, pa.string())],
                                  ["doc_id", "n_words", "runs", "text"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {id_type}, n_words long, runs array<struct<start: long, length: long, period: long>>, text string")
