"""Words of whole texts as NumPy arrays, and walks over many texts at once.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Arrow splits the texts and numbers the distinct
words, so Python code runs once per distinct word of a batch, not per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: The separators between words, as a regular expression.
SPACE = r"[\x20\x09-\x0D]+"
BASE = 0x9E3779B97F4A7C15  # of window hashes; any odd number


class Words(NamedTuple):
    """``codes[starts[i]:starts[i + 1]]`` are document i's words, as positions in ``distinct``."""

    codes: np.ndarray
    starts: np.ndarray
    distinct: pa.Array

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.starts)


def one_array(column) -> pa.Array:
    """A table's or batch's column as one array."""
    if isinstance(column, pa.ChunkedArray):
        return pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    return column


def split_words(texts, lower: str = "") -> Words:
    """Split every text; a null text has no words. ``lower``: "" (as is), "ascii" or "unicode"."""
    texts = one_array(texts)
    if lower:
        texts = pc.ascii_lower(texts) if lower == "ascii" else pc.utf8_lower(texts)
    lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    flat = pc.list_flatten(lists)
    bounds = lists.offsets.to_numpy().astype(np.int64)
    bounds -= bounds[0]
    real = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)  # texts that start or end with white space
    if not real.all():
        flat = flat.filter(pa.array(real))
        bounds = np.concatenate([[0], np.cumsum(real)])[bounds]
    coded = flat.dictionary_encode()
    return Words(coded.indices.to_numpy().astype(np.int64), bounds, coded.dictionary.cast(pa.string()))


def hashes(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """XXH64 of each string's UTF-8 bytes."""
    return np.fromiter((xxhash.xxh64_intdigest(s, seed) for s in strings.to_pylist()),
                       dtype=np.uint64, count=len(strings))


def in_slices(batches, column: str, max_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``max_bytes`` of text, and one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def side_by_side(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, Iterator[tuple[int, np.ndarray]]]:
    """Walk many runs of positions at once.

    Returns the order in which runs are held (longest first) and an iterator
    that gives, for each step, how many of them still run and their positions.
    """
    order = np.argsort(-lengths, kind="stable")
    first, size = starts[order], lengths[order]

    def steps():
        live = np.searchsorted(-size, -np.arange(1, (size[0] if len(size) else 0) + 1), side="right")
        for t, n in enumerate(live.tolist()):
            yield n, first[:n] + t

    return order, steps()


def sorted_groups(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in ascending order, and each value's position among them."""
    if not len(values):
        return values, np.zeros(0, np.int64)
    order = np.argsort(values)
    ranked = values[order]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    place = np.empty(len(values), np.int64)
    place[order] = np.cumsum(new) - 1
    return ranked[new], place


def window_hashes(tokens: np.ndarray, starts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Rabin-Karp hashes of all runs of ``window`` tokens within one document: first positions and hashes.

    ``tokens`` holds 64-bit token hashes. A window's polynomial is read off two running sums, modulo 2**64.
    """
    n = len(tokens)
    power = np.cumprod(np.full(n, BASE, np.uint64))
    back = np.cumprod(np.full(n, pow(BASE, -1, 2**64), np.uint64))
    running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(tokens * power)])
    left = np.repeat(starts[1:], np.diff(starts)) - np.arange(n)
    first = np.flatnonzero(left >= window)
    return first, (running[first + window] - running[first]) * back[first]
