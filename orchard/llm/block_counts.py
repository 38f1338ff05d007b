"""Exact corpus-wide counts of the keys that a block of documents holds.

Some operators must know, for every word sequence of a document, how often it
occurs in the whole corpus. One row per occurrence would shuffle many times
the text. Here documents are dealt into blocks of bounded size; a block asks
for each of its distinct keys once, packed by key range, every range adds up
the counts of all blocks, and the answers go back to the blocks in the order
of the keys. A key held by a third of all documents costs one entry per block.
Neighbours among sorted keys start with equal bits and most counts are small,
so both travel compressed, about six bytes a key.
As the corpus grows, a row holds fewer keys, at worst one, as a plain shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.llm.words import one_array, sorted_groups

BLOCK_BYTES = 12_000_000


def pack(numbers: np.ndarray) -> bytes:
    """64-bit numbers, compressed: all first bytes, then all second bytes, and so on, each after its packed size."""
    planes = np.ascontiguousarray(numbers, dtype="<u8").view(np.uint8).reshape(-1, 8).T
    packed = [pa.compress(plane.tobytes(), codec="zstd", asbytes=True) for plane in planes]
    return np.array([len(numbers), *map(len, packed)], "<u8").tobytes() + b"".join(packed)


def unpack(packed: bytes) -> np.ndarray:
    size, *lengths = np.frombuffer(packed, "<u8", 9).tolist()
    numbers, at = np.empty((size, 8), np.uint8), 72
    for n, length in enumerate(lengths):
        numbers[:, n] = np.frombuffer(pa.decompress(packed[at:at + length], size, codec="zstd"), np.uint8)
        at += length
    return numbers.view("<u8").ravel()


def pack_ascending(keys: np.ndarray) -> bytes:
    """As ``pack``, but of each key only the bits in which it differs from the one before."""
    return pack(np.concatenate([keys[:1], keys[1:] ^ keys[:-1]]))


def deal_into_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """Add ``block``, a function of the row's content, and return the number of blocks."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, math.ceil(size / block_bytes))
    return docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n))), n


def totals_by_key(blocks: DataFrame, n_blocks: int,
                  keys_of: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
                  tally: Callable[[np.ndarray, np.ndarray], list[int]] | None = None) -> DataFrame:
    """Corpus-wide counts of each block's keys.

    ``keys_of`` turns a block's rows into distinct ascending 64-bit keys and
    their counts in the block. The result has one row per (``block``,
    ``range``) with ``totals``: packed counts in key order. ``tally`` may derive
    figures from a range's distinct keys and their totals; the column of that
    name holds them in one row of each range, to be summed over all ranges.
    """
    bits = max(1, math.ceil(math.log2(n_blocks)))

    def ask(table: pa.Table) -> pa.Table:
        keys, counts = keys_of(table)
        part = (keys >> np.uint64(64 - bits)).astype(np.int64)
        cuts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]])) if len(keys) else np.zeros(0, int)
        ends = np.append(cuts[1:], len(keys))
        return pa.table({
            "block": pa.array([table.column("block")[0].as_py()] * len(cuts), pa.int64()),
            "range": pa.array(part[cuts], pa.int64()),
            "keys": pa.array([pack_ascending(keys[a:b]) for a, b in zip(cuts, ends)], pa.binary()),
            "counts": pa.array([pack(counts[a:b]) for a, b in zip(cuts, ends)], pa.binary()),
        })

    def add_up(table: pa.Table) -> pa.Table:
        parts = [np.bitwise_xor.accumulate(unpack(x)) for x in table.column("keys").to_pylist()]
        counts = np.concatenate([unpack(x) for x in table.column("counts").to_pylist()])
        keys, place = sorted_groups(np.concatenate(parts))
        total = np.bincount(place, weights=counts, minlength=len(keys))
        answer = total.astype(np.uint64)[place]
        figures = [tally(keys, total) if tally else None] + [None] * (len(parts) - 1)
        ends = np.cumsum([len(x) for x in parts])
        return pa.table({
            "block": table.column("block"), "range": table.column("range"),
            "totals": pa.array([pack(answer[b - len(x):b]) for x, b in zip(parts, ends)], pa.binary()),
            "tally": pa.array(figures, pa.list_(pa.int64())),
        })

    asked = blocks.groupBy("block").applyInArrow(ask, "block long, range long, keys binary, counts binary")
    return asked.groupBy("range").applyInArrow(add_up, "block long, range long, totals binary, tally array<long>")


def answers(totals: pa.Table) -> np.ndarray:
    """One block's rows of ``totals_by_key`` as counts in ascending key order."""
    rows = totals.sort_by("range") if totals.num_rows else totals
    found = [unpack(x) for x in one_array(rows.column("totals")).to_pylist()]
    return np.concatenate([np.zeros(0, np.uint64), *found]).astype(np.int64)
