"""Near-duplicate documents by SimHash fingerprints, found through Golay codes.

The perfect binary Golay code places every 23-bit word within three bits of
exactly one of 4,096 code words. A word and its 23 one-bit neighbours decode to
one or six code words in all, and two words that differ in at most two bits
always share one of these: both reach the word halfway between them.

A fingerprint of 64 bits is cut into ``max_distance + 1`` pieces. Of two
fingerprints that differ in ``max_distance`` bits or fewer, at least one piece
is equal. What is left of the fingerprint is cut into two segments, and one of
them holds at most half of the errors: two, for distances up to five. So both
fingerprints share a key of (equal piece, code word of a segment). Only
fingerprints that share a key are compared, bit by bit.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orchard.llm.components import connected_components
from orchard.llm.words import in_slices, split_words
from orchard.session import checkpoint

GENERATOR = 0b110001110101  # of the Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, times x
SHORT = 8  # keys shared by at most so many fingerprints are compared pair by pair


def fingerprints(texts, shingle: int) -> np.ndarray:
    """64-bit SimHash of every text; a bit is set if it is set in over half of the shingles' hashes."""
    words = split_words(texts, lower="ascii")
    spelled = np.array([w.encode() for w in words.distinct.to_pylist()], object)[words.codes].tolist()
    hashed, counts = [], np.maximum(words.lengths - shingle + 1, np.minimum(words.lengths, 1))
    for a, b, n in zip(words.starts.tolist(), words.starts[1:].tolist(), counts.tolist()):
        line = b" ".join(spelled[a:b])
        if n <= 1:
            hashed += [xxhash.xxh64_intdigest(line, 42)] * n
            continue
        ends = np.cumsum([len(w) + 1 for w in spelled[a:b]])
        starts = [0, *ends[:n - 1].tolist()]
        hashed += [xxhash.xxh64_intdigest(line[i:j], 42) for i, j in zip(starts, (ends[shingle - 1:] - 1).tolist())]
    hashed, some = np.array(hashed, np.uint64), counts > 0
    first = (np.cumsum(counts) - counts)[some]
    result = np.zeros(len(counts), np.uint64)
    for bit in range(32 if len(first) else 0):  # bits b and b + 32 are counted in the two halves of one number
        both = np.add.reduceat((hashed >> np.uint64(bit)) & np.uint64(0x0000000100000001), first)
        for shift, ones in ((0, both & np.uint64(0xFFFFFFFF)), (32, both >> np.uint64(32))):
            result[some] |= (ones.astype(np.int64) * 2 > counts[some]).astype(np.uint64) << np.uint64(bit + shift)
    return result


@lru_cache(1)
def decoder() -> np.ndarray:
    """The number of the one code word within three bits of each 23-bit word."""
    numbers = np.arange(4096, dtype=np.uint32)
    code = np.zeros(4096, np.uint32)
    for bit in range(12):
        code ^= np.where(numbers >> bit & 1, np.uint32(GENERATOR << bit), np.uint32(0)).astype(np.uint32)
    ones = np.uint32(1) << np.arange(23, dtype=np.uint32)
    near = np.unique(np.concatenate([[0], [a | b | c for a in ones for b in ones for c in ones]]).astype(np.uint32))
    table = np.empty(1 << 23, np.uint16)
    for error in near:
        table[code ^ error] = numbers
    return table


def keys(prints: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of every fingerprint, each once: positions in ``prints`` and keys."""
    table = decoder()
    flips = np.concatenate([[0], 1 << np.arange(23)]).astype(np.int64)
    cuts = np.linspace(0, 64, max_distance + 2).astype(int).tolist()
    rows, found = [], []
    for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
        equal = (prints >> np.uint64(a)) & np.uint64((1 << (b - a)) - 1)
        high = prints >> np.uint64(b) if b < 64 else np.zeros_like(prints)
        rest = (prints & np.uint64((1 << a) - 1)) | high << np.uint64(a)
        half = (64 - (b - a)) // 2
        for side in (0, 1):
            segment = (rest >> np.uint64(side * half)) & np.uint64((1 << min(half, 23)) - 1)
            near = np.sort(table[segment.astype(np.int64)[:, None] ^ flips[:min(half, 23) + 1]], axis=1)
            new = np.concatenate([np.ones((len(near), 1), bool), near[:, 1:] != near[:, :-1]], axis=1)
            row, column = np.nonzero(new)
            rows.append(row)
            found.append(((equal[row].astype(np.int64) << 12 | near[row, column]) * (max_distance + 1) + piece) * 2 + side)
    return np.concatenate(rows), np.concatenate(found)


def links_within(prints: np.ndarray, max_distance: int) -> tuple[list[int], list[int]]:
    """Links that connect whatever is connected among the fingerprints of one key.

    Linked fingerprints leave the pool that others are compared with, so a
    crowd of near copies takes about one comparison each, not one per pair.
    """
    a, b, pool = [], [], np.arange(len(prints))
    while len(pool):
        queue, pool = [int(pool[0])], pool[1:]
        while queue and len(pool):
            at = queue.pop()
            close = np.bitwise_count(prints[pool] ^ prints[at]) <= max_distance
            linked = pool[close].tolist()
            a += [at] * len(linked)
            b += linked
            queue += linked
            pool = pool[~close]
    return a, b


def fingerprinted(docs: DataFrame, shingle: int, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every row's ``doc_id`` and ``print``, and ``carried``, a struct of the columns named in ``carry``, if any are."""
    def read(batches):
        for batch in in_slices(batches, "text"):
            held = {"carried": pa.StructArray.from_arrays([batch.column(c) for c in carry], carry)} if carry else {}
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "print": pa.array(
                fingerprints(batch.column("text"), shingle).view(np.int64))} | held)

    kinds = [docs.schema["doc_id"], T.StructField("print", T.LongType())]
    kinds += [T.StructField("carried", T.StructType([docs.schema[c] for c in carry]))] if carry else []
    return docs.select(*dict.fromkeys(("doc_id", "text", *carry))).mapInArrow(read, T.StructType(kinds))


def spelled(column: str) -> Column:
    """A fingerprint as 16 hexadecimal digits."""
    return F.lower(F.lpad(F.hex(column), 16, "0")).alias("fingerprint")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """Group documents whose fingerprints differ in ``max_distance`` bits or fewer, also through others.

    Takes ``doc_id`` and ``text``; returns per row ``doc_id``, ``fingerprint``
    (16 hexadecimal digits), ``component_id``, the smallest ``doc_id`` of the
    group, and ``component``, which tells groups apart even where different
    texts share a ``doc_id``. Texts of fewer words than a shingle are one shingle; null and
    empty texts have fingerprint zero and form a group like any other. A row
    without ``doc_id`` counts towards no group's smallest id. An empty table
    gives an empty result. ``max_distance`` is 5 at most.
    """
    if not 0 <= max_distance <= 5:
        raise ValueError("max_distance must lie between 0 and 5")

    printed = checkpoint(fingerprinted(docs, shingle))

    def spread(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 20_000):
                prints = batch.column("print").slice(at, 20_000).to_numpy()
                row, key = keys(prints.view(np.uint64), max_distance)
                yield pa.record_batch([pa.array(key), pa.array(prints[row])], ["key", "print"])

    def compare(batches):
        """Rows come ordered by key; the fingerprints of the last key wait for the next batch."""
        key, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)

        def linked(key, prints):
            cuts = np.concatenate([[0], np.flatnonzero(key[1:] != key[:-1]) + 1, [len(key)]])
            size = np.repeat(np.diff(cuts), np.diff(cuts))
            a, b = [], []
            for step in range(1, SHORT):
                first = np.flatnonzero((key[step:] == key[:-step]) & (size[step:] <= SHORT))
                first = first[np.bitwise_count(prints[first] ^ prints[first + step]) <= max_distance]
                a.append(prints[first])
                b.append(prints[first + step])
            for start in np.flatnonzero(np.diff(cuts) > SHORT):
                crowd = prints[cuts[start]:cuts[start + 1]]
                x, y = links_within(crowd, max_distance)
                a.append(crowd[x])
                b.append(crowd[y])
            found = np.unique(np.stack([np.concatenate(a), np.concatenate(b)], 1).view(np.int64), axis=0)
            return pa.record_batch([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])

        waiting: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            key, prints = batch.column("key").to_numpy(), batch.column("print").to_numpy().view(np.uint64)
            last = int(np.searchsorted(key, key[-1])) if len(key) else 0
            if waiting and last == 0 and len(key) and waiting[0][0][0] == key[-1]:
                waiting.append((key, prints))
                continue
            if len(key):
                done = [*waiting, (key[:last], prints[:last])]
                waiting = [(key[last:], prints[last:])]
                whole = [np.concatenate(x) for x in zip(*done)]
                if len(whole[0]):
                    yield linked(*whole)
        if waiting:
            yield linked(*(np.concatenate(x) for x in zip(*waiting)))

    different = printed.groupBy("print").agg(F.min("doc_id").alias("first"))
    candidates = different.select("print").mapInArrow(spread, "key long, print long")
    links = candidates.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "a long, b long")
    groups = connected_components(links)
    placed = different.join(groups, different["print"] == groups["id"], "left").select(
        "print", "first", F.coalesce("component", "print").alias("component"))
    smallest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    named = placed.join(smallest, "component").select("print", "component_id", "component")
    return printed.join(named, "print").select("doc_id", spelled("print"), "component_id", "component")
