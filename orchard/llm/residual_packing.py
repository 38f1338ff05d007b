"""Packing of tokenized documents into sequences of fixed length.

Every document becomes a run of token ids with an end mark. Runs longer than a
sequence are cut; all others stay whole. Packing works by rounds. In the
first, each partition packs its own pieces best-fit: the longest first, each
into the fullest sequence that still has room. Nearly full sequences are
finished. The emptiest ones go on as items of their own to the next round,
where fewer partitions pack those of several before, until one is left. A
partition hands on a bounded number, so no task grows with the corpus.
"""

from __future__ import annotations

import base64
import math
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orchard.llm.words import in_slices, one_array
from orchard.session import checkpoint

#: How byte-level vocabularies of this family cut text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"  # where a text spells it, it is one token, numbered after all ranks
PER_TASK = 50_000  # pieces that one task packs


@lru_cache(1)
def tokenizer(ranks: bytes):
    from tiktoken import Encoding

    pairs = (line.split() for line in ranks.splitlines() if line)
    merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={END_OF_TEXT: len(merges)})


def best_fit(loads: np.ndarray, size: int) -> np.ndarray:
    """A bin for each item: longest items first, each into the fullest bin with room for it."""
    bins = np.empty(len(loads), np.int64)
    with_room: list[list[int]] = [[] for _ in range(size + 1)]
    some, n = 0, 0  # bit r of `some`: there are bins with room r
    for item in np.argsort(-loads, kind="stable").tolist():
        load = int(loads[item])
        fits = some >> load
        if fits:
            room = load + (fits & -fits).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                some ^= 1 << room
        else:
            room, chosen, n = size, n, n + 1
        bins[item] = chosen
        if room > load:
            with_room[room - load].append(chosen)
            some |= 1 << (room - load)
    return bins


def cut_into_pieces(docs: DataFrame, ranks: bytes, size: int, end_id: int = 0) -> DataFrame:
    """Token runs of every text, cut only where longer than ``size``; then the first piece takes what is over."""
    def read(batches):
        encoding = tokenizer(ranks)
        for batch in in_slices(batches, "text"):
            rows = []
            for i, text in enumerate(batch.column("text").to_pylist()):
                ids = np.append(encoding.encode_to_numpy(text or "", allowed_special="all"), end_id).astype("<u4")
                end = len(ids) % size or size
                start, piece = 0, 0
                while start < len(ids):
                    end = min(end, len(ids))
                    rows.append((i, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
                    start, end, piece = end, end + size, piece + 1
            doc, *rest = np.array(rows, np.int64).T
            yield pa.record_batch([batch.column("doc_id").take(pa.array(doc)), pa.array(rest[0].astype(np.int32)),
                                   *map(pa.array, rest[1:])], ["doc_id", "piece", "start", "length", "ids_crc32"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        read, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, ranks: bytes, size: int = 2048, nearly_full: float = 0.995,
                   per_task: int = PER_TASK) -> DataFrame:
    """Pack whole texts into as few sequences of at most ``size`` tokens as the rounds find.

    Takes ``doc_id`` and ``text``; ``ranks`` is the content of a byte-level
    rank file. Returns per piece ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32`` (of little-endian 32-bit ids), ``sequence_id`` and
    ``offset``. Null and empty texts are one token, the end mark; repeated
    rows are packed once each. An empty table gives an empty result.

    A task packs about ``per_task`` pieces. Sequences that are not
    ``nearly_full`` are dealt anew to fewer tasks and packed as items, until
    one task holds them all or a round joins less than a twentieth of them.
    """
    pieces = cut_into_pieces(docs, ranks, size)
    members = F.array(F.struct(*pieces.columns)).alias("members")
    open_bins = checkpoint(pieces.select(F.col("length").alias("load"), F.lit(False).alias("done"), members))
    schema = open_bins.schema

    def pack(last: bool):
        def run(batches):
            parts = [b for b in batches if b.num_rows]
            if not parts:
                return
            table = pa.Table.from_batches(parts)
            loads = table.column("load").to_numpy()
            bins = best_fit(loads, size)
            order = np.argsort(bins, kind="stable")
            total = np.bincount(bins, weights=loads).astype(np.int64)
            lists = one_array(table.column("members")).take(pa.array(order))
            held = np.bincount(bins, weights=one_array(table.column("members")).value_lengths().to_numpy()).astype(np.int64)
            done = (total >= nearly_full * size) | last
            joined = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(held)]), pa.int32()), lists.flatten())
            for at in range(0, len(total), 10_000):
                yield pa.record_batch([pa.array(total[at:at + 10_000]), pa.array(done[at:at + 10_000]),
                                       joined.slice(at, 10_000)], ["load", "done", "members"])
        return run

    finished = open_bins.where(F.col("load") == size)
    open_bins = open_bins.where(F.col("load") < size)
    left = pieces_left = open_bins.count()
    rounds = 0
    while left:
        tasks, before, rounds = math.ceil(pieces_left / per_task), left, rounds + 1
        first = F.col("members")[0]
        # the round's number makes other sequences meet each time
        packed = checkpoint(open_bins.repartition(tasks, F.xxhash64(first["doc_id"], first["piece"], F.lit(rounds)))
                            .mapInArrow(pack(tasks == 1), schema))
        finished, open_bins = finished.unionByName(packed.where("done")), packed.where("not done")
        left, pieces_left = open_bins.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("members")), F.lit(0))).first()
        if left > 0.95 * before:
            break
    finished = finished.unionByName(open_bins)

    def lay_out(batches):
        for batch in batches:
            lists = batch.column("members")
            held = lists.value_lengths().to_numpy()
            rows = pa.RecordBatch.from_struct_array(lists.flatten())
            length = rows.column("length").to_numpy()
            before, first = np.cumsum(length) - length, np.cumsum(held) - held
            yield pa.record_batch([*rows.columns, pa.array(np.repeat(batch.column("sequence_id").to_numpy(), held)),
                                   pa.array(before - np.repeat(before[first], held))],
                                  [*rows.schema.names, "sequence_id", "offset"])

    placed = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    return finished.select("members", F.monotonically_increasing_id().alias("sequence_id")).mapInArrow(lay_out, placed)
