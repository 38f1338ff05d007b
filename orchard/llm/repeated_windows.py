"""Removal of word passages that occur more than once in a corpus.

Every window of ``window`` consecutive words gets a Rabin-Karp hash: a
polynomial of its words' 64-bit hashes, read off running sums. Windows are
counted over the whole corpus, and words under any repeated window go; windows
that touch or overlap merge into one maximal interval. Windows are judged on
the input, so every copy of a passage goes, the first one too.

Two different windows share a hash with probability 2**-64, so among n windows
a given one is removed by mistake with probability n / 2**64.
"""

from __future__ import annotations

import re
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from orchard.llm.block_counts import answers, deal_into_blocks, totals_by_key
from orchard.llm.labelled import carried
from orchard.llm.words import Words, hashes, one_array, sorted_groups, split_words, window_hashes

BLOCK_BYTES = 5_000_000  # nearly all windows are distinct, so larger blocks would save no shuffling
WORD_AND_SPACE = re.compile(rb"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")


def remove_repeated_windows(docs: DataFrame, window: int = 35, carry: tuple[str, ...] = ()) -> DataFrame:
    """Cut every passage of ``window`` or more words that also starts elsewhere.

    Takes ``doc_id`` and ``text``; returns one row per input row: ``doc_id``,
    ``text`` (kept words with the white space after them; unchanged if nothing
    went), ``n_words``, ``n_removed``, ``spans`` (removed intervals of word
    positions, end exclusive) and ``carried``, a struct of the columns named
    in ``carry``. A null text stays null and has no words; a text shorter than
    a window is never cut; rows repeated in the input are copies of each
    other. An empty table gives an empty result.
    """
    blocks, n_blocks = deal_into_blocks(docs.select("doc_id", "text", carried(carry)), BLOCK_BYTES)

    def windows(words: Words) -> tuple[np.ndarray, np.ndarray]:
        return window_hashes(hashes(words.distinct)[words.codes], words.starts, window)

    def keys_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ranked = np.sort(windows(split_words(table.column("text")))[1])
        new = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])) if len(ranked) else np.zeros(0, int)
        return ranked[new], np.diff(np.append(new, len(ranked)))

    def cut(table: pa.Table, totals: pa.Table) -> pa.Table:
        texts = one_array(table.column("text"))
        words = split_words(texts)
        first, hashed = windows(words)
        first = first[answers(totals)[sorted_groups(hashed)[1]] > 1]
        depth = np.zeros(len(words.codes) + 1, np.int64)
        np.add.at(depth, first, 1)
        np.add.at(depth, first + window, -1)
        gone = np.cumsum(depth)[:-1] > 0
        before = np.concatenate([[0], np.cumsum(gone)])
        n_removed = np.diff(before[words.starts])

        edge = gone.copy()  # a span begins where the word before is kept or belongs to another document
        edge[1:] &= ~gone[:-1] | np.isin(np.arange(1, len(gone)), words.starts)
        begins = np.flatnonzero(edge)
        stop = gone.copy()
        stop[:-1] &= ~gone[1:] | np.isin(np.arange(1, len(gone)), words.starts)
        ends = np.flatnonzero(stop) + 1
        owner = np.searchsorted(words.starts, begins, side="right") - 1
        spans = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(begins, words.starts), pa.int32()),
            pa.StructArray.from_arrays([pa.array(begins - words.starts[owner]), pa.array(ends - words.starts[owner])],
                                       ["start", "end"]))

        kept = texts.to_pylist()
        for i in np.flatnonzero(n_removed).tolist():
            parts = WORD_AND_SPACE.findall(kept[i].encode())
            kept[i] = b"".join(compress(parts, ~gone[words.starts[i]:words.starts[i + 1]])).decode()
        return pa.table({"doc_id": table.column("doc_id"), "text": pa.array(kept, pa.string()),
                         "n_words": pa.array(words.lengths), "n_removed": pa.array(n_removed),
                         "spans": spans, "carried": table.column("carried")})

    span = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    schema = T.StructType([
        blocks.schema["doc_id"], blocks.schema["text"], T.StructField("n_words", T.LongType()),
        T.StructField("n_removed", T.LongType()), T.StructField("spans", T.ArrayType(span)), blocks.schema["carried"]])
    totals = totals_by_key(blocks, n_blocks, keys_of)
    return blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(cut, schema)
