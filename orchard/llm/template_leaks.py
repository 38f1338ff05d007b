"""Documents that contain benchmark questions, also with other numbers, names or units.

Texts are reduced to templates: numbers, names and units become typed slots,
other words lose capitals and punctuation. A value of several words (New York,
1 200) is one slot. A window of consecutive template words that a document
shares with a benchmark item is evidence, if the slots agree: wherever the item
repeats a value, the document must repeat its own value, and different values
must stay different.

Where slots prevail, a template says little, so there the values themselves
must be equal, and the signs between them (12 + 7, 12 * 7). Such windows are
evidence for items that have no others. An item shorter than a window is one
window of its own length.

A bit table of fixed size, filled from the hashes of all benchmark windows,
lets each task drop nearly all of its own windows at once. The rest are joined
on the full hash, so the result is exact for benchmarks of any size.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.llm.words import BASE, hashes, in_slices, split_words, window_hashes
from orchard.session import checkpoint

BITS = 24  # the bit table takes 2 MB
UNITS = ("mm cm km ft yd mg kg lb oz ml cl hr hrs sec secs seconds minute minutes hour hours "
         "day days week weeks month months year years meter meters metre metres kilometer kilometers mile miles foot feet "
         "inch inches gram grams kilogram kilograms pound pounds liter liters litre litres dollar dollars euro euros cent "
         "cents percent degree degrees mph kmh").split()
AFTER_NUMBER = "m in mi g t l ms s min h second".split()  # units only there; elsewhere common words or parts of them
NUMBER, NAME, UNIT = "<number>", "<name>", "<unit>"


class Templates(NamedTuple):
    """Template words of many texts; text i has those from ``starts[i]`` to ``starts[i + 1]``."""

    token: np.ndarray  # hashes
    value: np.ndarray  # of slots; 0: no slot
    exact: np.ndarray  # hashes of the words as they stand, with the signs before them
    signs: np.ndarray  # the part of ``exact`` that comes from signs
    starts: np.ndarray
    word: np.ndarray  # position of the first word in its text
    last: np.ndarray  # and of the last one


def templates(texts) -> Templates:
    words = split_words(texts)
    core = pc.replace_substring_regex(words.distinct, r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")
    plain = pc.utf8_lower(core)

    def each(found) -> np.ndarray:
        return found.to_numpy(zero_copy_only=False)[words.codes]

    number = pc.match_substring_regex(core, r"^\p{N}[\p{N}.,:/]*$")
    counted = np.zeros(len(words.codes), bool)  # the word after a number
    counted[1:] = each(number)[:-1]
    counted[words.starts[:-1][words.lengths > 0]] = False
    unit = each(pc.is_in(plain, pa.array(UNITS))) | each(pc.is_in(plain, pa.array(AFTER_NUMBER))) & counted
    slot = each(number) | unit
    inside = np.ones(len(words.codes), bool)  # not the first word of a sentence
    inside[words.starts[:-1][words.lengths > 0]] = False
    inside[1:] &= ~each(pc.match_substring_regex(words.distinct, r"[.!?:][\"')]*$"))[:-1]
    name = each(pc.match_substring_regex(core, r"^\p{Lu}[\p{Ll}\p{M}'-]+$")) & inside & ~slot
    spelled = hashes(plain)[words.codes]
    token = np.select([name, unit, slot], list(hashes(pa.array([NAME, UNIT, NUMBER]))), spelled)
    value = np.where(name | slot, spelled, np.uint64(0))

    kept = each(pc.not_equal(core, ""))
    goes_on = np.zeros(len(kept), bool)  # the slot of the word before, with no punctuation between
    goes_on[1:] = (value[1:] > 0) & (value[:-1] > 0) & (token[1:] == token[:-1])
    goes_on[1:] &= each(pc.match_substring_regex(words.distinct, r"[\p{L}\p{N}]$"))[:-1]
    goes_on &= each(pc.match_substring_regex(words.distinct, r"^[\p{L}\p{N}]"))
    goes_on[words.starts[:-1][words.lengths > 0]] = False
    first = np.flatnonzero(kept & ~goes_on)
    run = np.cumsum(kept & ~goes_on) - 1
    nth = np.arange(len(kept)) - first[run] if len(first) else run
    size = np.bincount(run[goes_on], minlength=len(first)) + 1
    whole = value[first]
    np.add.at(whole, run[goes_on], value[goes_on] * np.power(np.uint64(BASE), nth[goes_on].astype(np.uint64)))
    sign = hashes(words.distinct) * pc.match_substring_regex(words.distinct, r"^[\p{Sm}*/^-]+$").to_numpy(zero_copy_only=False)
    signs = np.diff(np.cumsum(sign[words.codes])[first], prepend=np.uint64(0))
    starts = np.concatenate([[0], np.cumsum(kept & ~goes_on)])[words.starts]
    place = first - np.repeat(words.starts[:-1], np.diff(starts))
    exact = np.where(whole > 0, whole, spelled[first]) + signs
    return Templates(token[first], whole, exact, signs, starts, place, place + size - 1)


def windows_of(text: Templates, size: int, exact: bool, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the windows of ``size`` words; ``exact``: of those with ``window / 2`` plain words or fewer."""
    first, hashed = window_hashes(text.exact if exact else text.token, text.starts, size)
    if exact:
        hashed = hashed - text.signs[first]
    slots = np.concatenate([[0], np.cumsum(text.value > 0)])
    some = (2 * (size - slots[first + size] + slots[first]) <= window) == exact
    return first[some], hashed[some] ^ np.uint64((2 * size + exact) * BASE % 2**64)


def item_windows(text: Templates, window: int) -> list[tuple[int, bool, np.ndarray, np.ndarray]]:
    """Size, exactness, first words and hashes of the windows by which each text is found."""
    found = [(window, False, *windows_of(text, window, False, window))]
    size = np.minimum(np.diff(text.starts), window)
    size[np.searchsorted(text.starts, found[0][2], side="right") - 1] = 0  # found by these
    for n in np.unique(size[size > 0]).tolist():
        for exact in (False, True):
            first, hashed = windows_of(text, n, exact, window)
            some = size[np.searchsorted(text.starts, first, side="right") - 1] == n
            found.append((n, exact, first[some], hashed[some]))
    return found


def template_windows(rows: DataFrame, key: str, window: int, table: np.ndarray | None = None,
                     forms: tuple[tuple[int, bool], ...] = ()) -> DataFrame:
    """``key``, ``hash``, ``nth`` window of its text, its first ``word`` and ``last``, ``slots``, ``size`` and ``exact``.

    Without a bit ``table``: the windows by which items are found. With one:
    the windows of the given ``forms``, sizes and exactness, that it holds.
    """
    def read(batches):
        for batch in in_slices(batches, "text"):
            text = templates(batch.column("text"))
            found = item_windows(text, window) if table is None else (
                (size, exact, *windows_of(text, size, exact, window)) for size, exact in forms)
            for size, exact, first, hashed in found:
                if table is not None:
                    at = hashed >> np.uint64(64 - BITS)
                    some = (table[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)) > 0
                    first, hashed = first[some], hashed[some]
                owner = np.searchsorted(text.starts, first, side="right") - 1
                held = np.zeros((len(first), window), np.int64)
                held[:, :size] = text.value[first[:, None] + np.arange(size)].view(np.int64)
                yield pa.record_batch([
                    batch.column(key).take(pa.array(owner)), pa.array(hashed.view(np.int64)), pa.array(first - text.starts[owner]),
                    pa.array(text.word[first]), pa.array(text.last[first + size - 1]),
                    pa.FixedSizeListArray.from_arrays(pa.array(held.ravel()), window).cast(pa.list_(pa.int64())),
                    pa.array(np.full(len(first), size)), pa.array(np.full(len(first), exact))],
                    [key, "hash", "nth", "word", "last", "slots", "size", "exact"])

    kind = rows.schema[key].dataType.simpleString()
    return rows.select(key, "text").mapInArrow(
        read, f"{key} {kind}, hash long, nth long, word long, last long, slots array<long>, size long, exact boolean")


def agreeing_parts(rows: np.ndarray, slots: np.ndarray, item_slots: np.ndarray) -> list[tuple[np.ndarray, set]]:
    """Successive windows cut into parts in which equal values stay equal and others differ, with the pairs of values."""
    def one_to_one(pairs: set) -> bool:
        return len({a for a, _ in pairs}) == len(pairs) == len({b for _, b in pairs})

    here, there = slots[rows], item_slots[rows]
    every = set(zip(there[here != 0].tolist(), here[here != 0].tolist()))
    if one_to_one(every):
        return [(rows, every)]
    parts: list[tuple[list[int], set]] = [([], set())]
    for row in rows.tolist():
        pairs = {(a, b) for a, b in zip(item_slots[row].tolist(), slots[row].tolist()) if b}
        if one_to_one(pairs):
            if not one_to_one(parts[-1][1] | pairs):
                parts.append(([], set()))
            parts[-1][0].append(row)
            parts[-1][1].update(pairs)
    return [(np.array(part), pairs) for part, pairs in parts if part]


def best_passage(hits: dict[str, np.ndarray], windows: int, window: int, min_share: float, min_run: int) -> tuple | None:
    """Share, first and last word of the passage that holds most of an item's ``windows``; None if that is too little.

    ``hits`` are the windows that one document shares with one item. Those at
    one alignment are cut where a slot clashes with the ones before it. Words that the document adds or
    leaves out move the rest of the item to another alignment, so windows at
    alignments up to ``window`` words away are added if their slots agree too.
    """
    shift = hits["nth"] - hits["item_nth"]
    order = np.lexsort((hits["nth"], shift))
    aligned = []
    for rows in np.split(order, np.flatnonzero(np.diff(shift[order])) + 1):
        aligned += [(int(shift[rows[0]]), part, pairs) for part, pairs in agreeing_parts(rows, hits["slots"], hits["item_slots"])]
    shifts, best = [a[0] for a in aligned], None
    for at, rows, pairs in aligned:
        places = hits["item_nth"][rows]
        cuts = np.flatnonzero(np.diff(places) > window)
        run = int((places[np.append(cuts, -1)] - places[np.append(0, cuts + 1)]).max()) + window
        there, here, seen = dict(pairs), {b: a for a, b in pairs}, set(places.tolist())
        added: list[int] = []
        near = aligned[bisect_left(shifts, at - window):bisect_right(shifts, at + window)]
        for _, more, _ in sorted(near, key=lambda a: -len(a[1])):
            for row in more.tolist():
                place = int(hits["item_nth"][row])
                others = [(a, b) for a, b in zip(hits["item_slots"][row].tolist(), hits["slots"][row].tolist()) if b]
                if place not in seen and all(there.get(a, b) == b and here.get(b, a) == a for a, b in others):
                    there.update(others)
                    here.update((b, a) for a, b in others)
                    seen.add(place)
                    added.append(row)
        rows = np.append(rows, np.array(added, np.int64))
        share = min(len(seen), len(np.unique(hits["nth"][rows]))) / windows
        if share >= min_share or run >= min_run:
            found = share, -int(hits["word"][rows].min()), int(hits["last"][rows].max())
            best = max(best or found, found)
    return best and (best[0], -best[1], best[2])


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 8, min_share: float = 0.5, min_run: int = 16) -> DataFrame:
    """Pairs of documents and the benchmark items that they contain.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``. A document contains an item if one passage with agreeing slots
    holds at least ``min_share`` of the item's windows, or ``min_run`` of its
    template words in a row. Returns ``doc_id``, ``item_id``, ``share``, and
    ``first_word`` and ``last_word``, the positions of the passage in the
    document. An item of few words is found wherever these stand, with other
    values only if it has more than ``window / 2`` plain words. Null texts and
    those without a letter or digit match nothing; an item found at several
    places is reported at the best one. Different texts under one ``item_id``
    are different items, each with its own row. Rows without an id are left out.
    """
    different = benchmark.where("item_id is not null").select("item_id", "text").distinct()
    items = template_windows(different.select(F.struct("item_id", F.xxhash64("text").alias("text_hash")).alias("item"), "text"),
                             "item", window)
    slot = F.shiftrightunsigned("hash", 64 - BITS)
    filled = items.groupBy(F.shiftright(slot, 6).alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {64 - BITS}) & 63 as int))")).alias("bits"),
        F.collect_set(F.struct("size", "exact")).alias("forms")).toArrow()
    table = np.zeros(1 << (BITS - 6), np.int64)
    table[filled.column("at").to_numpy()] = filled.column("bits").to_numpy()
    kinds = pa.table(pc.list_flatten(filled.column("forms")).combine_chunks().flatten(), ["size", "exact"])
    forms = tuple((r["size"], r["exact"]) for r in kinds.group_by(["size", "exact"]).aggregate([]).to_pylist())

    found = checkpoint(template_windows(docs.where("doc_id is not null"), "doc_id", window, table.view(np.uint64), forms))
    wanted = items.select("item", "hash", F.col("nth").alias("item_nth"), F.col("slots").alias("item_slots"))
    numbers, lists = ["nth", "item_nth", "word", "last"], ["slots", "item_slots"]
    size = items.groupBy("item").agg(F.count("*").alias("windows"))
    pairs = (found.join(wanted, "hash").groupBy("doc_id", "item").agg(F.collect_list(F.struct(*numbers, *lists)).alias("hits"))
             .join(size, "item").where(F.size(F.array_distinct("hits.item_nth")) >= F.least(
                 F.col("windows") * min_share, F.lit(min_run / window)))
             .select("doc_id", "item.item_id", "windows", "hits"))

    def judge(batches):
        for batch in batches:
            hits = batch.column("hits")
            flat, cuts = hits.flatten(), np.concatenate([[0], np.cumsum(pc.list_value_length(hits).to_numpy())])
            columns = {c: flat.field(c).to_numpy() for c in numbers}
            columns |= {c: flat.field(c).flatten().to_numpy().reshape(-1, window) for c in lists}
            best = [best_passage({c: v[a:b] for c, v in columns.items()}, n, window, min_share, min_run)
                    for a, b, n in zip(cuts, cuts[1:], batch.column("windows").to_pylist())]
            some = pa.array([i for i, b in enumerate(best) if b], pa.int64())
            share, first, last = zip(*filter(None, best)) if len(some) else ((), (), ())
            yield pa.record_batch([batch.column("doc_id").take(some), batch.column("item_id").take(some), pa.array(share, pa.float64()),
                                   pa.array(first, pa.int64()), pa.array(last, pa.int64())],
                                  ["doc_id", "item_id", "share", "first_word", "last_word"])

    kinds = [f"{c} {pairs.schema[c].dataType.simpleString()}" for c in ("doc_id", "item_id")]
    return pairs.mapInArrow(judge, ", ".join([*kinds, "share double, first_word long, last_word long"]))
