"""Near copies, benchmark leaks, vector search and packing against direct computations."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from orchard.llm import simhash_dedup, template_leaks, vector_search
from orchard.llm.components import connected_components
from orchard.llm.queries import byte_ranks, tokenizer_file
from orchard.llm.residual_packing import best_fit, pack_documents


def smallest_reachable(nodes, linked):
    found = {}
    for node in sorted(nodes):
        queue = [node]
        while queue:
            at = queue.pop()
            if at not in found:
                found[at] = node
                queue += linked(at)
    return found


def test_components_of_chain_star_and_pairs(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 200), (201, 202), (202, 201)]
    near = defaultdict(list)
    for a, b in links:
        near[a].append(b)
        near[b].append(a)
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = smallest_reachable([n for n in near if n != 200], near.__getitem__)
    assert got == want


@pytest.mark.parametrize("distance", [0, 2, 4, 5])
def test_fingerprints_within_reach_share_a_key(distance):
    rng = np.random.default_rng(distance)
    prints = rng.integers(0, 2**64, 300, dtype=np.uint64)
    other = prints.copy()
    for i in range(len(other)):
        for bit in rng.choice(64, distance, replace=False):
            other[i] ^= np.uint64(1 << int(bit))
    a, b = (set(zip(*(x.tolist() for x in simhash_dedup.keys(p, distance)))) for p in (prints, other))
    assert {row for row, _ in a & b} == set(range(300))


def test_near_duplicates_match_all_pairs(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text").unionByName(
        spark.createDataFrame([(9001, None), (9000, " "), (9002, "Two words"), (9003, "two WORDS")], "doc_id long, text string"))
    rows = simhash_dedup.near_duplicates(docs).collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    want = smallest_reachable(prints, lambda a: [b for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4])
    assert {r.doc_id: r.component_id for r in rows} == want
    assert prints[9000] == 0 and want[9001] == 9000 and want[9003] == 9002
    assert simhash_dedup.near_duplicates(docs.limit(0)).collect() == []


def test_crowd_of_fingerprints_stays_connected():
    rng = np.random.default_rng(3)
    prints = np.unique(rng.integers(0, 2**12, 900, dtype=np.uint64))
    a, b = simhash_dedup.links_within(prints, 2)
    near = defaultdict(list)
    for x, y in zip(a, b):
        assert (int(prints[x]) ^ int(prints[y])).bit_count() <= 2
        near[x].append(y)
        near[y].append(x)
    every = range(len(prints))
    assert smallest_reachable(every, near.__getitem__) == smallest_reachable(
        every, lambda i: np.flatnonzero(np.bitwise_count(prints ^ prints[i]) <= 2).tolist())


def test_leaks_with_other_values_but_not_with_clashing_ones(spark):
    item = "The farmer told Anna that 12 sheep and 30 goats eat 12 kg of hay before Anna sells them all."  # made up
    other = "Nothing in this question about the weather over the northern sea resembles the farm at any point."
    docs = [(1, f"Some words first. {item} And more."), (2, item.replace("12", "7").replace("30", "9").replace("Anna", "Ben")),
            (3, item.replace("30", "12")), (4, "A clean text about sheep and goats that eat hay."), (5, None), (6, ""),
            (7, item.upper())]
    found = template_leaks.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                      spark.createDataFrame([(10, item), (11, other), (12, None), (None, item)], "item_id long, text string"))
    rows = {r.doc_id: r for r in found.collect()}
    assert {1, 2} <= set(rows) <= {1, 2, 7} and {r.item_id for r in rows.values()} == {10}
    assert (rows[1].first_word, rows[1].last_word) == (3, 22)  # the item's 20 words


def leaks(spark, docs, items):
    found = template_leaks.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                      spark.createDataFrame(items, "item_id long, text string"))
    return sorted((r.doc_id, r.item_id) for r in found.collect())


def test_leaks_with_values_of_other_lengths_and_in_part(spark):
    item = ("A baker sells small loaves every morning and keeps a careful list. One day the baker visits Paris with fresh bread "
            "and returns before noon with nothing left but an empty basket.")  # made up, as is all below
    long = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(59))
    docs = [(1, item.replace("Paris", "Rome")), (2, item.replace("Paris", "New York")), (3, item.replace("Paris", "Rio de Janeiro")),
            (4, item.replace("visits", "then gladly visits")), (5, " ".join(long.split()[:32])), (6, " ".join(long.split()[:12]))]
    assert leaks(spark, docs, [(1, item), (2, long)]) == [(1, 1), (2, 1), (3, 1), (4, 1), (5, 2)]


def test_leaks_of_long_items_with_one_clashing_value(spark):
    words = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(180)]
    words[20::40] = ["5"] * len(words[20::40])
    item = " ".join(words)  # made up, and repeats one number
    words[100] = "7"
    assert leaks(spark, [(1, " ".join(words))], [(1, item)]) == [(1, 1)]


def test_leaks_of_short_items_and_of_items_full_of_values(spark):
    items = [(1, "What is the capital city of France?"), (2, "Compute 12 + 7 - 30 + 5 + 3 * 2 and 9 * 4."), (3, "What is 6 * 7?"),
             (4, "Put it in, s or t, min and in a box in time."), (5, "..."),
             (6, "Add 12 , 7 , 30 , 5 , 3 , 2 , 9 , 4 , 8 and 6.")]
    docs = [(i, f"Some words first. {text} And more.") for i, text in items]
    docs += [(11, "So what is the capital city of New Zealand?"), (12, items[1][1].replace("12", "13").replace("5", "6").replace("9", "8")),
             (13, "What is 6 + 7?"), (14, "What is 6 * 8?"), (15, "- What is 6 * 7?")]
    assert leaks(spark, docs, items) == [(1, 1), (2, 2), (3, 3), (4, 4), (6, 6), (11, 1), (15, 3)]


def test_leaks_of_items_that_share_an_id(spark):
    items = [(0, "How many legs do seven spiders have?"), (0, "Which river flows through the old town of Prague?"),
             (0, "Why does ice float on cold water in winter?"), (0, "Why does ice float on cold water in winter?")]
    assert leaks(spark, [(i, text) for i, (_, text) in enumerate(items)], items) == [(i, 0) for i in range(4)]
    assert leaks(spark, items, [(1, None)]) == []


def test_top_products_match_full_sort(spark):
    rng = np.random.default_rng(7)
    rows = [(i, rng.integers(-9, 9, 5).tolist()) for i in range(300)] + [(300, [0] * 5), (301, [1, 2]), (302, None), (None, [1] * 5)]
    rows += [(400 + i, [3, 3, 3, 3, 3]) for i in range(30)]
    got = defaultdict(list)
    for r in vector_search.top_products(spark.createDataFrame(rows, "vec_id long, vector array<long>"),
                                        F.col("vec_id") % 20 == 0, k=7).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.score, r.vec_id))
    usable = {i: np.array([*v, *[0] * (5 - len(v))]) for i, v in rows if i is not None and v is not None}
    assert set(got) == {i for i in usable if i % 20 == 0}
    for q, found in got.items():
        want = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:7]
        assert found == [(-s, i) for s, i in want]


def test_best_fit_prefers_the_fullest_bin():
    assert len(set(best_fit(np.array([6, 5, 4, 3, 2]), 10))) == 2
    assert best_fit(np.array([7, 8, 2]), 10).tolist()[1:] == [0, 0]


def test_packing_in_many_tasks_needs_hardly_more_sequences(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text")
    one, many = (pack_documents(docs, byte_ranks(), 512, per_task=n).select("doc_id", "piece", "length", "sequence_id").toPandas()
                 for n in (10**6, 60))
    assert len(many) == len(one) > 8 * 60 and not many.duplicated(["doc_id", "piece"]).any()
    assert many.groupby("sequence_id")["length"].sum().max() <= 512
    assert many["sequence_id"].nunique() <= 1.02 * one["sequence_id"].nunique()
    assert pack_documents(docs.limit(0), byte_ranks()).collect() == []


def test_packing_round_trip(spark, tiny):
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")).encode
    docs = spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text").unionByName(
        spark.createDataFrame([(-1, None), (-2, ""), (-3, "a <|endoftext|> b"), (-4, " \n\n  x   ")], "doc_id long, text string"))
    size = 512
    rows = pack_documents(docs, byte_ranks(), size).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for doc_id, text in docs.collect():
        ids = np.array([*encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for k, r in enumerate(sorted(pieces[doc_id], key=lambda r: r.piece)):
            assert (r.piece, r.start, r.ids_crc32) == (k, at, zlib.crc32(ids[at:at + r.length].tobytes()))
            assert r.length == size or k == 0
            at += r.length
        assert at == len(ids)
    for members in sequences.values():
        at = 0
        for r in sorted(members, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= size
    assert len(sequences) <= 1.02 * sum(r.length for r in rows) / size + 1
