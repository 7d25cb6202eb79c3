"""Near-duplicate components against all pairs of small sets."""

import random
import re

import pyarrow as pa

from tillscope.llm.near_duplicates import near_duplicates, rare_shingle_pairs
from tillscope.llm.shingles import parts


def brute_force(texts, size, percent):
    """The smallest id that links reach from each id, from all pairs."""
    sets = {}
    for i, text in texts.items():
        w = [x.translate({c: c + 32 for c in range(65, 91)}) for x in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
        sets[i] = {tuple(w[j : j + size]) for j in range(max(1, len(w) - size + 1))} if w else set()
    part = {i: i for i in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(part[a], part[b]), min(part[a], part[b])
                part = {i: new if p == old else p for i, p in part.items()}
    return {i: (part[i], len(sets[i])) for i in texts}


def test_edited_copies_like_all_pairs(spark):
    rng = random.Random(5)
    texts = {}
    for group in range(30):
        base = [f"g{group}x{i}" for i in range(120)]
        for _ in range(rng.choice([1, 2, 3, 12, 40])):
            own = list(base)
            for _ in range(rng.randint(0, 6)):
                own[rng.randrange(120)] = f"r{rng.random()}"
            texts[len(texts)] = " ".join(own)
    got = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string"), words=4)
    assert {r.doc_id: (r.component_id, r.n_shingles) for r in got.collect()} == brute_force(texts, 4, 80)


def test_rare_shingles_find_every_similar_pair(spark):
    rng = random.Random(11)
    # Sets around one core, many of them close to the threshold.
    sets = {i: set(range(60)) - set(rng.sample(range(60), rng.randint(0, 9))) | {1000 * i + j for j in range(rng.randint(0, 9))} for i in range(150)}
    # And sets that share half of the core at most.
    sets |= {i: set(range(30)) | {1000 * i + j for j in range(30)} for i in range(150, 170)}
    table = spark.createDataFrame([(i, sorted(s)) for i, s in sets.items()], "doc_id bigint, shingles array<bigint>").cache()
    some = [i for i in sets if i % 3 == 0]
    similar = {
        (min(a, b), max(a, b)) for a in some for b in sets if a != b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    }
    found = rare_shingle_pairs(spark.createDataFrame([(i,) for i in some], "doc_id bigint"), table.selectExpr("doc_id", "doc_id AS part"), table, 80)
    pairs = {tuple(r) for r in found.collect()}
    assert similar and similar <= pairs and max(b for _, b in pairs) < 150


def test_odd_documents(odd_docs, no_docs):
    rows = near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows}
    assert got[1] == (96, 1, True) and got[2] == (96, 1, False) and got[3] == (96, 1, False)
    assert got[4] == (96, 4, True)
    assert got[5] == got[5][:1] + (5, True) and got[5][0] == got[6][0] == got[7][0] == 0
    assert got[8] == (1, 8, True) and got[9] == (1, 8, False)
    assert got[10][0] == 59_996 and got[None] == (96, None, True)
    assert near_duplicates(no_docs).collect() == []


def test_parts_keep_all_rows_in_order_and_bound_their_text():
    texts = ["a" * 7, None, "", "b" * 30, "é" * 3, "c", None, "d" * 9, "e" * 9]
    batches = [pa.RecordBatch.from_pydict({"id": pa.array(range(len(t)), pa.int64()), "text": pa.array(t, pa.string())}) for t in (texts, [], [None])]
    cut = list(parts(batches, most=10))
    assert pa.Table.from_batches(cut).to_pylist() == pa.Table.from_batches(batches).to_pylist()
    sizes = [[len((t or "").encode()) for t in part["text"].to_pylist()] for part in cut]
    assert len(cut) > 5 and all(sum(s) - max(s, default=0) <= 10 for s in sizes)
