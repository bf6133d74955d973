"""Near duplicates, nearest codes and test-set leaks against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tradelens.llm import decontamination, hamming_search, near_dedup


def simhash(text: str | None) -> int:
    """The fingerprint, bit by bit."""
    words, word = [], ""
    for c in (text or "") + " ":
        if c in " \t\n\v\f\r":
            words, word = (words + [word] if word else words), ""
        else:
            word += c.lower() if "A" <= c <= "Z" else c
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(r.encode(), seed=42).intdigest() for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: dict[int, int], bits: int = 3) -> dict[int, int]:
    """Smallest reachable id by repeated minimum over all pairs."""
    root, changed = {i: i for i in prints}, True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= bits and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def check_groups(rows, texts):
    prints = {i: simhash(t) for i, t in texts}
    assert {r.doc_id: r.fingerprint % 2**64 for r in rows} == prints
    assert {r.doc_id: r.component_id for r in rows} == groups(prints)


def test_near_duplicates_of_odd_texts(spark, documents):
    base = " ".join(f"w{i}" for i in range(300))
    texts = [None, "", " \n", "one", "One", "one two", "Éa b c d", "éa b c d", "a\x1cb c", "x\x85y z w", base,
             base + " end", base.replace("w150", "v"), base.upper(), "z " * 4000]
    texts = [(5 * i % 17 - 4, t) for i, t in enumerate(texts)]
    docs = documents(texts).withColumn("fingerprint", F.lit("clash")).withColumn("component_id", F.lit(1))
    check_groups(near_dedup.near_duplicates(docs).collect(), texts)
    kept = near_dedup.one_per_group(docs)
    assert kept.columns == docs.columns
    roots = groups({i: simhash(t) for i, t in texts})
    assert {r.doc_id for r in kept.collect()} == set(roots.values())
    assert near_dedup.near_duplicates(documents([])).collect() == []


def test_near_duplicates_of_stored_documents(spark):
    docs = spark.read.parquet(f"{tables_dir('sf0.001')}/documents.parquet")
    check_groups(near_dedup.near_duplicates(docs).collect(), [(r.doc_id, r.text) for r in docs.collect()])


def test_links_reach_exactly_three_bits(spark):
    rng = random.Random(1)
    codes = {0, 2**64 - 1}
    for _ in range(30):
        code = rng.getrandbits(64)
        codes.add(code)
        for flips in range(1, 6):
            codes.add(code ^ sum(1 << b for b in rng.sample(range(64), flips)))
    signed = {int(np.uint64(c).view(np.int64)) for c in codes}
    distinct = spark.createDataFrame([(c,) for c in signed], "fingerprint long")
    for bits in (0, 1, 3):
        wanted = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= bits}
        assert {tuple(r) for r in near_dedup.links(distinct, bits).collect()} == wanted
    with pytest.raises(ValueError):
        near_dedup.links(distinct, 4)


def test_components_of_long_chains_and_stars(spark):
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 160)] + [(200, 201)]
    names = list(range(202))
    rng.shuffle(names)
    rows = [(names[a], names[b]) for a, b in edges]
    found = {r.node: r.root for r in near_dedup.components(spark.createDataFrame(rows, "a long, b long")).collect()}
    for nodes in (range(0, 61), range(100, 160), (200, 201)):
        low = min(names[n] for n in nodes)
        assert all(found.get(names[n], low) == low for n in nodes)
        assert sum(names[n] in found for n in nodes) >= len(nodes) - 1


def test_nearest_codes_equal_brute_force(spark):
    rng = random.Random(5)
    codes = [rng.getrandbits(64) for _ in range(150)]
    codes += [codes[0]] * 40 + [c ^ 1 << rng.randrange(64) for c in codes[:60]] + [0, 2**64 - 1]
    signed = [int(np.uint64(c).view(np.int64)) for c in codes]
    rows = spark.createDataFrame([(i * 3, c) for i, c in enumerate(signed)], "vec_id long, code long")
    rows = rows.union(rows.limit(5)).union(spark.createDataFrame([(None, 5)], rows.schema))
    queries = rows.where("vec_id % 2 = 0")
    wanted = set()
    for q in range(0, len(codes), 2):
        near = sorted(((codes[q] ^ c).bit_count(), 3 * i) for i, c in enumerate(codes) if i != q)[:7]
        wanted |= {(3 * q, n + 1, i, d) for n, (d, i) in enumerate(near)}
    for segments in (None, 5):
        clashing = rows.withColumn("query", F.lit("x")).withColumn("distance", F.lit(1))
        found = hamming_search.nearest_codes(clashing, queries, k=7, segments=segments).collect()
        assert {tuple(r) for r in found} == wanted and len(found) == len(wanted)
    assert hamming_search.nearest_codes(rows.limit(0), queries).collect() == []
    few = hamming_search.nearest_codes(rows.where("vec_id < 9"), rows.where("vec_id = 0")).collect()
    assert [(r["rank"], r.query_id) for r in few] == [(1, 0), (2, 0)]


def test_sign_codes(spark):
    vectors = [[1.0, -1.0, 0.0, float("nan"), 2.0], None, [], [0.5] * 64, [None, 3.0], [-0.0, float("inf")] + [1.0] * 62]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    codes = [r.code % 2**64 for r in hamming_search.sign_codes(rows).orderBy("vec_id").collect()]
    assert codes == [0b10001, 0, 0, 2**64 - 1, 0b10, 2**64 - 2]
    with pytest.raises(Exception, match="more than 64 components"):
        hamming_search.sign_codes(spark.createDataFrame([(1, [1.0] * 65)], rows.schema)).collect()


def align(item, text):
    """Smith-Waterman, cell by cell."""
    best = 0
    table = [[0.0] * (len(item) + 1) for _ in range(len(text) + 1)]
    for i in range(1, len(text) + 1):
        for j in range(1, len(item) + 1):
            same = 1 if text[i - 1] == item[j - 1] else -0.5
            table[i][j] = max(0, table[i - 1][j - 1] + same, table[i - 1][j] - 0.5, table[i][j - 1] - 0.5)
            best = max(best, table[i][j])
    return best / len(item)


def test_alignment_equals_cell_by_cell():
    rng = np.random.default_rng(4)
    items = [rng.integers(0, 4, rng.integers(1, 15)) for _ in range(40)]
    texts = [rng.integers(0, 4, rng.integers(0, 25)) for _ in range(40)]
    assert np.allclose(decontamination.similarity(items, texts), [align(a, b) for a, b in zip(items, texts)])
    assert len(decontamination.similarity([], [])) == 0


def test_leaks(spark, documents):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    items = [[word() for _ in range(30)] for _ in range(6)]
    filler = lambda n: [word() for _ in range(n)]
    edited = [w if i % 9 else word() for i, w in enumerate(items[1])]
    left_out = [w for i, w in enumerate(items[2]) if i not in (7, 15, 16)]
    texts = [
        " ".join(filler(2000) + items[0] + filler(500)), ", ".join(items[0]).upper(), " ".join(edited),
        "\n".join(filler(40) + left_out), " ".join(filler(300)), None, "", " ".join(items[3][:8] + filler(50)),
        " ".join(items[4] + filler(3000) + items[5] + filler(9) + items[4]),
    ]
    benchmark = spark.createDataFrame(
        [(i, " ".join(w)) for i, w in enumerate(items)] + [(90, None), (91, ""), (92, "a b"), (0, " ".join(items[0]))],
        "item_id long, text string").withColumn("words", F.lit(1)).withColumn("doc_id", F.lit(2))
    docs = documents(texts + texts[:1] * 20).withColumn("item_id", F.lit("clash"))
    found = {(r.doc_id, r.item_id): r.similarity for r in decontamination.contaminated(docs, benchmark).collect()}
    copies = {(i, 0) for i in range(len(texts), len(texts) + 20)}
    assert set(found) == {(0, 0), (1, 0), (2, 1), (3, 2), (8, 4), (8, 5)} | copies
    assert found[0, 0] == found[1, 0] == found[8, 5] == 1 and 0.6 <= found[2, 1] < 1
    assert decontamination.contaminated(documents([]), benchmark).collect() == []
    assert decontamination.contaminated(docs, benchmark.limit(0)).collect() == []


def test_leaks_with_many_edits(spark, documents):
    # Made-up items; every fifth, sixth or seventh word of a copy is another one.
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdefghij", k=6))
    items = [[word() for _ in range(40)] for _ in range(9)]
    copies = [[word() if i % (5 + n % 3) == n % 5 else w for i, w in enumerate(item)] for n, item in enumerate(items)]
    texts = [" ".join([word() for _ in range(100)] + copy) for copy in copies]
    benchmark = spark.createDataFrame([(n, " ".join(w)) for n, w in enumerate(items)], "item_id long, text string")
    for docs in (documents(texts), documents(texts + [" ".join(w) for w in items])):
        found = decontamination.contaminated(docs, benchmark).where(F.col("doc_id") < len(items)).collect()
        assert {(r.doc_id, r.item_id) for r in found} == {(n, n) for n in range(len(items))}
        assert all(0.6 <= r.similarity < 0.9 for r in found)
