"""Hard negatives against plain inner products over all vectors."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tradelens.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string, values string"


def expected(rows, anchors, k=5, least=80):
    known = {}
    for vec_id, vector, label, *_ in rows:
        if vec_id is not None and label is not None and vector is not None and all(
                x is not None and math.isfinite(x) for x in vector):
            row = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
            known[vec_id] = min(known.get(vec_id, row), row)
    found = set()
    for anchor in anchors & set(known):
        label, own = known[anchor]
        score = {i: sum(a * b for a, b in zip(own, v)) for i, (_, v) in known.items()}
        order = sorted(known, key=lambda i: (-score[i], i))
        for p in [i for i in order if i != anchor and known[i][0] == label][:k]:
            near = [i for i in order if known[i][0] != label
                    and least * score[p] <= 100 * score[i] <= 100 * score[p]][:k]
            found |= {(anchor, p, rank, n, score[p], score[n]) for rank, n in enumerate(near, 1)}
    return found


def check(spark, rows, anchors, **blocks):
    vectors = spark.createDataFrame(rows, SCHEMA)
    asked = spark.createDataFrame([(i,) for i in anchors], "vec_id long")
    found = [tuple(r) for r in hard_negatives.mine(vectors, asked, **blocks).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(rows, anchors)
    return found


def test_equals_all_products_with_ties_and_odd_rows(spark):
    draw = random.Random(3)
    rows = [(i, [draw.choice([-.4, -.1, 0., .2, .5]) + (c == i % 3) for c in range(6)], i % 4 and i % 3, "x", "y")
            for i in range(240)]
    rows += rows[:9]  # repeated rows
    rows += [(300, None, 1, "", ""), (301, [.1] * 6, None, "", ""), (302, [.1, None, 1., 1., 1., 1.], 1, "", ""),
             (303, [float("nan")] * 6, 1, "", ""), (304, [float("inf")] * 6, 1, "", ""), (305, [], 1, "", ""),
             (306, [9., 9.], 2, "", ""), (7, [1.] * 6, 2, "", "")]
    anchors = set(range(0, 240, 11)) | {7, 300, 303, 305, 306, 999}
    assert check(spark, rows, anchors)
    check(spark, rows, anchors, anchor_block=7, vector_block=40)


def test_empty_tables_and_single_vectors(spark):
    assert check(spark, [], {1}) == []
    assert check(spark, [(1, [1.], 0, "", "")], {1}) == []
    assert check(spark, [(1, [1.], 0, "", ""), (2, [1.], 0, "", ""), (3, [.9], 5, "", "")], {1}) != []


@pytest.mark.parametrize("span", [1, 2, 300, 100_000])
def test_table_scores_are_inner_products(span):
    draw = np.random.default_rng(span)
    left, right = (draw.integers(-span, span, (n, 16)) for n in (70, 33))
    assert (hard_negatives.scores(left, hard_negatives.bit_planes(right)) == left @ right.T).all()


def test_scores_that_do_not_fit_are_refused():
    huge = np.full((1, 8), 1 << 40)
    with pytest.raises(ValueError):
        hard_negatives.scores(huge, hard_negatives.bit_planes(huge))
