"""Hard negatives for contrastive training, from exact scores of whole vectors.

An anchor's positives are the vectors of its own label that score best with it.
Its hard negatives have another label and score almost as well: at most the
positive's score, and at least a given share of it.

Scores are integer inner products by the method of the Four Russians. For each
eight components of an anchor a table holds the sums of all 256 subsets. The
same bit of eight components of a candidate is one byte, so one look-up adds up
that bit of all eight; doubling the sum between bits gives the full product.

Anchors and candidates meet in blocks of bounded size, and each block hands on
only the best few of every anchor.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.llm.storage import stored

SCALE = 256
POSITIVES = NEGATIVES = 5
LEAST_PERCENT = 80  # of the positive's score
ANCHOR_BLOCK, VECTOR_BLOCK = 4_096, 16_384
TABLE_ANCHORS = 64  # whose tables fit a processor's cache together

_SUBSETS = np.arange(256)[:, None] >> np.arange(8) & 1


def whole_numbers(vectors: DataFrame, vector: str = "embedding", scale: int = SCALE) -> DataFrame:
    """(vec_id, label, values): components times ``scale``, rounded down.

    Rows without an id or a label, and those whose vector is null or has a null
    or non-finite component, are left out. Of rows with the same vec_id the
    smallest stays. Other columns are not read.
    """
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    values = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
            .select(F.col("vec_id").cast("long"), F.struct(F.col("label"), values.alias("values")).alias("row"))
            .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"))


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Bytes [bit, vector, group]: the same bit of each eight components, highest bit first.

    Negative values are in two's complement: their highest bit counts negatively.
    """
    bits = max(int(values.max(initial=0)).bit_length(), int(-values.min(initial=0) - 1).bit_length()) + 1
    return np.stack([np.packbits(values >> i & 1, axis=1, bitorder="little") for i in reversed(range(bits))])


def scores(anchors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products [anchor, vector] of whole-number anchors with vectors given as bit planes."""
    bits, n, groups = planes.shape
    anchors = np.pad(anchors, ((0, 0), (0, groups * 8 - anchors.shape[1])))
    largest = int(np.abs(anchors).sum(axis=1).max(initial=0)) << bits
    if largest >= 1 << 62:
        raise ValueError("scores of these vectors don't fit 64 bits")
    kind = np.int32 if largest < 1 << 31 else np.int64
    found = np.empty((len(anchors), n), kind)
    for first in range(0, len(anchors), TABLE_ANCHORS):
        some = anchors[first:first + TABLE_ANCHORS].reshape(-1, groups, 8)
        tables = np.einsum("sk,agk->gsa", _SUBSETS, some).astype(kind)
        total = np.zeros((n, len(some)), kind)
        for i, plane in enumerate(planes):
            total += total
            for table, byte in zip(tables, plane.T):
                total += table[byte] if i else -table[byte]
        found[first:first + TABLE_ANCHORS] = total.T
    return found


def _matrix(rows: pd.Series) -> np.ndarray:
    """The rows as one matrix; shorter vectors end in zeros."""
    rows = [np.asarray(x, np.int64) for x in rows]
    matrix = np.zeros((len(rows), -(-max(map(len, rows), default=0) // 8) * 8 or 8), np.int64)
    for row, x in zip(matrix, rows):
        row[:len(x)] = x
    return matrix


def _scored(anchors: pd.DataFrame, vectors: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray]:
    """``vectors`` by vec_id, and each anchor's scores with them."""
    vectors = vectors.sort_values("vec_id", ignore_index=True)
    left, right = _matrix(anchors["values"]), _matrix(vectors["values"])
    width = max(left.shape[1], right.shape[1])
    left, right = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (left, right))
    return vectors, scores(left, bit_planes(right))


def best_positives(anchors: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best other vectors of every anchor; ties go to the smaller vec_id."""
    vectors, score = _scored(anchors, vectors)
    ids, rows = vectors["vec_id"].to_numpy(), []
    for anchor, own in zip(anchors["vec_id"], score):
        # The k-th score first; only what reaches it is put in order.
        near = np.flatnonzero(own >= np.partition(own, -k - 1)[-k - 1]) if len(own) > k + 1 else np.arange(len(own))
        near = near[ids[near] != anchor]
        near = near[np.argsort(-own[near].astype(np.int64), kind="stable")][:k]
        rows.append(pd.DataFrame({"anchor_id": anchor, "vec_id": ids[near], "score": own[near]}))
    return pd.concat(rows)


def best_negatives(anchors: pd.DataFrame, vectors: pd.DataFrame, k: int, least_percent: int) -> pd.DataFrame:
    """For every anchor's positive the ``k`` best vectors of other labels in its range of scores."""
    vectors, score = _scored(anchors, vectors)
    ids, labels, rows = vectors["vec_id"].to_numpy(), vectors["label"].to_numpy(), []
    for anchor, label, positives, own in zip(anchors["vec_id"], anchors["label"], anchors["positives"], score):
        own = own.astype(np.int64)
        wanted = [(p["vec_id"], p["score"]) for p in positives]
        low, high = min(s for _, s in wanted), max(s for _, s in wanted)
        near = np.flatnonzero((100 * own >= least_percent * low) & (own <= high) & (labels != label))
        near = near[np.argsort(-own[near], kind="stable")]
        falling = -own[near]
        for positive, most in wanted:
            begin = np.searchsorted(falling, -most)
            some = near[begin:begin + k]
            some = some[100 * own[some] >= least_percent * most]
            rows += [(anchor, positive, most, ids[i], own[i]) for i in some]
    return pd.DataFrame(rows, columns=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])


def _in_blocks(anchors: DataFrame, vectors: DataFrame, by: list[str], anchor_block: int, vector_block: int):
    """Every block of anchors beside every block of vectors, within equal columns ``by``."""
    blocks = [max(-(-df.count() // size), 1) for df, size in ((anchors, anchor_block), (vectors, vector_block))]

    def own(i: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(blocks[i])).cast("int")

    def every(i: int):
        return F.explode(F.sequence(F.lit(0), F.lit(blocks[i] - 1)))

    left = anchors.withColumn("a", own(0)).withColumn("v", every(1))
    right = vectors.withColumn("v", own(1)).withColumn("a", every(0))
    return left.groupBy("a", "v", *by).cogroup(right.groupBy("a", "v", *by))


def mine(vectors: DataFrame, anchors: DataFrame, vector: str = "embedding", positives: int = POSITIVES,
         negatives: int = NEGATIVES, least_percent: int = LEAST_PERCENT,
         anchor_block: int = ANCHOR_BLOCK, vector_block: int = VECTOR_BLOCK) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has vec_id, label and the vectors; ``anchors`` the vec_id of
    those to mine for. Each anchor gets its ``positives`` best vectors of the
    same label, and each of these its ``negatives`` best ones of other labels
    that score from ``least_percent`` to 100 per cent of it. Fewer are returned
    where there are fewer, none for a negative score. Ties go to the smaller
    vec_id. :func:`whole_numbers` says which rows count.
    """
    def positives_of(key, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame(columns=["anchor_id", "vec_id", "score"])
        return best_positives(left, right, positives) if len(left) and len(right) else empty

    def negatives_of(key, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return best_negatives(left, right if len(left) else right[:0], negatives, least_percent)

    known = stored(whole_numbers(vectors, vector), "whole-vectors")
    asked = stored(known.join(anchors.select(F.col("vec_id").cast("long")).distinct(), "vec_id", "left_semi"), "anchors")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    same = (_in_blocks(asked, known, ["label"], anchor_block, vector_block)
            .applyInPandas(positives_of, "anchor_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives)
            .groupBy("anchor_id").agg(F.collect_list(F.struct("vec_id", "score")).alias("positives")))
    ready = stored(asked.join(same, asked["vec_id"] == same["anchor_id"]).drop("anchor_id"), "anchors-with-positives")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id")
                               .orderBy(F.desc("negative_score"), "negative_id"))
    return (_in_blocks(ready, known, [], anchor_block, vector_block)
            .applyInPandas(negatives_of, "anchor_id long, positive_id long, positive_score long, "
                                         "negative_id long, negative_score long")
            .withColumn("rank", rank).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
