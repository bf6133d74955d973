"""Text quality from document statistics, learned with boosted trees.

Spark ML bins the statistics of labelled documents and grows the trees on the
histograms. The trees are then flattened into arrays: all documents of a batch
step down all trees together, one numpy look-up per level.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.storage import new_folder, stored
from tradelens.llm.tokens import slices

TREES, DEPTH, BINS, STEP = 20, 4, 64, 0.3
TRAINING_ROWS = 20_000  # about so many labelled documents are learned from
THRESHOLD = 0.5

_BYTE = np.arange(256)
_CLASSES = np.stack([
    (_BYTE >= 65) & (_BYTE <= 90), (_BYTE >= 97) & (_BYTE <= 122), (_BYTE >= 48) & (_BYTE <= 57),
    np.isin(_BYTE, list(b" \t")), _BYTE == 10, np.isin(_BYTE, list(b".,;:'\"-")),
    np.isin(_BYTE, list(b"!?")), np.isin(_BYTE, list(b"#$%&*+/<=>@[\\]^_`{|}~()")), _BYTE >= 128,
]).astype(np.float64)


def statistics(text: bytes | None) -> list[float]:
    """Length, kinds of characters, entropy and repetition of a UTF-8 text."""
    text = text or b""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    size, words, lines = max(len(text), 1), text.split(), text.split(b"\n")
    share = counts[counts > 0] / size
    of_word, total = Counter(words), max(len(words), 1)
    kinds = _CLASSES @ counts / size
    return [np.log1p(len(text)), *kinds, kinds[0] / max(kinds[0] + kinds[1], 1e-9),
            float(-(share * np.log(share)).sum()), np.log1p(len(words)), sum(map(len, words)) / total,
            len(of_word) / total, max(of_word.values(), default=0) / total,
            len(set(lines)) / len(lines), len(text) / len(lines), float(max(map(len, words), default=0))]


def with_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, statistics) of every whole text; a null text counts as empty."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = [statistics(t) for t in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array(rows, pa.list_(pa.float64()))],
                                  names=["doc_id", "statistics"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        measure, "doc_id long, statistics array<double>")


class Trees:
    """Boosted trees as arrays of nodes; leaves lead to themselves."""

    def __init__(self, roots, feature, threshold, left, right, value):
        self.roots, self.feature, self.threshold = roots, feature, threshold
        self.left, self.right, self.value = left, right, value

    @classmethod
    def constant(cls, margin: float) -> Trees:
        zero = np.zeros(1, np.int64)
        return cls(zero, zero, np.zeros(1), zero, zero, np.array([margin]))

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        row = np.arange(len(statistics))[:, None]
        node = np.broadcast_to(self.roots, (len(statistics), len(self.roots)))
        for _ in range(DEPTH):
            lower = statistics[row, self.feature[node]] <= self.threshold[node]
            node = np.where(lower, self.left[node], self.right[node])
        return 1 / (1 + np.exp(-2 * self.value[node].sum(axis=1)))


def fit(measured: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> Trees:
    """Learn ``label`` (0 or 1) by doc_id from the statistics in ``measured``.

    About ``training_rows`` labelled documents are used, chosen by a hash of
    doc_id; rows without a label are left out. Without labels every text scores
    0.5, and if all labels are equal every text gets that label.
    """
    labels = labels.where("label IN (0, 1)").select(F.col("doc_id").cast("long"), F.col("label").cast("double"))
    rows = labels.count()
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1e6 * training_rows / max(rows, 1))
    sample = stored(measured.join(chosen, "doc_id").select(
        array_to_vector("statistics").alias("features"), "label").coalesce(4), "labelled")
    kinds = [row["label"] for row in sample.select("label").distinct().collect()]
    if len(kinds) < 2:
        return Trees.constant(2 * kinds[0] - 1 if kinds else 0.0)
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, maxBins=BINS, stepSize=STEP, seed=1).fit(sample)
    path = new_folder(sample.sparkSession, "quality-trees")
    model.save(path)
    nodes = (sample.sparkSession.read.parquet(f"{path}/data")
             .select("treeID", "nodeData.*").select(
                 "treeID", "id", "leftChild", "rightChild", "prediction", "split.featureIndex",
                 F.get("split.leftCategoriesOrThreshold", F.lit(0)).alias("threshold"))
             .toPandas().sort_values(["treeID", "id"], ignore_index=True))
    root = nodes.index[nodes["id"] == 0].to_numpy()
    first, own = root[nodes["treeID"]], np.arange(len(nodes))
    leaf = (nodes["leftChild"] < 0).to_numpy()
    return Trees(root, np.where(leaf, 0, nodes["featureIndex"]), nodes["threshold"].fillna(0.0).to_numpy(),
                 np.where(leaf, own, first + nodes["leftChild"]), np.where(leaf, own, first + nodes["rightChild"]),
                 nodes["prediction"].to_numpy() * np.array(model.treeWeights)[nodes["treeID"]])


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score, predicted) for every document.

    ``labels`` has doc_id and a label of 0 or 1 for some documents; ``score``
    is the probability of label 1 and ``predicted`` whether it reaches 0.5.
    Scores depend on the text alone. Only doc_id and text are read.
    """
    measured = stored(with_statistics(docs), "statistics")
    trees = fit(measured, labels)

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(trees.score(np.stack(rows)) if len(rows) else [], dtype="float64")

    return measured.select("doc_id", score("statistics").alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))
