"""Token ids of a corpus in a compact binary table, written and read in order.

Ids are replaced by their frequency rank, so that common ones are small, and a
rank takes one to four whole bytes. How many is kept apart from them, in
control bytes of two bits a token, so numpy decodes a column of texts at once
with a table of the 256 control bytes instead of testing every byte.

The table is stored as Parquet, one row per document in ascending ``doc_id``:
``doc_id``, ``n_tokens``, ``control``, ``data``, and the document's place:
``part`` counts the sorted parts, ``start`` the tokens before it in its part.
Beside it lies ``ranks``, the id of each rank.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.storage import stored
from tradelens.llm.tokens import encoder, slices

END_ID = 2
# How many bytes each of the four tokens of a control byte takes.
_BYTES = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def pack_ranks(ranks: np.ndarray, bounds: np.ndarray) -> tuple[list[bytes], list[bytes]]:
    """Control bytes and data bytes of each text; text i has ranks[bounds[i]:bounds[i + 1]]."""
    ranks = ranks.astype("<u4")
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    data_ends = np.concatenate([[0], np.cumsum(extra + 1, dtype=np.int64)])[bounds]
    n = np.diff(bounds)
    control_ends = np.concatenate([[0], np.cumsum(-(-n // 4))])
    fours = np.zeros(control_ends[-1] * 4, np.uint8)
    fours[np.arange(len(ranks)) + np.repeat(control_ends[:-1] * 4 - bounds[:-1], n)] = extra
    control = fours.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    return ([control[a:b].tobytes() for a, b in zip(control_ends, control_ends[1:])],
            [data[a:b].tobytes() for a, b in zip(data_ends, data_ends[1:])])


def unpack_ranks(control: bytes, data: bytes, n: np.ndarray) -> np.ndarray:
    """Ranks of texts with ``n`` tokens each, from their bytes in a row."""
    n = np.asarray(n, np.int64)
    padded = -(-n // 4) * 4
    size = _BYTES[np.frombuffer(control, np.uint8)].ravel()
    size = size[np.arange(n.sum()) + np.repeat(np.cumsum(padded) - padded - (np.cumsum(n) - n), n)]
    begin = np.cumsum(size) - size
    raw = np.frombuffer(data + b"\0\0\0", np.uint8)
    ranks = raw[begin].astype(np.uint32)
    for more in (1, 2, 3):
        longer = np.flatnonzero(size > more)
        ranks[longer] |= raw[begin[longer] + more].astype(np.uint32) << np.uint32(8 * more)
    return ranks


def _narrow(vocabulary: int) -> str:
    """The smallest of the two- and four-byte integers that hold all ids."""
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def tokenized(docs: DataFrame, tokenizer: str, vocabulary: int, end_id: int = END_ID) -> DataFrame:
    """(doc_id, ids, counts) of whole texts, each ended with ``end_id``; null counts as empty.

    The first row of every few megabytes of text has the counts of all ids in
    them: pairs of an id and how often it occurs. The others have null.
    """

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = _narrow(vocabulary)
        end = np.array([end_id], kind).tobytes()
        for batch in slices(batches, "text"):
            ids, bounds = encoder(tokenizer).encode(batch.column("text"))
            total = np.bincount(ids, minlength=vocabulary)
            total[end_id] += batch.num_rows
            used = np.flatnonzero(total)
            ids = ids.astype(kind)
            each = [ids[a:b].tobytes() + end for a, b in zip(bounds, bounds[1:])]
            counts = [np.stack([used, total[used]], axis=1).tobytes()] + [None] * (batch.num_rows - 1)
            yield pa.record_batch([batch.column("doc_id"), pa.array(each, pa.binary()), pa.array(counts, pa.binary())],
                                  names=["doc_id", "ids", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokenize, "doc_id long, ids binary, counts binary")


def ids_by_frequency(tokens: DataFrame, vocabulary: int) -> np.ndarray:
    """Token ids in ``tokens.counts``, most frequent first; ids that never occur come last."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vocabulary, np.int64)
        for batch in batches:
            for counts in batch.column("counts").to_pylist():
                ids, n = np.frombuffer(counts, np.int64).reshape(-1, 2).T
                total[ids] += n
        ids = np.flatnonzero(total)
        yield pa.record_batch({"id": pa.array(ids), "n": pa.array(total[ids])})

    rows = (tokens.where("counts IS NOT NULL").select("counts").mapInArrow(add_up, "id long, n long")
            .groupBy("id").agg(F.sum("n").alias("n")).toPandas())
    used = rows.sort_values(["n", "id"], ascending=[False, True])["id"].to_numpy(np.int64)
    return np.concatenate([used, np.setdiff1d(np.arange(vocabulary), used)])


def range_cuts(ids: DataFrame) -> np.ndarray:
    """Values of doc_id that cut the rows into about as many even ranges as shuffles have partitions."""
    parts = int(ids.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = ids.select(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)] or [0.5], 10_000)).first()[0]
    return np.unique(np.array(cuts or [0], np.int64))


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end_id: int = END_ID) -> None:
    """Tokenize whole texts, end each with ``end_id`` and store them below ``path``.

    A null or empty text is stored as its end id alone. Columns other than
    doc_id and text are not read; repeated rows are stored as often as they occur.
    """
    vocabulary = max(encoder(tokenizer).vocabulary, end_id + 1)
    tokens = stored(tokenized(docs, tokenizer, vocabulary, end_id), "token-ids", compression="zstd")
    ids_of_rank = ids_by_frequency(tokens, vocabulary)
    rank_of, cuts, kind = np.argsort(ids_of_rank).astype("<u4"), range_cuts(tokens), np.dtype(_narrow(vocabulary))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "ids"):
            ids = np.frombuffer(b"".join(batch.column("ids").to_pylist()), kind)
            n = pc.binary_length(batch.column("ids")).to_numpy().astype(np.int64) // kind.itemsize
            control, data = pack_ranks(rank_of[ids], np.concatenate([[0], np.cumsum(n)]))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_tokens": pa.array(n),
                "control": pa.array(control, pa.binary()), "data": pa.array(data, pa.binary()),
                "range": pa.array(np.searchsorted(cuts, batch.column("doc_id").to_numpy()).astype(np.int32))})

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            n = batch.column("n_tokens").to_numpy()
            ends = before + np.cumsum(n)
            before = ends[-1] if len(n) else before
            yield (batch.append_column("part", pa.array(np.full(len(n), part, np.int32)))
                   .append_column("start", pa.array(ends - n)))

    columns = "doc_id long, n_tokens long, control binary, data binary"
    coded = tokens.select("doc_id", "ids").mapInArrow(encode, f"{columns}, range int")
    (coded.repartitionById(len(cuts) + 1, "range").drop("range").sortWithinPartitions("doc_id")
     .mapInArrow(number, f"{columns}, part int, start long")
     .write.option("compression", "none").parquet(f"{path}/tokens"))
    spark = docs.sparkSession
    spark.createDataFrame([(ids_of_rank.astype("<u4").tobytes(),)], "ids binary").write.parquet(f"{path}/ranks")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored table back: (doc_id, start, n_tokens, ids).

    ``ids`` holds little-endian unsigned 32-bit integers, ``start`` the number
    of ids of all documents before this one.
    """
    table = spark.read.parquet(f"{path}/tokens")
    ids_of_rank = np.frombuffer(spark.read.parquet(f"{path}/ranks").first()["ids"], "<u4")
    parts = table.groupBy("part").agg(F.sum("n_tokens").alias("n")).toPandas().sort_values("part")
    before = np.zeros(int(parts["part"].max() if len(parts) else 0) + 1, np.int64)
    before[parts["part"]] = np.cumsum(parts["n"]) - parts["n"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "data"):
            n = batch.column("n_tokens").to_numpy()
            ranks = unpack_ranks(*(b"".join(batch.column(c).to_pylist()) for c in ("control", "data")), n)
            ids, ends = ids_of_rank[ranks].tobytes(), np.cumsum(n) * 4
            start = before[batch.column("part").to_numpy()] + batch.column("start").to_numpy()
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "start": pa.array(start), "n_tokens": pa.array(n),
                "ids": pa.array([ids[a:b] for a, b in zip(ends - n * 4, ends)], pa.binary())})

    return table.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")
