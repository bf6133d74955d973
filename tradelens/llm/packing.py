"""Best-fit packing of token sequences, planned on a histogram of lengths.

Training reads sequences of a fixed number of tokens. Documents are laid into
them whole where they fit; only longer ones are cut. The plan is made from the
number of pieces of each length, so its size depends on the sequence length and
not on the corpus: best fit places all pieces of one length at a time, longest
first, into the fullest sequences that still have room. Pieces then take the
planned places by their rank among the pieces of their length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.llm.storage import stored
from tradelens.llm.tokens import encoder, slices

SEQUENCE_TOKENS = 2048
RANK_GROUP_ROWS = 100_000
RANK_BITS = 48  # of a 64-bit key; the length has the bits above


def token_pieces(docs: DataFrame, tokenizer: str, sequence_tokens: int = SEQUENCE_TOKENS,
                 end_id: int = 0) -> DataFrame:
    """Tokenize ``text`` and cut each document into pieces of ``sequence_tokens``.

    Returns (doc_id, piece, start, length, ids): ``ids`` are little-endian
    unsigned 32-bit integers, the last piece ends with ``end_id``. A null or
    empty text is one piece that holds only the end id. Other columns are not
    read; repeated rows give repeated pieces.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                        ("length", pa.int64()), ("ids", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], "<u4").tobytes()
        for batch in slices(batches, "text"):
            ids, bounds = encoder(tokenizer).encode(batch.column("text"))
            count = np.diff(bounds) + 1
            pieces = -(-count // sequence_tokens)
            row = np.repeat(np.arange(len(count)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * sequence_tokens
            length = np.minimum(count[row] - start, sequence_tokens)
            last = start + length == count[row]
            begin = bounds[row] + start
            data = [ids[a:b].tobytes() + (end if z else b"")
                    for a, b, z in zip(begin, begin + length - last, last)]
            yield pa.record_batch([batch.column("doc_id").take(pa.array(row)),
                                   pa.array(piece, pa.int32()), pa.array(start), pa.array(length),
                                   pa.array(data, pa.binary())], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary")


def plan(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Best fit over counts: where the pieces of each length go.

    Each row places the pieces of ``length`` with ranks from ``first_rank`` on,
    ``per_sequence`` side by side from ``at`` on in each of the sequences from
    ``sequence`` on. There are few rows: a sequence holds at most about
    sqrt(2 * capacity) different lengths, and each length splits at most one
    run of equal sequences in three.
    """
    open_runs: list[tuple[int, int, int]] = []  # (free tokens, first sequence, sequences), sorted
    rows, made = [], 0
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            fullest = bisect_left(open_runs, (length,))
            if fullest == len(open_runs):
                free, first, n = capacity, made, -(-left // (capacity // length))
                made += n
            else:
                free, first, n = open_runs.pop(fullest)
            fits = free // length
            full = min(n, left // fits)
            rest = left - full * fits if full < n else 0
            at = first
            for sequences, each in ((full, fits), (1 if rest else 0, rest)):
                if not sequences:
                    continue
                rows.append((length, rank, each, at, capacity - free))
                rank, left, at = rank + sequences * each, left - sequences * each, at + sequences
                insort(open_runs, (free - each * length, at - sequences, sequences))
            if at < first + n:
                insort(open_runs, (free, at, first + n - at))
    return pd.DataFrame(rows, columns=["length", "first_rank", "per_sequence", "sequence", "at"])


def ranked(pieces: DataFrame, group_rows: int = RANK_GROUP_ROWS) -> DataFrame:
    """Number the pieces of each length from 0, however many share a length.

    A hash of (doc_id, piece) deals the pieces into groups of about
    ``group_rows`` at most. Groups are numbered apart, then shifted by the
    sizes of the groups before them.
    """
    groups = -(-pieces.count() // group_rows) or 1
    dealt = pieces.withColumn("deal", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("deal").rowsBetween(Window.unboundedPreceding, -1)
    shifts = dealt.groupBy("length", "deal").count().select(
        "length", "deal", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("shift"))
    in_group = Window.partitionBy("length", "deal").orderBy("doc_id", "piece")
    return (dealt.withColumn("rank", F.row_number().over(in_group) - 1)
            .join(shifts, ["length", "deal"])
            .withColumn("rank", F.col("rank") + F.col("shift")).drop("deal", "shift"))


def pack(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset`` in that sequence.

    ``pieces`` has doc_id, piece and a length from 1 to ``sequence_tokens``;
    its other columns are kept. Pieces fill each sequence from 0 without gaps.
    No pieces give an empty result. The rows are read several times, so pass a
    stored table.
    """
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    runs = plan(counts, sequence_tokens).sort_values(["length", "first_rank"])
    length, first, each, sequence, at = (runs[c].to_numpy(np.int64) for c in runs)
    key = length << RANK_BITS | first

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            size, rank = batch["length"].to_numpy(np.int64), batch["rank"].to_numpy(np.int64)
            run = np.searchsorted(key, size << RANK_BITS | rank, "right") - 1
            nth = rank - first[run]
            yield batch.drop(columns="rank").assign(
                sequence_id=sequence[run] + nth // each[run],
                offset=at[run] + nth % each[run] * size)

    rows = ranked(pieces)
    return rows.mapInPandas(place, rows.drop("rank").schema.add("sequence_id", "long").add("offset", "long"))


def pack_documents(docs: DataFrame, tokenizer: str,
                   sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize whole documents and pack them into as few sequences as best fit finds.

    Returns per piece doc_id, piece, start, length, ids_crc32, sequence_id and
    offset. The checksum of the piece's ids stands for the ids, which
    :func:`token_pieces` returns, so that they are not moved about to be ranked.
    """
    pieces = token_pieces(docs, tokenizer, sequence_tokens)
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(stored(pieces, "token-pieces"), sequence_tokens).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
