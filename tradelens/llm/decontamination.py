"""Finds training documents that contain items of a test set, edited copies included.

A copied item brings runs of four words with it. Wherever a document has any of
an item's runs, the item is aligned with the words around it (Smith-Waterman),
and the share of the item that the best local alignment recovers is the
similarity. A copy so edited that no four words in a row are left isn't found.

Documents are read once. A bitmap of 16 MB, whatever the size of the test set,
tells in the scan which runs may come from it; an exact join follows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from tradelens.llm.storage import stored
from tradelens.llm.tokens import slices

SEED_WORDS = 4
SIMILARITY = 0.6
MISMATCH = GAP = 0.5  # taken off for each, where a matching word counts 1
MAP_BITS = 27
BUCKET_BITS = 15  # of Spark's bitmap functions
ANCHOR_WORDS = 32  # seeds that put an item's start this near to each other share an alignment

_WORD = re.compile(r"[^\W_]+")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    """Hashes of words, each computed once; starts anew when it has grown large."""

    def __missing__(self, word: str) -> int:
        from xxhash import xxh64_intdigest

        if len(self) > 200_000:
            self.clear()
        value = self[word] = xxh64_intdigest(word)
        return value


@lru_cache(maxsize=1)
def _hashes() -> _WordHashes:
    return _WordHashes()


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash for each run of letters and digits, case ignored."""
    words = _WORD.findall((text or "").lower())
    return np.fromiter(map(_hashes().__getitem__, words), np.uint64, len(words))


def seed_hashes(words: np.ndarray) -> np.ndarray:
    """One hash for each run of SEED_WORDS words."""
    runs = max(len(words) - SEED_WORDS + 1, 0)
    total = np.zeros(runs, np.uint64)
    for i in range(SEED_WORDS):
        total = (total ^ words[i:i + runs]) * _FACTOR
        total ^= total >> np.uint64(29)
    return total


def hashed_items(benchmark: DataFrame) -> DataFrame:
    """(item_id, words, seeds): the hashed words and runs of every item.

    Items with a null text or fewer than four words are left out: so few words
    are no evidence of a copy.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = [word_hashes(t) for t in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("item_id"), *(
                pa.array([x.view(np.int64) for x in rows], pa.list_(pa.int64()))
                for rows in (words, [seed_hashes(w) for w in words]))], names=["item_id", "words", "seeds"])

    schema = benchmark.select("item_id").schema.add("words", ArrayType(LongType())).add("seeds", ArrayType(LongType()))
    return benchmark.select("item_id", "text").mapInArrow(hashed, schema).where(F.size("seeds") > 0)


def _bitmap(items: DataFrame) -> np.ndarray:
    """A bit for the leading MAP_BITS bits of every seed."""
    lead = F.shiftrightunsigned("seed", 64 - MAP_BITS) + 1  # these functions count from 1
    rows = (items.select(F.explode("seeds").alias("seed")).select(lead.alias("lead"))
            .groupBy(F.bitmap_bucket_number("lead").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("lead")).alias("bits")).collect())
    table = np.zeros((1 << MAP_BITS - BUCKET_BITS, 1 << BUCKET_BITS - 3), np.uint8)
    for row in rows:
        table[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return table.ravel()


def documents_with_runs(docs: DataFrame, bitmap: np.ndarray) -> DataFrame:
    """(doc_id, words, found) of the documents with a run that the bitmap knows."""
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in slices(batches, "text"):
            row, words, places, seeds = [], [], [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                hashes = word_hashes(text)
                runs = seed_hashes(hashes)
                lead = runs >> np.uint64(64 - MAP_BITS)
                hit = np.flatnonzero(table[lead >> np.uint64(3)] >> (lead & np.uint64(7)).astype(np.uint8) & 1)
                if len(hit):
                    row.append(i)
                    words.append(hashes.view(np.int64))
                    places.append(hit)
                    seeds.append(runs[hit].view(np.int64))
            lists = (pa.array(x, pa.list_(pa.int64())) for x in (words, places, seeds))
            yield pa.record_batch([batch.column("doc_id").take(pa.array(row, pa.int64())), *lists],
                                  names=["doc_id", "words", "places", "seeds"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, words array<long>, places array<long>, seeds array<long>")


def similarity(items: list[np.ndarray], passages: list[np.ndarray]) -> np.ndarray:
    """Best local alignment of each item with its passage, as a share of the item's words."""
    width = max(map(len, items), default=0)
    length = max(map(len, passages), default=0)
    item, passage = np.zeros((len(items), width), np.int64), np.zeros((len(items), length), np.int64)
    inside = np.zeros(item.shape, bool)
    for i, (a, b) in enumerate(zip(items, passages)):
        item[i, :len(a)], passage[i, :len(b)], inside[i, :len(a)] = a, b, True
    seen = np.arange(length) < np.array([len(p) for p in passages])[:, None] if len(items) else inside
    slope = GAP * np.arange(width + 1)
    before, best = np.zeros((len(items), width + 1)), np.zeros(len(items))
    for j in range(length):
        same = inside & seen[:, j, None] & (item == passage[:, j, None])
        now = np.maximum(before - GAP, 0)
        now[:, 1:] = np.maximum(now[:, 1:], before[:, :-1] + np.where(same, 1, -MISMATCH))
        now = np.maximum.accumulate(now + slope, axis=1) - slope  # words of the item left out
        best = np.maximum(best, now.max(axis=1))
        before = now
    return best / np.maximum([len(a) for a in items], 1)


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, 256):
            part = batch.slice(first, 256)
            rows = [[np.array(x, np.int64) for x in part.column(c).to_pylist()] for c in ("words", "passage")]
            yield pa.record_batch([part.column("doc_id"), part.column("item_id"), pa.array(similarity(*rows))],
                                  names=["doc_id", "item_id", "similarity"])


def contaminated(docs: DataFrame, benchmark: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """(doc_id, item_id, similarity) for each test item that a document contains.

    ``similarity`` is at least ``least`` and 1 for a verbatim copy. Documents
    without test items don't appear; null and empty texts contain none.
    Repeated rows count once.
    """
    items = stored(hashed_items(benchmark), "test-items")
    seen = stored(documents_with_runs(docs, _bitmap(items)), "documents-with-runs")
    hits = seen.select("doc_id", F.explode(F.arrays_zip("places", "seeds")).alias("hit")).select("doc_id", "hit.*")
    of_item = items.select("item_id", F.size("words").alias("length"), F.posexplode("seeds").alias("at", "seeds"))
    start = F.floor((F.col("places") - F.col("at")) / ANCHOR_WORDS) * ANCHOR_WORDS
    places = hits.join(of_item, "seeds").select("doc_id", "item_id", "length", start.alias("start")).distinct()
    first = F.greatest(F.col("start") - F.floor(F.col("length") / 2), F.lit(0)).cast("int")
    around = F.slice("text_words", first + 1, F.col("length") * 2 + ANCHOR_WORDS)
    passages = (places.join(seen.select("doc_id", F.col("words").alias("text_words")), "doc_id")
                .select("doc_id", "item_id", around.alias("passage"))
                .join(items.select("item_id", "words"), "item_id"))
    # No alignment recovers more words than the passage has of the item; common phrases end here.
    there = F.size(F.filter("words", lambda word: F.array_contains("passage", word)))
    schema = places.select("doc_id", "item_id").schema.add("similarity", "double")
    return (passages.where(there / F.size("words") >= least).select("doc_id", "item_id", "words", "passage").mapInArrow(_aligned, schema)
            .groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"))
            .where(F.col("similarity") >= least))
