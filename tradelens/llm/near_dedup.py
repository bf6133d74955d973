"""Near duplicates by SimHash fingerprints, found with multi-index hashing.

Two fingerprints of 64 bits that differ in at most three have a 32-bit half
that differs in at most one. Each distinct fingerprint is stored under both of
its halves and looked up under every value within one bit of each half; full
distances are then checked. A half has four billion values, so lists stay
short where shorter segments would fill up with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.storage import stored

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit integer; 0 if it has no words.

    Words are separated by ASCII white space and A-Z count as a-z. A bit is set
    if more than half of the shingles' XXH64 values have it set.
    """
    from xxhash import xxh64_intdigest

    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, runs), repeat(HASH_SEED)), np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) for every document; a null text counts as empty."""

    @F.pandas_udf("long")
    def simhash(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, shingle_words) for t in batch], dtype="int64")

    return docs.select(F.col("doc_id").cast("long"),
                       simhash(F.col("text").cast("binary")).alias("fingerprint"))


def links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b), a < b, of different fingerprints within ``max_bits`` <= 3.

    ``distinct`` has one row per fingerprint, so copies add no pairs.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("halves within one bit find fingerprints that differ in up to 3 bits")
    fp = F.col("fingerprint")
    halves = F.array(F.struct(F.lit(0).alias("half"), F.shiftrightunsigned(fp, 32).alias("value")),
                     F.struct(F.lit(1).alias("half"), fp.bitwiseAND(0xFFFFFFFF).alias("value")))
    stored_under = distinct.select(fp.alias("b"), F.explode(halves).alias("at")).select("b", "at.*")
    flips = F.array(F.lit(0), *[F.lit(1 << i) for i in range(32)]).cast("array<long>")
    # Only set bits are flipped: of two values one bit apart, one leads to the other.
    looked_up = (stored_under.withColumnRenamed("b", "a").withColumn("flip", F.explode(flips))
                 .where(F.col("value").bitwiseAND(F.col("flip")) == F.col("flip"))
                 .select("a", "half", "flip", F.col("value").bitwiseXOR(F.col("flip")).alias("value")))
    return (looked_up.join(stored_under, ["half", "value"])
            .where(((F.col("flip") > 0) | (F.col("a") < F.col("b")))
                   & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def components(edges: DataFrame) -> DataFrame:
    """(node, root): the smallest node that each node of ``edges`` (a, b) reaches.

    Rounds of two steps: every node's larger neighbours, then its smaller ones,
    are linked to the smallest neighbour. The graph turns into stars in a
    logarithmic number of rounds, and no node gathers its neighbours in memory.
    """
    def smallest(pairs: DataFrame) -> DataFrame:
        near = pairs.groupBy("a").agg(F.min("b").alias("low"))
        return pairs.join(near.withColumn("low", F.least("a", "low")), "a")

    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        near = smallest(large.distinct())
        small = near.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            near.select("a", F.col("low").alias("b"))).where("a <> b").distinct()
        edges = stored(small, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    ``component_id`` is the smallest doc_id that a chain of links reaches, the
    document itself included. Documents without words share fingerprint 0.
    Only doc_id and text are read; an empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct")
    first = distinct.select(F.col("fingerprint"), "first")
    pairs = links(distinct, max_bits)
    for end in ("a", "b"):
        pairs = (pairs.join(first.withColumnRenamed("fingerprint", end), end)
                 .drop(end).withColumnRenamed("first", end))
    roots = components(pairs)
    groups = distinct.join(roots, distinct["first"] == roots["node"], "left").select(
        "fingerprint", F.coalesce("root", "first").alias("component_id"))
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                  max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without near duplicates: of each group, the smallest doc_id stays."""
    found = near_duplicates(docs, shingle_words, max_bits)
    extra = found.where("doc_id <> component_id").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti")
