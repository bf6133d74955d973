"""Language identification with character models.

Every language gets an interpolated Kneser-Ney model of character 4-grams. A
text belongs to the language whose model gives it the lowest cross-entropy per
character. The models share sorted arrays of hashed n-grams, each with one
log-probability per language, so that one binary search serves all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.llm.storage import stored
from tradelens.llm.tokens import slices

ORDER = 4
DISCOUNT = 0.75
# An n-gram enters the model if it makes up this share of its language's n-grams,
# so a language has 200,000 of each length at most, however large the corpus is.
LEAST_SHARE = 5e-6
REJECT_SIGMAS = 6.0
REJECT_MARGIN = 0.35  # nats per character
UNKNOWN = "und"
SLICE_BYTES = 500_000  # of text in numpy at a time
_EDGE = 1  # stands before a text's first character


@lru_cache(maxsize=1)
def _symbols() -> np.ndarray:
    """For each code point its 16-bit symbol: 0 for all that are no letters."""
    points = np.arange(0x110000, dtype=np.uint32)
    letters = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
    return np.where(letters, np.maximum((points ^ points >> 16 << 7) & 0xFFFF, 2), 0).astype(np.uint64)


def ngrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The 4-grams that end at each character of each text, and each text's first.

    Letters are lower-cased and all between two of them counts as one blank.
    An n-gram is four 16-bit symbols in a 64-bit integer, the last one lowest.
    """
    joined = "\0".join([*(t or "" for t in texts), ""]).lower().encode("utf-32-le", "surrogatepass")
    points = np.frombuffer(joined, np.uint32)
    symbols = _symbols()[points]
    ends = np.flatnonzero(points == 0)
    if len(ends) != len(texts):  # a text holds the separator itself
        return ngrams([(t or "").replace("\0", " ") for t in texts])
    symbols[ends] = _EDGE
    keep = symbols != 0
    keep[1:] |= symbols[:-1] > _EDGE
    text = np.cumsum(points == 0) - (points == 0)
    symbols, text = symbols[keep], text[keep]
    grams, before = symbols.copy(), symbols
    for back in range(1, ORDER):
        before = np.concatenate([[np.uint64(_EDGE)], before[:-1]])
        inside = np.concatenate([np.full(back, -1), text[:-back]]) == text if len(text) >= back else text < 0
        grams |= np.where(inside, before, np.uint64(_EDGE)) << np.uint64(16 * back)
    real = symbols != _EDGE
    return grams[real], np.searchsorted(text[real], np.arange(len(texts) + 1))


def count_ngrams(docs: DataFrame) -> DataFrame:
    """(lang, gram, n) over whole texts; rows without a language or text add nothing."""

    def merged(grams: list, counts: list) -> tuple[np.ndarray, np.ndarray]:
        keys, place = np.unique(np.concatenate(grams), return_inverse=True)
        return keys, np.bincount(place, np.concatenate(counts), len(keys)).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in slices(batches, "text", SLICE_BYTES):
            langs, texts = np.array(batch.column("lang").to_pylist()), batch.column("text").to_pylist()
            for lang in np.unique(langs):
                keys, n = np.unique(ngrams([texts[i] for i in np.flatnonzero(langs == lang)])[0],
                                    return_counts=True)
                if lang in totals:
                    keys, n = merged([totals[lang][0], keys], [totals[lang][1], n])
                totals[lang] = keys, n
        for lang, (keys, n) in totals.items():
            yield pa.record_batch({"lang": pa.array([lang] * len(keys), pa.string()),
                                   "gram": pa.array(keys.view(np.int64)), "n": pa.array(n)})

    rows = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    return (rows.mapInArrow(count, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))


def count_orders(docs: DataFrame) -> DataFrame:
    """(lang, gram, n, length, of_context): Kneser-Ney counts of all n-grams of 1 to 4 characters.

    A 4-gram counts its occurrences, a shorter one the different characters
    that stand before it. ``of_context`` adds up all n-grams that differ only
    in the last character.
    """
    counts = stored(count_ngrams(docs), "ngrams")
    orders = [counts.withColumn("length", F.lit(ORDER))]
    for length in range(ORDER - 1, 0, -1):
        short = F.col("gram").bitwiseAND(F.lit((1 << 16 * length) - 1)).alias("gram")
        counts = stored(counts.groupBy("lang", short).agg(F.count(F.lit(1)).alias("n")), f"ngrams-{length}")
        orders.append(counts.withColumn("length", F.lit(length)))
    context = Window.partitionBy("lang", "length", F.shiftrightunsigned("gram", 16))
    return reduce(DataFrame.unionByName, orders).withColumn("of_context", F.sum("n").over(context))


def _lookup(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in the sorted ``keys``, and which of them are there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class CharacterModels:
    """Interpolated Kneser-Ney models of several languages over shared n-grams."""

    def __init__(self, counts: pd.DataFrame):
        """``counts`` is what :func:`count_orders` returns, or the part of it to keep."""
        self.languages = sorted(counts["lang"].unique())
        column = counts["lang"].map({lang: j for j, lang in enumerate(self.languages)}).to_numpy()
        gram, length = counts["gram"].to_numpy(np.int64).view(np.uint64), counts["length"].to_numpy()
        # Each n-gram gives some of its count to the shorter ones; so does all that was not kept.
        share = (counts["n"] - DISCOUNT).to_numpy(np.float64) / counts["of_context"].to_numpy(np.float64)
        self.floor = np.full(len(self.languages), 1 / (len(np.unique(gram[length == 1])) + 1))
        self.keys, self.prob, self.contexts, self.backoff = [], [], [], []
        for k in range(ORDER):
            rows = length == k + 1
            keys, at = np.unique(gram[rows], return_inverse=True)
            contexts, context = np.unique(keys >> np.uint64(16), return_inverse=True)
            own = np.zeros((len(keys), len(self.languages)))
            own[at, column[rows]] = share[rows]
            backoff = 1 - np.stack([np.bincount(context, part, len(contexts)) for part in own.T], axis=1)
            shorter = self._prob(keys & np.uint64((1 << 16 * k) - 1), k - 1) if k else self.floor
            self.keys.append(keys)
            self.contexts.append(contexts)
            self.backoff.append(backoff)
            self.prob.append(own + backoff[context] * shorter)
        self.mean, self.sigma = np.zeros(len(self.languages)), np.ones(len(self.languages))
        for j in range(len(self.languages)):
            rows = (length == ORDER) & (column == j)
            n = counts["n"].to_numpy(np.float64)[rows]
            if not len(n):  # no 4-gram is frequent enough to tell what is usual
                continue
            cost = -np.log(self.prob[-1][np.searchsorted(self.keys[-1], gram[rows]), j])
            self.mean[j] = np.average(cost, weights=n)
            self.sigma[j] = np.sqrt(np.average((cost - self.mean[j]) ** 2, weights=n))
        self.cost = -np.log(self.prob[-1])

    def _prob(self, grams: np.ndarray, k: int) -> np.ndarray:
        """Probability of each n-gram's last symbol under every language, from order k + 1 down."""
        if k < 0:
            return np.broadcast_to(self.floor, (len(grams), len(self.languages)))
        at, found = _lookup(self.keys[k], grams)
        prob = self.prob[k][at]
        missing = np.flatnonzero(~found)
        if len(missing):
            rest = grams[missing]
            context, known = _lookup(self.contexts[k], rest >> np.uint64(16))
            weight = np.where(known[:, None], self.backoff[k][context], 1.0)
            prob[missing] = weight * self._prob(rest & np.uint64((1 << 16 * k) - 1), k - 1)
        return prob

    def cross_entropy(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Nats per character under every language, and the characters counted."""
        grams, first = ngrams(texts)
        at, found = _lookup(self.keys[-1], grams)
        cost = self.cost[at]
        missing = np.flatnonzero(~found)
        cost[missing] = -np.log(self._prob(grams[missing], ORDER - 1))
        sums = np.concatenate([np.zeros((1, len(self.languages))), np.cumsum(cost, axis=0)])[first]
        n = np.diff(first)
        return np.diff(sums, axis=0) / np.maximum(n, 1)[:, None], n


def fit(docs: DataFrame, least_share: float = LEAST_SHARE) -> CharacterModels | None:
    """Learn one model per ``lang`` from whole texts; None if no row has both.

    All counts are taken over all rows. Only then are n-grams left out that are
    below ``least_share`` of their language's n-grams of that length; their part
    of the probability goes to the shorter n-grams inside them.
    """
    counts = count_orders(docs)
    totals = counts.groupBy("lang", "length").agg(F.sum("n").alias("total"))
    enough = (F.col("length") == 1) | (F.col("n") >= F.col("total") * least_share)
    found = counts.join(totals, ["lang", "length"]).where(enough).drop("total").toPandas()
    return CharacterModels(found) if len(found) else None


def identify(docs: DataFrame, models: CharacterModels | None,
             keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every row with lang_pred, score and rejected.

    ``lang_pred`` is ``und`` if a text is null or has no letter, or if there
    are no models. ``score`` is the winner's share when each language counts
    with its likelihood over the square root of the characters. ``rejected``
    marks texts that fit their best language much worse than its own training
    text of that length: another language, or no language at all.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = shared.value
        for batch in slices(batches, "text", SLICE_BYTES):
            texts = batch.column("text").to_pylist()
            letters = np.array([any(map(str.isalpha, t or "")) for t in texts]) & (learned is not None)
            lang, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            rejected = np.ones(len(texts), bool)
            if letters.any():
                cost, n = learned.cross_entropy(texts)
                best = cost.argmin(axis=1)
                least = cost.min(axis=1)
                share = 1 / np.exp((least[:, None] - cost) * np.sqrt(n)[:, None]).sum(axis=1)
                spread = REJECT_SIGMAS * learned.sigma[best] / np.sqrt(np.maximum(n, 1))
                lang[letters] = np.array(learned.languages, object)[best[letters]]
                score[letters] = share[letters]
                rejected = ~letters | (least > learned.mean[best] + np.maximum(spread, REJECT_MARGIN))
            yield pa.record_batch([*(batch.column(c) for c in keep), pa.array(lang, pa.string()),
                                   pa.array(score), pa.array(rejected)],
                                  names=[*keep, "lang_pred", "score", "rejected"])

    kept = docs.select(*keep)
    return docs.select(*keep, F.col("text")).mapInArrow(
        predict, kept.schema.add("lang_pred", "string").add("score", "double").add("rejected", "boolean"))
