"""Quality rules for web texts, with tokens as the measure of ordinary language.

Public vocabularies were made from ordinary text. Text that isn't like it takes
more tokens for the same characters, falls back to single bytes, or uses few or
unusually many different tokens. What is usual differs between languages, so a
text is compared with all others of its language, or of its script where the
language isn't known, and rejected if it lies outside their band.

Plain rules on length and repetition come first.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.storage import stored
from tradelens.llm.subwords import ByteTokens, PieceTokens, bounds, ranges
from tradelens.llm.tokens import slices

SYMBOLS = b"#*$%&|<>"
REPEATED_RUN = 8  # words; a power of two
LEAST_WORDS, MOST_REPEATED_PERCENT = 20, 30
BLOCK_BYTES = 4_000_000  # of text that are measured together

# Half of a band's width is the distance between the quartiles of the language,
# or this if that is less, and the standard errors of the text's own mean.
LEAST_WIDTH = {"piece_size": 0.04, "byte_token_size": 0.04, "byte_share": 0.05, "entropy": 0.2}
STANDARD_ERRORS = 3.0
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@lru_cache(maxsize=1)
def _vocabularies(folder: str) -> tuple[PieceTokens, ByteTokens]:
    return PieceTokens(folder), ByteTokens(folder)


def script(word: str) -> str:
    """The script of the first letter, by the first word of its Unicode name; empty without letters."""
    letter = next(filter(str.isalpha, word), None)
    return unicodedata.name(letter, "").partition(" ")[0] if letter else ""


def repeated_words(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each word whether a run of REPEATED_RUN words that its text has twice covers it.

    ``words`` numbers the words of all texts in a row, text i from ``ends[i]``.
    """
    # Runs get numbers that are equal if the runs are, in steps of doubled length.
    run, length = words, 1
    while length < REPEATED_RUN:
        run = np.unique(run[:-length] * (run.max(initial=0) + 1) + run[length:], return_inverse=True)[1]
        length *= 2
    text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    inside = np.flatnonzero(text[:len(run)] == text[len(text) - len(run):])
    place, times = np.unique(text[inside] * (run.max(initial=0) + 1) + run[inside],
                             return_inverse=True, return_counts=True)[1:]
    twice = inside[times[place] > 1]
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, twice, 1)
    np.add.at(change, twice + REPEATED_RUN, -1)
    return np.cumsum(change[:-1]) > 0


def _means(values: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and standard error of each part of ``values``; 0 for empty parts."""
    n = np.maximum(np.diff(ends), 1)
    mean, square = (np.diff(np.concatenate([[0.0], np.cumsum(x, dtype=np.float64)])[ends]) / n
                    for x in (values, values.astype(np.float64) ** 2))
    return mean, np.sqrt(np.maximum(square - mean ** 2, 0) / n)


def measure_texts(texts: list[bytes | None], pieces: PieceTokens, byte_tokens: ByteTokens) -> dict[str, np.ndarray]:
    """Counts, token measures with their standard errors, and the script of every UTF-8 text."""
    texts = [text or b"" for text in texts]
    found = [text.split() for text in texts]  # at ASCII white space only
    n = np.fromiter(map(len, found), np.int64, len(texts))
    number = dict(zip(dict.fromkeys(chain.from_iterable(found)), count()))
    words = np.fromiter(map(number.__getitem__, chain.from_iterable(found)), np.int64, n.sum())
    ends, own = bounds(n), [word.decode() for word in number]
    lines = [[line for line in text.split(b"\n") if line.strip()] for text in texts]
    result = {
        "n_words": n,
        "word_chars": np.diff(bounds(np.array(list(map(len, own)), np.int64)[words])[ends]),
        "n_symbols": np.array([len(text) - len(text.translate(None, SYMBOLS)) for text in texts]),
        "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines]),
        "n_repeat_words": np.diff(bounds(repeated_words(words, ends))[ends])}

    spaced = [" " + word for word in own]
    for name, side in (("byte_token_size", byte_tokens), ("piece_size", pieces)):
        ids, n_ids = side.encode(spaced)
        ids = ids[ranges(bounds(n_ids)[words], n_ids[words])]
        token_ends = bounds(n_ids[words])[ends]
        result[name], result[f"{name}_error"] = _means(side.characters[ids], token_ends)
    result["byte_share"], result["byte_share_error"] = _means(pieces.is_byte[ids], token_ends)
    text = np.repeat(np.arange(len(texts)), np.diff(token_ends))
    kinds, place, times = np.unique(text * len(pieces.bytes) + ids, return_inverse=True, return_counts=True)
    tokens = np.maximum(np.diff(token_ends), 1)
    mean, result["entropy_error"] = _means(np.log(tokens[text] / times[place]), token_ends)
    # The entropy of few tokens comes out too low by this much (Miller and Madow).
    different = np.bincount(kinds // len(pieces.bytes), minlength=len(texts))
    result["entropy"] = mean + np.maximum(different - 1, 0) / (2 * tokens)

    names, of_word = np.unique(np.array([script(word) for word in own] or [""]), return_inverse=True)
    text = np.repeat(np.arange(len(texts)), n)
    votes = np.bincount(text * len(names) + of_word[words], minlength=len(texts) * len(names))
    votes = votes.reshape(len(texts), len(names)) * (names != "")
    result["script"] = names[votes.argmax(axis=1)]
    return result


def measured(docs: DataFrame, folder: str, language: str = "lang") -> DataFrame:
    """(doc_id, usual_of, ...) with the measures of every whole text.

    ``usual_of`` is the language, or the most frequent script if it is null.
    """
    doubles = [f"{name}{end}" for name in LEAST_WIDTH for end in ("", "_error")]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", BLOCK_BYTES):
            found = measure_texts(batch.column("text").to_pylist(), *_vocabularies(folder))
            known = zip(batch.column("usual_of").to_pylist(), found["script"].tolist())
            yield pa.record_batch([batch.column("doc_id"), pa.array([a if a is not None else b for a, b in known], pa.string()),
                                   *(pa.array(found[name], pa.int64()) for name in _COUNTS),
                                   *(pa.array(found[name], pa.float64()) for name in doubles)],
                                  names=["doc_id", "usual_of", *_COUNTS, *doubles])

    columns = ", ".join(["doc_id long, usual_of string", *(f"{name} long" for name in _COUNTS),
                         *(f"{name} double" for name in doubles)])
    return docs.select(F.col("doc_id").cast("long"), F.col(language).cast("string").alias("usual_of"),
                       F.col("text").cast("binary")).mapInArrow(measure, columns)


def usual_bands(texts: DataFrame) -> DataFrame:
    """(usual_of, <measure>_middle, <measure>_width) from all texts with words; equal ones count once."""
    different = texts.where("n_words > 0").select("usual_of", *LEAST_WIDTH, "word_chars").distinct()
    quartiles = different.groupBy("usual_of").agg(*[
        F.percentile_approx(name, [0.25, 0.5, 0.75]).alias(name) for name in LEAST_WIDTH])
    return quartiles.select("usual_of", *chain.from_iterable(
        (F.get(name, F.lit(1)).alias(f"{name}_middle"),
         F.greatest(F.get(name, F.lit(2)) - F.get(name, F.lit(0)), F.lit(least)).alias(f"{name}_width"))
        for name, least in LEAST_WIDTH.items()))


def judge(docs: DataFrame, folder: str, language: str = "lang") -> DataFrame:
    """Counts, measures and the verdict of every whole text.

    ``base_failed`` texts have fewer than LEAST_WORDS words or too many in
    repeated runs. ``outside`` names the token measures that lie outside the
    band of the text's language, and ``kept`` texts pass all. A null text counts
    as empty and fails. Every row is judged by itself, repeated ones alike.
    Only doc_id, text and ``language`` are read. ``folder`` holds the vocabularies.
    """
    texts = stored(measured(docs, folder, language), "measured-texts")
    bands = stored(usual_bands(texts), "usual-bands")
    outside = F.array_compact(F.array(*[
        F.when(F.abs(F.col(name) - F.col(f"{name}_middle"))
               > F.col(f"{name}_width") + STANDARD_ERRORS * F.col(f"{name}_error"), F.lit(name))
        for name in LEAST_WIDTH]))
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return texts.join(bands, "usual_of", "left").select(
        "doc_id", *_COUNTS, failed.alias("base_failed"), (~failed & (F.size(outside) == 0)).alias("kept"),
        "usual_of", *LEAST_WIDTH, outside.alias("outside"))
