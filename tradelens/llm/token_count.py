"""Counts the tokens of a unigram tokenizer without producing them.

A unigram tokenizer splits each word into the pieces with the largest total
score. The count needs no back-pointers: for each position in a word, the best
score of any split that ends there and its number of pieces are enough. An
Aho-Corasick automaton lists the vocabulary pieces that end at each position,
longest first, which is also how the tokenizer breaks ties: of equal scores,
the split with the longer last piece stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.tokens import slices

BLANK = "▁"  # stands for a space, and before the first word
UNKNOWN_PENALTY = 10.0  # below the lowest score of the vocabulary
LONGEST_KEPT = 64  # characters of a word whose count a worker remembers


def load_pieces(path: str) -> list[tuple[str, float]]:
    """Pieces and scores of a SentencePiece model file, without its control and byte pieces."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


class PieceCounter:
    """Counts the pieces of words; keeps the counts of up to ``max_words`` words."""

    def __init__(self, pieces: list[tuple[str, float]], max_words: int = 1_000_000):
        import ahocorasick

        self._automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._single = {piece for piece, _ in pieces if len(piece) == 1}
        self._unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self._known: dict[str, int] = {}
        self._max_words = max_words

    def count(self, word: str) -> int:
        """Pieces of the best split; neighbouring unknown characters are one piece."""
        size = len(word)
        best, pieces, unknown = [None] * (size + 1), [0] * (size + 1), [False] * (size + 1)
        best[0], done = 0.0, 0

        def close(end: int) -> None:
            """Positions before ``end`` have all their pieces; add unknown characters."""
            for at in range(done + 1, end + 1):
                if word[at - 1] not in self._single:
                    score = best[at - 1] + self._unknown
                    if best[at] is None or score > best[at]:
                        best[at], unknown[at] = score, True
                        pieces[at] = pieces[at - 1] + (not unknown[at - 1])

        for last, (length, own) in self._automaton.iter(word):
            end = last + 1
            if end - 1 > done:
                close(end - 1)
                done = end - 1
            score = best[end - length] + own
            if best[end] is None or score > best[end]:
                best[end], pieces[end], unknown[end] = score, pieces[end - length] + 1, False
        close(size)
        return pieces[size]

    def counts(self, words: list[str]) -> np.ndarray:
        known = self._known
        if len(known) > self._max_words:
            known.clear()
        found = []
        for word in words:
            n = known.get(word)
            if n is None:
                n = self.count(BLANK + word)
                if len(word) <= LONGEST_KEPT:
                    known[word] = n
            found.append(n)
        return np.array(found, np.int64)


@lru_cache(maxsize=1)
def _counter(path: str) -> PieceCounter:
    return PieceCounter(load_pieces(path))


def count_tokens(docs: DataFrame, model: str) -> DataFrame:
    """(doc_id, n_tokens) of every whole text under the vocabulary file ``model``.

    Spaces separate words and belong to the word after them; other white space
    is text. Null and empty texts have no tokens.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = pc.replace_substring(batch.column("text").fill_null(""), " ", BLANK)
            # A blank begins each word; a text that begins with a word gets one too.
            texts = pc.replace_substring_regex(texts, f"^{BLANK}", "")
            words = pc.split_pattern(texts, BLANK)
            coded = words.flatten().dictionary_encode()
            of_word = _counter(model).counts(coded.dictionary.to_pylist())
            ends = np.concatenate([[0], np.cumsum(of_word[coded.indices.to_numpy()])])
            offsets = words.offsets.to_numpy()
            n = np.diff(ends[offsets - offsets[0]])
            empty = pc.equal(pc.binary_length(batch.column("text").fill_null("")), 0)
            yield pa.record_batch([batch.column("doc_id"), pa.array(np.where(empty, 0, n))],
                                  names=["doc_id", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_tokens long")
