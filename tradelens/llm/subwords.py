"""Token ids of single words under two public subword vocabularies.

A space that follows a letter, digit or mark begins a new token in both, so a
text's ids are those of its words in a row, each word with the space before it.
"""

from __future__ import annotations

import base64
import os
import re
from itertools import chain

import numpy as np

BYTE_RANKS, PIECE_MODEL = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
BLANK = "▁"  # stands for a space in pieces
# How the byte-level vocabulary splits texts before it joins bytes.
BYTE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_WORDS = re.compile(r"\s*+(?:\S++(?:[^\S ]\s*+)?+)*+")


def split_words(text: str | None) -> list[str]:
    """The words of a text that a space is put before; each begins with its space.

    A space ends a word unless white space comes before it.
    """
    return _WORDS.findall(" " + text)[:-1] if text else []


class _Tokens:
    """``bytes`` of every id, how many they are and how many characters begin in them, spaces aside."""

    def __init__(self, tokens: list[bytes]):
        self.bytes = np.array(tokens, object)
        self.sizes = np.array(list(map(len, tokens)))
        self.characters = np.array([sum(b & 0xC0 != 0x80 for b in token.replace(b" ", b"")) for token in tokens])


class ByteTokens(_Tokens):
    """The byte-level vocabulary; names of special tokens are ordinary text to it."""

    def __init__(self, folder: str):
        import tiktoken

        with open(os.path.join(folder, BYTE_RANKS), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._model = tiktoken.Encoding("bytes", pat_str=BYTE_PATTERN, mergeable_ranks=ranks, special_tokens={})
        super().__init__(sorted(ranks, key=ranks.get))

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each word has."""
        # White space at the edge of a word would mix with its neighbours.
        edge = [i for i, word in enumerate(words) if word[-1].isspace() or word[1].isspace()]
        found, done = [], 0
        for i in edge:
            found += [self._model.encode_ordinary("".join(words[done:i])), self._model.encode_ordinary(words[i])]
            done = i + 1
        found.append(self._model.encode_ordinary("".join(words[done:])))
        ids = np.concatenate([np.array(own, np.int64) for own in found])
        # They spell the words, so their bytes tell which belong to which.
        ends = np.cumsum(np.fromiter((len(word.encode()) for word in words), np.int64, len(words)))
        return ids, np.diff(np.searchsorted(np.cumsum(self.sizes[ids]), ends, "right"), prepend=0)


class PieceTokens(_Tokens):
    """The vocabulary of pieces, which spells what it doesn't know in single bytes."""

    def __init__(self, folder: str):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_MODEL))
        self._blank = self._model.piece_to_id(BLANK)
        ids = range(self._model.get_piece_size())
        self.is_byte = np.array([self._model.is_byte(i) for i in ids])
        super().__init__([bytes([int(piece[3:5], 16)]) if byte else piece.replace(BLANK, " ").encode()
                          for piece, byte in zip(map(self._model.id_to_piece, ids), self.is_byte)])

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each word has."""
        # The model puts a space before all but empty texts itself.
        found = [own or [self._blank] for own in self._model.encode([word[1:] for word in words], num_threads=1)]
        n = np.fromiter(map(len, found), np.int64, len(words))
        return np.fromiter(chain.from_iterable(found), np.int64, n.sum()), n


def bounds(n: np.ndarray) -> np.ndarray:
    """Where each of parts with ``n`` entries begins, and the end of the last."""
    return np.concatenate([[0], np.cumsum(n, dtype=np.int64)])


def ranges(begin: np.ndarray, n: np.ndarray) -> np.ndarray:
    """begin[0], begin[0] + 1, ... with n[0] numbers, and so on for every entry."""
    return np.repeat(begin - np.cumsum(n) + n, n) + np.arange(n.sum())
