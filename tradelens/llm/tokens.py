"""Token ids of whole texts, as the tokenizers library returns them.

The tokenizer used here splits texts at white space before anything else, so a
text's ids are those of its words in a row. Words repeat: each worker encodes
a word once, keeps its ids and joins whole texts from them with numpy.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_TOKENIZER = "word_bpe_49k.json"
# Western letters, then punctuation: these two parts never share a token. Apostrophes
# can join them, and special tokens have < and |.
_PLAIN = re.compile(r"([a-zß-öø-ÿ]+)([!\"#$%&()*+,\-./:;=?@\[\\\]^_{}~]*)")
# Lower-casing A-Z first changes nothing, unless a text may hold a special token
# or combining accents, which join small letters that capitals have no match for.
_CASE_MATTERS = (b"<|", b"\xcc", b"\xcd")


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, or in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


@lru_cache(maxsize=1)
def encoder(path: str) -> TextEncoder:
    """The worker's encoder, which later tasks of the same worker use again."""
    return TextEncoder(path)


class TextEncoder:
    """Encodes columns of texts; keeps the ids of up to ``max_words`` words."""

    def __init__(self, path: str, max_words: int = 400_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.vocabulary = self._tokenizer.get_vocab_size()
        self._max_words = max_words
        self._known: dict[str, bytes] = {"": b""}

    def _encode_words(self, words: list[str]) -> list[bytes]:
        known = self._known
        if len(known) > self._max_words:
            known.clear()
            known[""] = b""
        found, other = list(map(known.get, words)), []
        new = [i for i, ids in enumerate(found) if ids is None]
        for i in new:
            word = words[i]
            if word.isascii() and word.isalpha() and word.islower():
                found[i] = known[word] = self._letters(word)
                continue
            plain = _PLAIN.fullmatch(word)
            if not plain:
                other.append(i)
                continue
            letters, marks = plain.groups()
            ids = known.get(letters)
            if ids is None:
                ids = known[letters] = self._letters(letters if letters.isascii() else self._as_bytes(letters)[0][0])
            if marks:
                if marks not in known:
                    known[marks] = self._ids(marks)
                ids = known[word] = ids + known[marks]
            found[i] = ids
        encodings = self._tokenizer.encode_batch_fast([words[i] for i in other], add_special_tokens=False)
        for i, encoding in zip(other, encodings):
            found[i] = known[words[i]] = array("I", encoding.ids).tobytes()
        return found

    def _letters(self, symbols: str) -> bytes:
        return array("I", [token.id for token in self._model.tokenize(symbols)]).tobytes()

    def _ids(self, word: str) -> bytes:
        return array("I", self._tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and where each text's ids begin (one more entry than texts).

        A null text has no ids, like an empty one.
        """
        texts = texts.fill_null("")
        lower = pc.ascii_lower(texts)
        data = lower.buffers()[2]
        if data is None or not any(x in data.to_pybytes() for x in _CASE_MATTERS):
            texts = lower
        words = pc.ascii_split_whitespace(texts)
        if not len(words.flatten()):
            return np.empty(0, "<u4"), np.zeros(len(texts) + 1, np.int64)
        coded = words.flatten().dictionary_encode()
        of_word = self._encode_words(coded.dictionary.to_pylist())
        # Places fit 32 bits, as the texts of one Arrow array do.
        length = np.fromiter(map(len, of_word), np.int32, len(of_word)) // 4
        begin = np.cumsum(length, dtype=np.int32) - length
        code = coded.indices.to_numpy()
        n = length[code]
        ends = np.concatenate([[0], np.cumsum(n, dtype=np.int64)])
        place = np.repeat(begin[code] - ends[:-1].astype(np.int32), n)
        place += np.arange(ends[-1], dtype=np.int32)
        offsets = words.offsets.to_numpy().astype(np.int64)
        return np.frombuffer(b"".join(of_word), "<u4")[place], ends[offsets - offsets[0]]


def slices(batches: Iterator[pa.RecordBatch], column: str,
           max_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``max_bytes`` of ``column``, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, first = np.cumsum(size, dtype=np.int64), 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
            yield batch.slice(first, last - first)
            first = last
