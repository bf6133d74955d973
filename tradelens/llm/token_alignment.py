"""Aligns the tokens that two vocabularies cut the same texts into.

Both token sequences spell the same bytes. Wherever tokens of both end at the
same byte, a group ends, and all tokens of a group that come from different
vocabularies are linked. How many documents link two ids tells which tokens of
one vocabulary stand for which of the other.

Tokens of both vocabularies end where a space begins a new word. These ends are
checked and cut a document into short windows of token ids. The same windows
come back all the time, so each pair of id tuples is aligned once in a block of
documents.

Link counts of the whole corpus are never gathered in one place. Each block
sends its distinct links to be counted and gets back the totals of just these.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.llm.storage import stored
from tradelens.llm.subwords import ByteTokens, PieceTokens, bounds, ranges, split_words
from tradelens.llm.tokens import slices

BLOCK_BYTES = 4_000_000  # of text that are aligned together
PIECE_BYTES = 1 << 16  # of a block that are stored in one row
_PER_DOC = {"n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "groups": "string"}


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


class Vocabularies:
    """Both vocabularies, with each id as text."""

    def __init__(self, folder: str):
        self.a, self.b = ByteTokens(folder), PieceTokens(folder)
        # The second row ends a side of a group.
        self.names_a, self.names_b = (
            np.array([[f"{i}{mark}" for i in range(len(side.bytes))] for mark in (",", last)], object)
            for side, last in ((self.a, "|"), (self.b, ";")))


@lru_cache(maxsize=1)
def _vocabularies(folder: str) -> Vocabularies:
    return Vocabularies(folder)


class Windows:
    """The alignments of different words.

    ``counts`` has a row per word: tokens of a, tokens of b, groups and links.
    ``links`` are those of all words in a row, each the id of a in the upper and
    that of b in the lower half of an integer. ``groups`` is each word's text.
    A word that b doesn't spell byte by byte isn't ``valid`` and has none.
    """

    def __init__(self, words: list[str], both: Vocabularies):
        (a, n_a), (b, n_b) = both.a.encode(words), both.b.encode(words)
        self.valid = np.ones(len(words), bool)
        if b"".join(both.b.bytes[b]) != "".join(words).encode():
            ends = bounds(n_b)
            self.valid[:] = [b"".join(both.b.bytes[b[i:j]]) == word.encode()
                             for i, j, word in zip(ends, ends[1:], words)]
            a, b = a[np.repeat(self.valid, n_a)], b[np.repeat(self.valid, n_b)]
            n_a, n_b = n_a * self.valid, n_b * self.valid
        end_a, end_b = np.cumsum(both.a.sizes[a]), np.cumsum(both.b.sizes[b])
        cuts = np.intersect1d(end_a, end_b, assume_unique=True)
        group_a, group_b = np.searchsorted(cuts, end_a), np.searchsorted(cuts, end_b)
        of_a, of_b = (np.bincount(group, minlength=len(cuts)) for group in (group_a, group_b))
        n = of_b[group_a]
        self.links = np.repeat(a, n) << 32 | b[ranges(bounds(of_b)[group_a], n)]
        groups, links = (np.diff(bounds(x)[bounds(n_a)]) for x in (np.diff(group_a, prepend=-1), n))
        self.counts = np.stack([n_a, n_b, groups, links], axis=1)
        # In order: for each group its tokens of a, then those of b.
        names = np.empty(len(a) + len(b), object)
        names[np.arange(len(a)) + bounds(of_b)[group_a]] = both.names_a[(end_a == cuts[group_a]).astype(int), a]
        names[np.arange(len(b)) + np.cumsum(of_a)[group_b]] = both.names_b[(end_b == cuts[group_b]).astype(int), b]
        names, ends = names.tolist(), bounds(n_a + n_b).tolist()
        self.groups = ["".join(names[i:j]) for i, j in zip(ends, ends[1:])]


def align_texts(texts: list[str | None], both: Vocabularies) -> tuple[dict, dict]:
    """What is known of each text by itself, and the links of all texts together.

    ``links`` are the different links and ``texts_with`` how many texts have
    each. ``words`` are windows of the texts' words in a row, ``ends`` where each
    text's begin, and window w has the places ``link_of[link_ends[w]:link_ends[w + 1]]``
    in ``links``.
    """
    found = [split_words(text) for text in texts]
    n = np.fromiter(map(len, found), np.int64, len(found))
    number = dict(zip(dict.fromkeys(chain.from_iterable(found)), count()))
    words = np.fromiter(map(number.__getitem__, chain.from_iterable(found)), np.int64, n.sum())
    windows, found = Windows(list(number), both), None
    text = np.repeat(np.arange(len(texts)), n)
    valid = np.ones(len(texts), bool)
    valid[text[~windows.valid[words]]] = False
    words, text, ends = words[valid[text]], text[valid[text]], bounds(np.where(valid, n, 0))

    sums = [np.diff(bounds(column[words])[ends]) for column in windows.counts.T]
    own = list(map(windows.groups.__getitem__, words.tolist()))
    groups = [hashlib.sha256("".join(own[i:j])[:-1].encode()).hexdigest() if j > i else ""
              for i, j in zip(ends, ends[1:])]

    links, link_of = np.unique(windows.links, return_inverse=True)
    n_links, link_ends = windows.counts[:, 3], bounds(windows.counts[:, 3])
    # Each text's different windows first, then the different links of these.
    text, window = np.divmod(_distinct(text * max(len(number), 1) + words), max(len(number), 1))
    linked = np.repeat(text, n_links[window]) * max(len(links), 1) + link_of[ranges(link_ends[window], n_links[window])]
    texts_with = np.bincount(_distinct(linked) % max(len(links), 1), minlength=len(links))
    return (dict(zip(_PER_DOC, [*sums, groups])),
            {"links": links, "texts_with": texts_with, "words": words, "ends": ends,
             "link_of": link_of, "link_ends": link_ends})


_LISTS = {"doc_id": pa.int64(), **{name: pa.string() if kind == "string" else pa.int64() for name, kind in _PER_DOC.items()},
          "links": pa.int64(), "texts_with": pa.int64()}
_NUMBERS = ("words", "ends", "link_of", "link_ends")
_BLOCK = pa.schema([("block", pa.int64()), ("piece", pa.int64()), ("first_link", pa.int64()),
                    *((name, pa.list_(kind)) for name, kind in _LISTS.items()), *((name, pa.binary()) for name in _NUMBERS)])


def in_pieces(block: int, found: dict) -> pa.RecordBatch:
    """The rows of a block, each with an equal part of every list.

    A block has megabytes. As one row it would be copied whole by every step,
    and files would gather many such rows in memory.
    """
    n = 1 + sum(4 * len(found[name]) for name in _NUMBERS) // PIECE_BYTES
    cuts = {name: np.arange(n + 1) * len(found[name]) // n for name in (*_LISTS, *_NUMBERS)}
    lists = [pa.ListArray.from_arrays(pa.array(cuts[name], pa.int32()), pa.array(found[name], kind))
             for name, kind in _LISTS.items()]
    numbers = [pa.array([found[name][i:j].astype("<i4").tobytes() for i, j in zip(cuts[name], cuts[name][1:])], pa.binary())
               for name in _NUMBERS]
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(n, block)), pa.array(np.arange(n)), pa.array(cuts["links"][:-1]), *lists, *numbers], schema=_BLOCK)


def align_blocks(docs: DataFrame, folder: str) -> DataFrame:
    """Blocks of documents with their numbers, documents and links, each in several rows."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in slices(batches, "text", BLOCK_BYTES):
            own, together = align_texts(batch.column("text").to_pylist(), _vocabularies(folder))
            yield in_pieces(block, {"doc_id": batch.column("doc_id")} | own | together)
            block += 1

    names = {pa.int64(): "long", pa.string(): "string", pa.binary(): "binary"}
    ddl = ", ".join(f"{x.name} " + (f"array<{names[x.type.value_type]}>" if pa.types.is_list(x.type) else names[x.type])
                    for x in _BLOCK)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, ddl)


def align_tokens(docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, groups, n_best, count_sum) of every whole text.

    ``folder`` holds the two vocabularies: a is byte-level, b has pieces. A
    link's count is the number of documents with its pair of ids. ``count_sum``
    adds up the counts of a text's links, and ``n_best`` says how many have the
    highest count of their id of a. ``groups`` is the SHA-256 of all groups in
    order, written as ``a1,a2|b1;a3|b2``.

    Texts that are null or empty, or that a vocabulary can't spell byte by byte,
    have no tokens: zeros and an empty ``groups``. Every row counts as a
    document, repeated ones too. Columns other than doc_id and text aren't read.
    """
    blocks = stored(align_blocks(docs, folder), "aligned-texts", compression="zstd", rows_together=100)
    links = blocks.select("block", "first_link", F.posexplode(F.arrays_zip("links", "texts_with")).alias("nth", "x")).select(
        "block", (F.col("first_link") + F.col("nth")).alias("place"), F.col("x.links").alias("link"), "x.texts_with")
    of_a = Window.partitionBy(F.shiftright("link", 32))
    totals = (links.groupBy("link").agg(F.sum("texts_with").alias("count"))
              .withColumn("best", F.col("count") == F.max("count").over(of_a)))
    wanted = links.join(totals, "link").select(F.col("block").alias("of_block"), "place", "count", "best")

    def add_up(block: pa.Table, totals: pa.Table) -> pa.Table:
        block = block.sort_by("piece")
        words, ends, link_of, link_ends = (np.frombuffer(b"".join(block.column(name).to_pylist()), "<i4") for name in _NUMBERS)
        place, sums = totals.column("place").to_numpy(), []
        for name in ("best", "count"):
            of_link = np.zeros(len(place), np.int64)
            of_link[place] = totals.column(name).to_numpy()
            of_window = np.diff(bounds(of_link[link_of])[link_ends])
            sums.append(np.diff(bounds(of_window[words])[ends]))
        return pa.table({**{name: pc.list_flatten(block.column(name)) for name in ("doc_id", *_PER_DOC)},
                         "n_best": sums[0], "count_sum": sums[1]})

    result = ", ".join(["doc_id long", *(f"{name} {kind}" for name, kind in _PER_DOC.items()),
                        "n_best long", "count_sum long"])
    return blocks.drop("first_link", "links", "texts_with").groupBy("block").cogroup(wanted.groupBy("of_block")).applyInArrow(
        add_up, result)
