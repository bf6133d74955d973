"""Token ids, packed sequences, the token table and token counts against the tokenizer libraries."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tradelens.llm import packing, token_count, token_store
from tradelens.llm.tokens import TextEncoder, encoder, slices

ODD_TEXTS = [
    None, "", " ", "\n\n", "word", "Word, word. WORD... it's they'll 12345 3.14", "a b c\x1cd\x85e",
    "Éa é ́x İstanbul ΑΣ Σ ß ŉ ﬁ ½", "<|endoftext|> x<|startoftext|>y <|ENDOFTEXT|>",
    "漢字 かな 한국어 🙂👩‍👩‍👧", "tab\tand\r\nreturn", "word", "x" * 5000, "the cat sat " * 3000, ".,.,", "a.b,c",
]


def crc(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def ids_of(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_encoder_equals_the_library(tokenizer):
    path, library = tokenizer
    ids, bounds = TextEncoder(path, max_words=3).encode(pa.array(ODD_TEXTS))
    for text, a, b in zip(ODD_TEXTS, bounds, bounds[1:]):
        assert ids[a:b].tolist() == ids_of(library, text), text


@given(st.lists(st.text(st.characters(exclude_categories=["Cs"]), max_size=40), max_size=5))
@settings(max_examples=200, deadline=None)
def test_encoder_equals_the_library_on_any_text(tokenizer, texts):
    path, library = tokenizer
    ids, bounds = encoder(path).encode(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [ids_of(library, t) for t in texts]


def test_slices_keep_every_row():
    batch = pa.record_batch({"text": ["a" * 7, None, "b" * 50, "", "c" * 3]})
    parts = list(slices([batch, batch.slice(0, 0)], "text", 10))
    assert [p.num_rows for p in parts] == [2, 1, 2]
    assert pa.Table.from_batches(parts).column("text").to_pylist() == batch.column("text").to_pylist()


def check_packing(rows, library, texts, capacity):
    """Every token once, pieces cut only where needed, no gap in any sequence."""
    wanted = {i: ids_of(library, t) + [0] for i, t in texts}
    places, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = wanted[r.doc_id]
        assert r.start == r.piece * capacity and r.length == min(capacity, len(ids) - r.start)
        assert r.ids_crc32 == crc(ids[r.start:r.start + r.length])
        places[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append(r.piece)
    assert {i: sorted(p) for i, p in pieces.items()} == {
        i: list(range(-(-len(ids) // capacity))) for i, ids in wanted.items()}
    for spans in places.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= capacity
    return len(places)


def test_packing_odd_texts(spark, documents, tokenizer):
    path, library = tokenizer
    docs = documents(ODD_TEXTS).withColumn("length", F.lit("clash")).withColumn("ids", F.lit(None))
    rows = packing.pack_documents(docs, path, sequence_tokens=64).collect()
    check_packing(rows, library, list(enumerate(ODD_TEXTS)), 64)
    assert packing.pack_documents(documents([]), path).collect() == []


def test_packing_stored_documents(spark, tokenizer):
    path, library = tokenizer
    docs = spark.read.parquet(f"{tables_dir('sf0.001')}/documents.parquet")
    rows = packing.pack_documents(docs, path).collect()
    used = check_packing(rows, library, [(r.doc_id, r.text) for r in docs.collect()], 2048)
    assert used <= 1.02 * -(-sum(r.length for r in rows) // 2048) + 1


def best_fit_decreasing(lengths, capacity):
    free = []
    for length in sorted(lengths, reverse=True):
        fitting = [i for i, f in enumerate(free) if f >= length]
        if fitting:
            free[min(fitting, key=free.__getitem__)] -= length
        else:
            free.append(capacity - length)
    return len(free)


def test_plan_equals_best_fit_over_single_pieces():
    rng = random.Random(3)
    for capacity in (10, 37, 100):
        for _ in range(20):
            lengths = [rng.randint(1, capacity) for _ in range(rng.randint(0, 200))]
            counts = {n: lengths.count(n) for n in set(lengths)}
            sequences = 0
            for length, runs in packing.plan(counts, capacity).groupby("length"):
                ends = [*runs["first_rank"][1:], counts[length]]
                for run, end in zip(runs.itertuples(), ends):
                    sequences = max(sequences, run.sequence + -(-(end - run.first_rank) // run.per_sequence))
            assert sequences == best_fit_decreasing(lengths, capacity)


def test_many_pieces_of_one_length(spark):
    pieces = spark.range(1000).selectExpr("id AS doc_id", "0 AS piece", "3L AS length")
    ranks = packing.ranked(pieces, group_rows=64).collect()
    assert sorted(r["rank"] for r in ranks) == list(range(1000))
    places = packing.pack(pieces, 10).collect()
    assert len({(r.sequence_id, r.offset) for r in places}) == 1000
    assert len({r.sequence_id for r in places}) == 334


@pytest.mark.parametrize("n", [0, 1, 4, 5, 1000])
def test_rank_bytes_round_trip(n):
    rng = np.random.default_rng(n)
    ranks = (2 ** rng.uniform(0, 32, n)).astype(np.uint32)
    bounds = np.concatenate([[0], np.sort(rng.integers(0, n + 1, 4)), [n]])
    control, data = token_store.pack_ranks(ranks, bounds)
    assert (token_store.unpack_ranks(b"".join(control), b"".join(data), np.diff(bounds)) == ranks).all()
    for a, b, c, d in zip(bounds, bounds[1:], control, data):
        assert (token_store.unpack_ranks(c, d, [b - a]) == ranks[a:b]).all()


def test_token_table_round_trip(spark, documents, tokenizer, scratch_dir):
    path, library = tokenizer
    texts = [(7 * i % 16 - 3, t) for i, t in enumerate(ODD_TEXTS)]
    docs = documents(texts).repartition(5).withColumn("data", F.lit(1)).withColumn("part", F.lit("x"))
    token_store.write_tokens(docs, path, f"{scratch_dir}/tokens")
    rows = sorted(token_store.read_tokens(spark, f"{scratch_dir}/tokens").collect())
    before = 0
    for row, (doc_id, text) in zip(rows, sorted(texts), strict=True):
        ids = ids_of(library, text) + [2]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, before, len(ids))
        assert bytes(row.ids) == np.array(ids, "<u4").tobytes()
        before += len(ids)
    token_store.write_tokens(documents([]), path, f"{scratch_dir}/none")
    assert token_store.read_tokens(spark, f"{scratch_dir}/none").collect() == []


def unigram(pieces):
    from tokenizers import Tokenizer, models, pre_tokenizers

    library = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces], unk_id=0, byte_fallback=False))
    library.pre_tokenizer = pre_tokenizers.Metaspace()
    return library


def test_token_counts_equal_the_library(spark, documents):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces = token_count.load_pieces(model)
    library = unigram(pieces)
    texts = [*ODD_TEXTS, "  two  blanks ", "▁x ▁", " ab "]
    counts = {r.doc_id: r.n_tokens for r in token_count.count_tokens(documents(texts), model).collect()}
    for i, text in enumerate(texts):
        assert counts[i] == len(library.encode(text or "").ids), text


@given(st.dictionaries(st.text("ab▁", min_size=1, max_size=4), st.integers(-6, -1), min_size=1, max_size=12),
       st.text("abc", min_size=0, max_size=12))
@settings(max_examples=300, deadline=None)
def test_ties_are_broken_like_the_library(scores, word):
    pieces = [(p, float(s)) for p, s in scores.items()]
    counter = token_count.PieceCounter(pieces)
    lowest = unigram([*pieces, ("", min(s for _, s in pieces))])  # its own <unk> entry scores 0
    assert counter.count("▁" + word) == len(lowest.encode(word).ids) if word else True
