"""Aligned tokens against both tokenizers' whole output and plain counting."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tradelens.llm import token_alignment
from tradelens.llm.subwords import PIECE_MODEL


def expected(texts: dict[int, str | None]) -> dict[int, tuple]:
    """Tokenize whole texts, compare all byte offsets and count every pair of every document."""
    import sentencepiece
    from tokenizers import Tokenizer, decoders

    folder = os.environ["TOKENIZER_DIR"]
    left = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    left.encode_special_tokens = True
    right = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_MODEL))
    low = {b: chr(b) for b in [*range(33, 127), *range(161, 173), *range(174, 256)]}
    own = {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in low)}
    own |= {c: b for b, c in low.items()}
    groups = {}
    for doc_id, text in texts.items():
        a = left.encode(" " + text, add_special_tokens=False).ids if text else []
        b = right.encode(text) if text else []
        spelled = [[bytes(own[c] for c in left.id_to_token(i)) for i in a],
                   [bytes([int(right.id_to_piece(i)[3:5], 16)]) if right.is_byte(i)
                    else right.id_to_piece(i).replace("▁", " ").encode() for i in b]]
        if not text or any(b"".join(x) != (" " + text).encode() for x in spelled):
            groups[doc_id] = []
            continue
        ends = [[sum(map(len, x[:i + 1])) for i in range(len(x))] for x in spelled]
        cuts = [0, *sorted(set(ends[0]) & set(ends[1]))]
        groups[doc_id] = [([i for i, e in zip(a, ends[0]) if low < e <= high],
                           [i for i, e in zip(b, ends[1]) if low < e <= high]) for low, high in zip(cuts, cuts[1:])]
    links = {d: [(x, y) for xs, ys in g for x in xs for y in ys] for d, g in groups.items()}
    count = Counter(pair for own_links in links.values() for pair in set(own_links))
    best = Counter()
    for (x, _), n in count.items():
        best[x] = max(best[x], n)
    return {d: (sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), len(links[d]),
                hashlib.sha256(";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y))
                                        for x, y in g).encode()).hexdigest() if g else "",
                sum(count[p] == best[p[0]] for p in links[d]), sum(count[p] for p in links[d]))
            for d, g in groups.items()}


def found(docs) -> dict[int, tuple]:
    rows = token_alignment.align_tokens(docs, os.environ["TOKENIZER_DIR"]).collect()
    assert len({r.doc_id for r in rows}) == len(rows)
    return {r.doc_id: tuple(r)[1:] for r in rows}


def test_stored_texts(spark):
    docs = spark.read.parquet(f"{tables_dir('sf0.001')}/documents.parquet").where("length(text) < 4000")
    texts = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    assert found(docs.repartition(5)) == expected(texts)


def test_odd_texts(spark, documents):
    """Made-up strings of white space, marks, unknown characters and names of special tokens."""
    draw = random.Random(5)
    parts = ["a", "the", " ", "  ", "\n", "\t", "é", "é", "▁", "<s>", "</s>", "<|endoftext|>", "12", "'s",
             " ", "　", "\x1c", "\x85", "日本", "😀", "\0", "\r\n", "<0x41>", "ﬁ", "​", "!"]
    texts = [None, "", " ", "\n", "a ", " a", "x" * 3000, "word " * 3000]
    texts += ["".join(draw.choices(parts, k=draw.randint(1, 12))) for _ in range(600)]
    docs = documents(texts).withColumn("links", F.lit("clash")).withColumn("block", F.lit(None).cast("int"))
    assert found(docs) == expected(dict(enumerate(texts)))
    assert found(documents([])) == {}
    assert found(documents([None])) == {0: (0, 0, 0, 0, "", 0, 0)}


def test_repeated_rows_count_as_documents(spark, documents):
    rows = token_alignment.align_tokens(documents([(1, "one two"), (1, "one two")]), os.environ["TOKENIZER_DIR"]).collect()
    assert len(rows) == 2 and all(r.count_sum == 2 * r.n_links for r in rows)


def test_blocks_are_stored_in_short_rows(spark, documents):
    """Made-up words, so many that their block has several rows."""
    draw = random.Random(7)
    texts = ["".join(draw.choices("aeiou klmnt", k=2000)) for _ in range(60)]
    folder = os.environ["TOKENIZER_DIR"]
    docs = documents(texts).coalesce(1)
    rows = token_alignment.align_blocks(docs, folder).select(
        "block", *[F.length(name).alias(name) for name in ("words", "ends", "link_of", "link_ends")]).collect()
    assert len({r.block for r in rows}) == 1 < len(rows)
    assert max(sum(r[1:]) for r in rows) <= token_alignment.PIECE_BYTES + 16
    assert found(docs) == expected(dict(enumerate(texts)))
