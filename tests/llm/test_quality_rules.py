"""Quality rules against plain counting, and their bands on made-up languages."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tradelens.llm import quality_rules
from tradelens.llm.subwords import PIECE_MODEL


def expected(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered), len(words) < 20 or 100 * len(covered) > 30 * len(words))


def judged(docs):
    return quality_rules.judge(docs, os.environ["TOKENIZER_DIR"])


def test_counts_of_stored_texts(spark):
    docs = spark.read.parquet(f"{tables_dir('sf0.001')}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    found = judged(docs.repartition(3)).collect()
    assert {r.doc_id: tuple(r)[1:7] for r in found} == {i: expected(t) for i, t in texts.items()}
    assert not any(r.kept and r.base_failed for r in found)


def test_counts_of_odd_texts(spark, documents):
    """Made-up texts of repeated words and lines, unusual white space and marks."""
    draw = random.Random(2)
    parts = ["a ", "b ", "c\n", "a a a a ", "\n", "é ", " ", "\x85", "#|<", "日本 ", "\t", "\x1c", "\0", "a b c d e f g h "]
    texts = [None, "", "\n", "one", "z " * 9000, "w" * 5000] + [
        "".join(draw.choices(parts, k=draw.randint(1, 60))) for _ in range(500)]
    docs = documents(texts).withColumn("n_words", F.lit("clash")).withColumn("usual_of", F.lit(1))
    found = judged(docs.withColumn("lang", F.when(F.col("doc_id") % 3 > 0, "en"))).collect()
    assert {r.doc_id: tuple(r)[1:7] for r in found} == {i: expected(t) for i, t in enumerate(texts)}
    assert judged(documents([])).collect() == []
    assert [r.kept for r in judged(documents([(1, None), (1, None)])).collect()] == [False, False]


def test_token_measures():
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    texts = ["the thing is the thing", "ԹԹ 😀 word", ""]
    found = quality_rules.measure_texts([t.encode() for t in texts],
                                        *quality_rules._vocabularies(os.environ["TOKENIZER_DIR"]))
    for i, text in enumerate(texts):
        ids = [x for word in text.split() for x in model.encode(word)]
        n, times = max(len(ids), 1), Counter(ids)
        entropy = -sum(k / n * math.log(k / n) for k in times.values()) + max(len(times) - 1, 0) / (2 * n)
        assert found["piece_size"][i] == pytest.approx(len(text.replace(" ", "")) / n)
        assert found["byte_share"][i] == pytest.approx(sum(map(model.is_byte, ids)) / n)
        assert found["entropy"][i] == pytest.approx(entropy)


def test_texts_unlike_their_language_are_rejected(spark, documents):
    """Made-up prose, with a few texts of random letters, of marks and of unknown characters."""
    draw = random.Random(4)
    common = "the house water people great small river morning always under between light story friend".split()
    prose = [" ".join(draw.choices(common, k=300)) for _ in range(60)]
    noise = [" ".join("".join(draw.choices("qxzjkvw", k=7)) for _ in range(300)),
             " ".join(word + "&&&" for word in draw.choices(common, k=300)),
             " ".join("".join(draw.choices("ꙀꙂꙄꙆꙈ", k=4)) for _ in range(300))]
    # Copies of one odd text are no majority.
    texts = prose + noise + [noise[0]] * 80
    for lang in ("en", None):
        found = {r.doc_id: r for r in judged(documents(texts, lang=lang)).collect()}
        assert all(found[i].kept for i in range(60))
        assert not any(found[i].kept for i in range(60, len(texts)) if lang or i != 62)
        assert "byte_share" in found[62].outside or not lang
