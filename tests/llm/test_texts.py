"""Personal data, boilerplate lines, languages and quality."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tradelens.llm import language_id, line_dedup, quality, sanitize

KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def personal_data(text: str | None) -> list[tuple[int, int, str, int]]:
    """(start, kind, name, end), found with the plain patterns."""
    found = []
    for n, (kind, pattern) in enumerate(KINDS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                    "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                found.append((m.start(), n, kind, m.end()))
    return sorted(found)


def as_text(spans) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)


# Made-up personal data, well formed and not.
PERSONAL = [
    None, "", "a@b.c_d@e.f x@y", "..@a.b.c.,d@-.- %@x.y@z.w", "é🙂 ann@mail.example.com", "a@b..c a@b.c.",
    "1.2.3.4.5.6.7.8 256.1.1.1 001.02.3.0255 0000000255.1.1.1 1.2.3", "9" * 30 + ".1.1.1",
    "4111 1111 1111 1111 4111-1111-1111-1112 4111  1111 1111 1111", "378282246310005 5555555555554444-1",
    "+1 (212) 555-0100 +1234 +1(2)3-4.5 67890 ++12345678901 +1 (212) 555-0100)", "+49 (0) 30 1234567-" + "8" * 9,
    "79927398713 799273987130 0000000000000000", "1 2 3 4 5 6 7 8 9 0 1 2 3 4", "x" * 5000 + "@",
    "7" * 5000, "1-" * 5000, "+1" + "(" * 5000, "1." * 5000, "a@" + "b." * 5000 + "c",
]


def test_personal_data_equals_plain_patterns(spark, documents):
    docs = documents(PERSONAL).withColumn("found", F.lit(1)).withColumn("email", F.lit(2))
    for row in sanitize.sanitize(docs).select("doc_id", sanitize.span_list(F.col("entities")).alias("s")).collect():
        assert row.s == as_text(personal_data(PERSONAL[row.doc_id])), str(PERSONAL[row.doc_id])[:80]
    assert sanitize.sanitize(documents([])).collect() == []


def test_personal_data_in_very_long_runs(spark, documents):
    n = 200_000
    docs = documents(["x" * n + "@", "7" * n, "1-" * n, "+1" + "(" * n, "a@" + "b." * n + "c"])
    rows = sanitize.sanitize(docs).orderBy("doc_id").select(sanitize.span_list(F.col("spans"))).collect()
    assert [r[0] for r in rows] == ["", "", "", "", f"email:0:{2 * n + 3}"]


def test_personal_data_in_stored_documents(spark):
    docs = spark.read.parquet(f"{tables_dir('sf0.01')}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    base = sanitize.span_list(F.col("entities"))
    rows = sanitize.sanitize(docs).select("doc_id", F.sha2(base, 256).alias("h"), "entities", "spans").collect()
    assert len(rows) == len(texts) and any(r.entities for r in rows)
    for row in rows:
        assert row.h == hashlib.sha256(as_text(personal_data(texts[row.doc_id])).encode()).hexdigest()
        assert set(row.entities) <= set(row.spans)


def test_revealing_words(spark, documents):
    # An invented person whose unusual title always stands by one address.
    near = [f"note {'abcdefgh'[i] * 5}: the archduchess wrote from ann@mail.example.com today" for i in range(5)]
    other = [f"note: the weather today is {'klmnopqrst'[i % 10] * 4} and nobody wrote {i}" for i in range(40)]
    docs = documents(near + other)
    rows = docs.join(sanitize.sanitize(docs), "doc_id").withColumn("clean", sanitize.redact(F.col("text"), F.col("spans")))
    clean = {r.doc_id: r.clean for r in rows.collect()}
    for i, text in enumerate(near):
        assert "archduchess" not in clean[i] and "ann@" not in clean[i] and "[email]" in clean[i]
        assert " wrote " in clean[i] and clean[i].endswith(" today") and clean[i].startswith(text[:10])
    assert [clean[i] for i in range(5, 45)] == other


def test_revealing_words_anywhere(spark, documents):
    # An invented person's title, far from the address and in a text without it.
    gap = "the weather today is fine and nobody wrote " * 10
    near = [f"{gap} Archduchess {gap} {i} ann@mail.example.com {gap} archduchess, {gap}" for i in range(9)]
    other = [f"{gap} {i}" for i in range(60)] + [f"the ARCHDUCHESS wrote today, archduchesses {gap}", None]
    docs = documents(near + other + near[:1])
    docs = docs.union(docs.where("doc_id = 0"))
    rows = docs.join(sanitize.sanitize(docs).distinct(), "doc_id").select(
        "doc_id", "text", sanitize.redact(F.col("text"), F.col("spans")).alias("clean")).collect()
    assert len(rows) == 73
    for r in rows:
        assert r.clean == (r.text and re.sub(r"(?i)\barchduchess\b", "", r.text).replace("ann@mail.example.com", "[email]"))


def test_words_beside_unique_addresses(spark, documents):
    # Made-up addresses, each in one text only; "heron" stands by three of them by chance.
    near = [f"the archduchess{' heron' * (i < 3)} wrote {i} ann{i}@mail{i}.example.com" for i in range(20)]
    docs = documents(near + [f"the weather wrote {i}" for i in range(60)])
    rows = docs.join(sanitize.sanitize(docs), "doc_id").select(
        "doc_id", sanitize.redact(F.col("text"), F.col("spans"))).collect()
    assert dict(map(tuple, rows)) == {
        i: f"the {' heron' * (i < 3)} wrote {i} [email]" if i < 20 else f"the weather wrote {i - 20}" for i in range(80)}


def test_boilerplate_lines(spark, documents):
    menu, body = "Home | About", "one text that is copied often\nin two lines"
    texts = [f"{menu}\n\nstory {i}\n" for i in range(10)] + [f"story {i}" for i in range(10, 40)]
    docs = (documents(texts + [body] * 60 + [None, "", menu])
            .union(documents([(1000 + i, f"{menu if i < 4 else ''}\nnews {i}") for i in range(20)], source="other"))
            .union(documents([(2000 + i, f"x {i}\nfooter") for i in range(6)], source=None))
            .withColumn("line", F.lit(1)).withColumn("site", F.lit("clash")))
    found = line_dedup.drop_boilerplate(docs)
    assert found.columns == [*docs.columns, "dropped_lines"]
    got = {r.doc_id: (r.text, r.dropped_lines) for r in found.collect()}
    assert len(got) == docs.count()
    for r in docs.collect():
        if r.source == "other":  # four pages are too few
            assert got[r.doc_id] == (r.text, 0)
        elif r.text is None:
            assert got[r.doc_id] == (None, 0)
        else:
            kept = [x for x in r.text.split("\n") if x not in (menu, "footer")]
            assert got[r.doc_id] == ("\n".join(kept), r.text.count("\n") + 1 - len(kept))
    assert line_dedup.drop_boilerplate(documents([])).collect() == []


def test_boilerplate_on_few_pages_of_a_large_site(spark, documents):
    # A footer on 3 per cent of the pages, and a saying that five unrelated pages quote.
    footer, saying = "All rights reserved", "a stitch in time saves nine"
    docs = documents([f"story {i}" + f"\n{saying}\nend {i}" * (i % 1000 == 7) + f"\n{footer}" * (i % 100 < 3)
                      for i in range(5000)])
    rows = line_dedup.drop_boilerplate(docs).collect()
    assert sum(r.dropped_lines for r in rows) == 150 and not any(footer in r.text for r in rows)
    assert sum(saying in r.text for r in rows) == 5


@pytest.mark.parametrize("pages", [100, 500, 5000])
def test_boilerplate_equals_plain_counting(spark, documents, pages):
    """Made-up pages whose lines stand on anything from one page to all of them."""
    draw = random.Random(pages)
    lines = {f"line {i}": draw.choice([1, 3, 5, 7, pages // 150, pages // 90, pages // 10]) for i in range(60)}
    texts = [[f"page {i}", " "] for i in range(pages)]
    for line, n in lines.items():
        for i in draw.sample(range(pages), max(n, 1)):
            texts[i].insert(draw.randint(0, len(texts[i])), line)
    texts = ["\n".join(x) for x in texts]
    texts += texts[:pages // 5] + ["word " * 20_000]  # repeated pages count once
    docs = documents(texts).withColumn("drop", F.lit("clash")).withColumn("kept", F.lit(1)).withColumn("row", F.lit(2))
    different = [set(x.split("\n")) for x in set(texts)]
    on = {line: sum(line in x for x in different) for line in lines}
    drop = {line for line, n in on.items() if n >= 5 and n > 0.01 * len(different)}
    assert 0 < len(drop) < len(lines)
    found = {r.doc_id: (r.text, r.dropped_lines) for r in line_dedup.drop_boilerplate(docs).collect()}
    for i, text in enumerate(texts):
        kept = [x for x in text.split("\n") if x not in drop]
        assert found[i] == ("\n".join(kept), text.count("\n") + 1 - len(kept))


def test_languages_of_held_out_documents(spark):
    docs = spark.read.parquet(f"{tables_dir('sf0.01')}/documents.parquet")
    models = language_id.fit(docs.where("doc_id % 4 <> 2"))
    rows = language_id.identify(docs.where("doc_id % 4 = 2"), models, keep=("doc_id", "lang")).collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.98
    assert np.mean([r.rejected for r in rows]) < 0.05 and all(0 <= r.score <= 1 for r in rows)


def test_languages_of_odd_texts(spark, documents):
    # Two invented languages.
    learn = documents(["abab baba abba\x00 baab " * 20, None, "", "12"], "x").union(
        documents(["cdcd dcdc cddc dccd " * 20], "y")).union(documents(["zz"], None))
    models = language_id.fit(learn)
    assert models.languages == ["x", "y"]
    texts = [None, "", "123 !?", "ABBA", "cd", "\x00", "abab\x00cdcdcdcdcd", "漢字かな漢字かな" * 9, "a" * 300_000]
    rows = language_id.identify(documents(texts).withColumn("score", F.lit("clash")), models).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows][:7] == ["und", "und", "und", "x", "y", "und", "y"]
    assert rows[7].rejected and not rows[3].rejected and all(0 <= r.score <= 1 for r in rows)
    assert language_id.fit(documents([None], "x")) is None
    assert language_id.identify(documents(["a"]), None).first().lang_pred == "und"
    assert language_id.identify(documents([]), models).collect() == []


def test_ngrams_by_hand():
    grams, first = language_id.ngrams(["Ab, c", None, "d"])
    a, b, c, d, edge = (*map(ord, "abcd"), 1)
    wanted = [(edge, edge, edge, a), (edge, edge, a, b), (edge, a, b, 0), (a, b, 0, c), (edge, edge, edge, d)]
    assert grams.tolist() == [w << 48 | x << 32 | y << 16 | z for w, x, y, z in wanted]
    assert first.tolist() == [0, 4, 4, 5]


@pytest.mark.parametrize("least_share", [0, 0.05])
def test_model_is_a_distribution(documents, least_share):
    """All symbols that can follow a context share a probability of at most one."""
    text = "abracadabra banana cabana"
    model = language_id.fit(documents([text] * 3, "x"), least_share)
    keys = np.unique(language_id.ngrams([text])[0])
    assert (len(model.keys[-1]) < len(keys)) == (least_share > 0)
    symbols = np.unique(keys & np.uint64(0xFFFF))
    for context in np.unique(keys >> np.uint64(16)):
        total = model._prob(context << np.uint64(16) | symbols, 3).sum()
        assert 0.9 < total <= 1 + 1e-9


def kneser_ney(texts):
    """The probability of each 4-gram's last character, from the definition."""
    counts = {4: Counter(tuple(f"^^^{t}"[i:i + 4]) for t in texts for i in range(len(t)))}
    for k in (3, 2, 1):
        counts[k] = Counter(gram[1:] for gram in counts[k + 1])

    def prob(gram, symbols):
        if not gram:
            return 1 / (symbols + 1)
        beside = [n for other, n in counts[len(gram)].items() if other[:-1] == gram[:-1]]
        shorter = prob(gram[1:], symbols)
        if not beside:
            return shorter
        return (max(counts[len(gram)][gram] - 0.75, 0) + 0.75 * len(beside) * shorter) / sum(beside)

    return counts, prob


def test_cross_entropy_equals_the_definition(documents):
    # Two invented languages; some texts to judge hold characters that neither has.
    learn = {"x": ["abab baba abba", "baab abc", "abab baba abba"], "y": ["cdcd dcdc cddc dccd", "bad"]}
    models = language_id.fit(documents(learn["x"], "x").union(documents(learn["y"], "y")), 0)
    known = {lang: kneser_ney(texts) for lang, texts in learn.items()}
    symbols = len({gram for counts, _ in known.values() for gram in counts[1]})
    judged = ["abba", "cd dc ab", "a", "zebra dad", "abab baba abba"]
    costs, characters = models.cross_entropy(judged)
    assert characters.tolist() == [len(t) for t in judged]
    for text, cost in zip(judged, costs):
        wanted = [np.mean([-np.log(known[lang][1](tuple(f"^^^{text}"[i:i + 4]), symbols)) for i in range(len(text))])
                  for lang in "xy"]
        assert np.allclose(cost, wanted)


def test_quality_of_held_out_documents(spark):
    docs = spark.read.parquet(f"{tables_dir('sf0.1')}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir('sf0.1')}/labels.parquet").withColumnRenamed("quality", "label")
    found = quality.score_quality(docs, labels.where("doc_id % 3 <> 1"))
    rows = found.join(labels.where("doc_id % 3 = 1"), "doc_id").collect()
    assert np.mean([r.predicted == r.label for r in rows]) > 0.95
    assert found.count() == docs.count()


@pytest.mark.parametrize("given, score", [([], 0.5), ([(0, 1), (1, 1)], 0.88), ([(0, 0), (9, None)], 0.12)])
def test_quality_without_two_kinds_of_labels(spark, documents, given, score):
    labels = spark.createDataFrame(given, "doc_id long, label int")
    docs = documents([None, "", "text\n" * 5000, "🙂"]).withColumn("statistics", F.lit(1)).withColumn("label", F.lit(7))
    rows = quality.score_quality(docs, labels).collect()
    assert sorted(r.doc_id for r in rows) == [0, 1, 2, 3] and {round(r.score, 2) for r in rows} == {score}
    assert quality.score_quality(documents([]), labels).collect() == []


def test_flattened_trees_equal_the_spark_model(spark, documents):
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.functions import array_to_vector

    docs = documents([f"{'GOOD text' if i % 3 else 'bad!! ***'} {i} " * (i % 7 + 1) for i in range(200)])
    measured = quality.with_statistics(docs)
    labels = docs.selectExpr("doc_id", "CAST((doc_id % 3 > 0) <> (doc_id % 11 = 0) AS int) AS label")
    trees = quality.fit(measured, labels)
    rows = measured.join(labels, "doc_id").select(array_to_vector("statistics").alias("features"), F.col("label").cast("double"))
    model = GBTClassifier(maxIter=quality.TREES, maxDepth=quality.DEPTH, maxBins=quality.BINS,
                          stepSize=quality.STEP, seed=1).fit(rows.coalesce(1))
    both = [(r.probability[1], trees.score(np.array([r.features.toArray()]))[0]) for r in model.transform(rows).collect()]
    assert np.mean([abs(a - b) < 1e-6 for a, b in both]) > 0.9
