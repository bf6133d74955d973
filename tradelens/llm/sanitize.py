"""Finds personal data, and the words that give it away.

Addresses, card and phone numbers are matched by pattern. A word can reveal
such an entity even after it is blanked out, if it hardly occurs without it.
How much a word tells is the mutual information of its occurrence with the
entity's in whole documents, as a share of all there is to know about the
entity. Words above one threshold are generalised, those above a higher one
removed, wherever they stand, also in documents without the entity.

Everything is built-in SQL functions, evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.llm.storage import stored

LOCAL_PART = "A-Za-z0-9._%+-"
# Each pattern starts only where a run of its characters starts, so long runs
# are read once; possessive repeats keep the matcher from recursing into them.
PATTERNS = {
    "email": rf"(?:(?<![{LOCAL_PART}])|\G)[{LOCAL_PART}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# A character that every match of the kind contains.
NEEDS = {"email": "@", "ip": ".", "phone": "+"}
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

WORD = r"\p{L}{3,}"
LEAST_TEXTS = 3  # different texts that have both a word and the entity
GENERALIZE_FROM, REMOVE_FROM = 0.7, 0.9
_SPAN = "array<struct<start:int,kind:int,end:int,value:string>>"


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    return {"email": F.lit(True), "ip": value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"),
            "card": F.call_function("luhn_check", digits), "phone": F.length(digits).between(9, 15)}[kind]


def _valid_spans(kind: str, spans: Column) -> Column:
    return F.filter(spans, lambda x: _valid(kind, x["value"]))


def _located(text: Column, pattern: str | Column, matches: Column, kind: int) -> Column:
    """Matches with their places, from the lengths of the texts between them."""
    steps = F.zip_with(F.slice(F.split(text, pattern, -1), 1, F.size(matches)), matches,
                       lambda gap, match: F.struct(F.length(gap).alias("gap"), match.alias("value")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("found"))

    def step(so_far: Column, x: Column) -> Column:
        begin = so_far["at"] + x["gap"]
        end = begin + F.length(x["value"])
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), x["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(so_far["found"], F.array(span)).alias("found"))

    return F.when(F.size(matches) > 0, F.aggregate(steps, start, step, lambda x: x["found"])).otherwise(
        F.array().cast(_SPAN))


def _words(text: Column) -> Column:
    """The different words of three letters or more outside mail addresses."""
    rest = F.when(text.contains("@"), F.regexp_replace(text, PATTERNS["email"], " ")).otherwise(text)
    return F.array_distinct(F.regexp_extract_all(rest, F.lit(WORD), F.lit(0)))


def _term(word: Column) -> Column:
    return F.xxhash64(F.lower(word))


def find_entities(docs: DataFrame) -> DataFrame:
    """(doc_id, page, found, terms) for every row: the personal data in its whole text.

    ``found`` is sorted by start, then kind, and has start, kind (its place in
    PATTERNS), end and value. Places count characters from 0. A null text
    counts as empty. ``page`` is a hash of the text, ``terms`` has one of each
    word.
    """
    text = F.col("text")
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    none = F.array().cast("array<string>")
    matched = rows.select("*", *[
        F.when(text.contains(NEEDS[kind]) if kind in NEEDS else F.lit(True),
               F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).otherwise(none).alias(kind)
        for kind, pattern in PATTERNS.items()])
    return matched.select("doc_id", F.xxhash64("text").alias("page"), F.sort_array(F.concat(*[
        _valid_spans(kind, _located(text, pattern, F.col(kind), i))
        for i, (kind, pattern) in enumerate(PATTERNS.items())])).alias("found"),
        F.array_distinct(F.transform(_words(text), _term)).alias("terms"))


def _subjects(x: Column) -> Column:
    """What a word can give away of an entity: its value, its kind and its mail domain."""
    value = F.lower(F.regexp_replace(x["value"], "[ ().-]", ""))
    domain = F.when(x["value"].contains("@"), F.lower(F.substring_index(x["value"], "@", -1)))
    return F.array(F.xxhash64(x["kind"], value), F.xxhash64(x["kind"]), F.xxhash64(x["kind"], domain))


def revealing_terms(entities: DataFrame) -> DataFrame:
    """(term, disclosure): words that give an entity away, by their hash.

    Only entities and words that stand together in LEAST_TEXTS different texts
    are judged, and in more than rare words do by chance with a common kind:
    fewer say nothing about how they go together.
    """
    near = entities.where(F.size("found") > 0).select("page", "terms", F.explode(F.array_distinct(
        F.flatten(F.transform("found", _subjects)))).alias("entity"))
    total = entities.count()
    often = (near.groupBy("entity").agg(F.count("*").alias("of_entity"), F.countDistinct("page").alias("texts"))
             .where((F.col("texts") >= LEAST_TEXTS) & (F.col("of_entity") < total)).drop("texts"))
    together = (near.join(often, "entity").select("page", "entity", "of_entity", F.explode("terms").alias("term"))
                .groupBy("entity", "term", "of_entity")
                .agg(F.count("*").alias("both"), F.countDistinct("page").alias("texts"))
                .where(F.col("texts") >= LEAST_TEXTS))
    counts = entities.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("documents"))
    mutual = F.log(F.col("both") * total / (F.col("documents") * F.col("of_entity")))
    disclosure = mutual / F.log(F.lit(total) / F.col("of_entity"))
    expected = F.col("documents") * F.col("of_entity") / total
    # Chernoff's bound: the chance of so many texts is at most exp(-surprise).
    surprise = F.col("texts") * F.log(F.col("texts") / expected) - F.col("texts") + expected
    return (together.join(counts, "term").where((F.col("texts") > expected) & (surprise > F.log(F.lit(total))))
            .groupBy("term").agg(F.max(disclosure).alias("disclosure"))
            .where(F.col("disclosure") >= GENERALIZE_FROM))


def _revealing_spans(docs: DataFrame, entities: DataFrame) -> DataFrame:
    """(doc_id, page, added): every place of a revealing word, for the documents that have one."""
    judged = stored(revealing_terms(entities), "revealing-terms")
    of_doc = stored(entities.select("doc_id", "page", F.explode("terms").alias("term")).join(judged, "term")
                    .groupBy("doc_id", "page").agg(F.map_from_entries(F.collect_set(F.struct("term", "disclosure")))
                                                   .alias("disclosures")), "documents-with-revealing-terms")
    text = F.col("text")
    words = F.filter(_words(text), lambda x: F.map_contains_key("disclosures", _term(x)))
    pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join(words, "|"), F.lit(r")(?!\p{L})"))

    def labelled(x: Column) -> Column:
        removed = F.element_at("disclosures", _term(x["value"])) >= REMOVE_FROM
        return F.struct(x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end"),
                        F.when(removed, "removed").otherwise("generalized").alias("label"))

    rows = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("page"))
    return (rows.join(of_doc, ["doc_id", "page"]).withColumn("_pattern", pattern)
            .withColumn("_places", _located(text, F.col("_pattern"), F.regexp_extract_all(
                text, F.col("_pattern"), F.lit(0)), len(PATTERNS)))
            .select("doc_id", "page", F.transform("_places", labelled).alias("added"))
            .dropDuplicates(["doc_id", "page"]))


def sanitize(docs: DataFrame) -> DataFrame:
    """(doc_id, entities, spans) for every document.

    ``entities`` has the personal data, ``spans`` also the revealing words.
    Each has start, kind, end and a label: the kind's name, ``generalized`` or
    ``removed``. :func:`redact` applies them to the text. Only doc_id and text
    are read. Repeated rows are judged alike.
    """
    entities = stored(find_entities(docs), "entities")
    names = F.array(*map(F.lit, PATTERNS))
    own = F.transform("found", lambda x: F.struct(
        x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end"),
        F.get(names, x["kind"]).alias("label")))
    outside = F.filter("added", lambda x: ~F.exists(
        "entities", lambda y: (x["start"] < y["end"]) & (y["start"] < x["end"])))
    return (entities.select("doc_id", "page", own.alias("entities"))
            .join(_revealing_spans(docs, entities), ["doc_id", "page"], "left")
            .select("doc_id", "entities",
                    F.coalesce(F.sort_array(F.concat("entities", outside)), F.col("entities")).alias("spans")))


def span_list(spans: Column) -> Column:
    """Spans as text: ``label:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["label"], x["start"], x["end"])), ",")


def count_label(spans: Column, label: str) -> Column:
    return F.size(F.filter(spans, lambda x: x["label"] == label)).cast("long")


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its label in brackets, or removed."""
    def step(so_far: Column, x: Column) -> Column:
        kept = F.substring(text, so_far["at"] + 1, x["start"] - so_far["at"])
        mark = F.when(x["label"] == "removed", "").otherwise(F.concat(F.lit("["), x["label"], F.lit("]")))
        return F.when(x["start"] < so_far["at"], so_far).otherwise(F.struct(
            x["end"].alias("at"), F.concat(so_far["out"], kept, mark).alias("out")))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(spans, start, step,
                       lambda x: F.concat(x["out"], F.substring(text, x["at"] + 1, F.length(text))))
