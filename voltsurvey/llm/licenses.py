"""License notices in documents, by an exact set-similarity join.

A template is found in a text block if the block holds at least a given share
of the template's distinct words.  Words are ordered by how many documents
hold them, rarest first.  A block that reaches the share must hold one of the
template's first few words in this order, so only blocks with such a word
become candidates.  Length and position filters drop more of them, and the
exact share is computed for the rest.

Texts are cut into words once.  What the order needs of them is saved, and all
words of the texts that hold enough of some template's words to match it.

Base phrases take whole documents as blocks and must be found in full; their
words must then stand side by side.  Notices may be wrapped anywhere: they take
overlapping runs of words as blocks, whatever the line breaks, and must reach
the share within about their own length.  All work is done by Spark's own
functions.
"""

from __future__ import annotations

import functools
import operator
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltsurvey.llm.staging import read, saved
from voltsurvey.llm.wordhash import BETWEEN_WORDS, LOWER, UPPER

BASE_PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}

# Opening words of well-known license notices, and the label of each.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache", "licensed under the apache license version 2 0"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("gpl", "licensed under the gnu general public license version 3"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("cc-by", "licensed under cc by 4 0"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("cc0", "dedicated to the public domain under cc0 1 0 universal"),
    ("proprietary", "all rights reserved unauthorized copying of this file is strictly prohibited"),
]
NOTICE_SHARE = 0.8


def words_of(text: Column) -> Column:
    """The words of a text, in order.

    Only A-Z are lower-cased.  ``lower`` does the same to a text without other
    letters, and in less time than ``translate``.
    """
    text = F.coalesce(text, F.lit(""))
    is_ascii = F.length(text) == F.octet_length(text)
    lowered = F.when(is_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def literal(words) -> Column:
    return F.array(*map(F.lit, words)).cast("array<string>")


def rarest_first(docs: DataFrame, vocabulary: set[str]) -> list[str]:
    """The template words, ordered by the number of documents that hold them.

    ``docs`` has the template words of each document, once each, as ``known``.
    """
    found = docs.select(F.explode("known").alias("word"))
    counts = {r.word: r["count"] for r in found.groupBy("word").count().collect()}  # one row a template word
    return sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))


def needed(words: list[str], share: float) -> int:
    return ceil(round(share * len(words), 9))


def holds_enough(known: Column, templates: list[str], share: float) -> Column:
    """Whether ``known``, a text's template words, has enough of any template's, in whatever order."""
    wanted = [sorted(set(t.split())) for t in templates]
    return functools.reduce(operator.or_, [F.size(F.array_intersect(known, literal(w))) >= needed(w, share) for w in wanted], F.lit(False))


def span(template: str, share: float) -> int:
    """How many words in a row may hold the template: its own and, for what is
    put between them, as many more as the share allows to be missing."""
    return ceil(round(len(template.split()) / share, 9))


def prefix(template: str, share: float, order: list[str]) -> list[str]:
    """The words of which a matching block holds at least one, rarest first."""
    words = sorted(set(template.split()), key=order.index)
    return words[:len(words) - needed(words, share) + 1]


def containment_join(blocks: DataFrame, templates: list[str], share: float, order: list[str]) -> DataFrame:
    """All pairs of a block and a template whose words it holds to ``share``.

    ``blocks`` has a unique ``block`` and its ``words``.  Returns block,
    template (its number) and containment.
    """
    spark = blocks.sparkSession
    index = []
    for number, template in enumerate(templates):
        words = sorted(set(template.split()), key=order.index)
        index += [(w, number, at, words, needed(words, share)) for at, w in enumerate(prefix(template, share, order))]
    index = spark.createDataFrame(index, "word string, template int, at int, template_words array<string>, needed int")
    ordered = blocks.select("block", F.array_intersect(literal(order), F.col("words")).alias("own"))
    candidates = (ordered.select("block", "own", F.posexplode("own").alias("own_at", "word")).join(index, "word")
                  .where(F.size("own") >= F.col("needed"))
                  .groupBy("block", "template").agg(F.min_by(F.struct("own", "own_at", "at", "template_words", "needed"), "own_at").alias("c"))
                  .select("block", "template", "c.*"))
    size = F.size("template_words")
    still_possible = F.least(F.size("own") - F.col("own_at"), size - F.col("at"))
    held = F.size(F.array_intersect("own", "template_words"))
    return (candidates.where(still_possible >= F.col("needed")).where(held >= F.col("needed"))
            .select("block", "template", (held / size).alias("containment")))


def places(words: Column, phrase: str) -> Column:
    """Where the phrase's words stand side by side, counted from 0."""
    parts = phrase.split()
    return F.filter(F.transform(F.sequence(F.lit(1), F.size(words)), lambda i: F.when(F.slice(words, i, len(parts)) == literal(parts), i - 1)),
                    lambda i: i.isNotNull())


def overlapping_runs(words: Column, length: int) -> Column:
    """Runs of up to 2 x ``length`` words, so that any ``length`` words in a row stand in one."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - length - 1, F.lit(0)), F.lit(length))
    return F.transform(starts, lambda i: F.slice(words, i + 1, 2 * length))


def most_held(words: Column, template_words: Column, length: Column) -> Column:
    """The most distinct template words that ``length`` words in a row hold."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - length + 1, F.lit(1)))
    return F.array_max(F.transform(starts, lambda i: F.size(F.array_intersect(F.slice(words, i, length), template_words))))


def notices_found(blocks: DataFrame, templates: list[str], share: float, order: list[str]) -> DataFrame:
    """(block, template, containment) of each notice that a block holds to
    ``share`` within the notice's span."""
    def own(values: list[Column]) -> Column:
        return F.element_at(F.array(*values), F.col("template") + 1)

    distinct = [sorted(set(t.split())) for t in templates]
    held = most_held(F.col("words"), own([literal(w) for w in distinct]), own([F.lit(span(t, share)) for t in templates]))
    return (containment_join(blocks, templates, share, order).join(blocks, "block").select("block", "template", held.alias("held"))
            .where(F.col("held") >= own([F.lit(needed(w, share)) for w in distinct]))
            .select("block", "template", (F.col("held") / own([F.lit(len(w)) for w in distinct])).alias("containment")))


def license_scan(docs: DataFrame, phrases: dict[str, str] = BASE_PHRASES, notices: list[tuple[str, str]] = NOTICES,
                 share: float = NOTICE_SHARE) -> DataFrame:
    """For each row of ``docs``: doc_id, n_words, places (start and label of each
    base phrase), notices (label and containment of each notice found).

    Texts without words, null included, have neither.  Rows that share id and
    text share the result.
    """
    vocabulary = {w for t in [*phrases.values(), *(n for _, n in notices)] for w in t.split()}
    words = F.col("words")
    texts = (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words_of(F.col("text")).alias("words"))
             .withColumn("known", F.array_intersect(words, literal(sorted(vocabulary)))))
    can_match = holds_enough(F.col("known"), list(phrases.values()), 1) | holds_enough(F.col("known"), [n for _, n in notices], share)
    scanned = saved(texts.select(
        "doc_id", "text_hash", F.size(words).cast("long").alias("n_words"), "known", F.when(can_match, words).alias("words")), "license-words")
    order = rarest_first(scanned, vocabulary)
    phrase_keys = sorted({w for p in phrases.values() for w in prefix(p, 1, order)})
    notice_keys = sorted({w for _, n in notices for w in prefix(n, share, order)})
    longest = max((span(n, share) for _, n in notices), default=1)

    key = F.struct("doc_id", "text_hash")
    matching = scanned.where("words is not null")
    documents = matching.where(F.arrays_overlap("known", literal(phrase_keys))).select(key.alias("block"), "words").dropDuplicates(["block"])
    labels = list(phrases)
    in_place = F.array_sort(F.flatten(F.array(*(
        F.when(F.array_contains("templates", F.lit(i)), F.transform(places(F.col("words"), phrases[label]), lambda at: F.struct(at.alias("at"), F.lit(label).alias("label"))))
        .otherwise(F.expr("cast(array() as array<struct<at:int, label:string>>)")) for i, label in enumerate(labels)))))
    placed = (containment_join(documents, list(phrases.values()), 1, order)
              .groupBy("block").agg(F.collect_set("template").alias("templates"))
              .join(documents, "block").select("block", in_place.alias("places")))

    runs = F.filter(overlapping_runs(words, longest), lambda run: F.arrays_overlap(run, literal(notice_keys)))
    blocks = matching.where(F.arrays_overlap("known", literal(notice_keys))).select(key.alias("row"), F.explode(runs).alias("words")).distinct()
    blocks = blocks.select(F.struct("row", F.xxhash64("words")).alias("block"), "words")
    names = F.element_at(literal([label for label, _ in notices]), F.col("template") + 1)
    noticed = (notices_found(blocks, [n for _, n in notices], share, order)
               .groupBy(F.col("block.row").alias("block")).agg(F.collect_set(F.struct(names.alias("label"), "containment")).alias("notices")))

    found = placed.join(noticed, "block", "full").select(
        F.col("block.doc_id").alias("found_id"), F.col("block.text_hash").alias("found_hash"), "places", "notices")
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash"))
    return scanned.join(found, same, "left").select(
        "doc_id", "n_words",
        F.coalesce("places", F.expr("cast(array() as array<struct<at:int, label:string>>)")).alias("places"),
        F.coalesce("notices", F.expr("cast(array() as array<struct<label:string, containment:double>>)")).alias("notices"))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of every document.

    base_labels and the n_base, first_word and last_word of their places come
    from the base phrases; labels adds those of whole notices.  score is the
    best containment found, 0 if none.
    """
    found = license_scan(read(spark, folder, "documents"))
    base = F.array_distinct("places.label")
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.at").cast("long").alias("first_word"), F.array_max("places.at").cast("long").alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.col("notices.label"))), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.containment"), F.lit(0.0))).alias("score"))
