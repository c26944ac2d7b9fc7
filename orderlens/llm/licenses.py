"""Find licence notices by an exact set-similarity join with templates.

A text block (a run of words) matches a template when it holds at least
`threshold` of the template's distinct words.  Blocks overlap and take no
notice of line ends, so a notice wrapped over several lines lies whole in one
of them.  Words are ordered by how many blocks of the corpus hold them,
rarest first.  A matching block must share one of the
template's first few words in that order (prefix filter), must be long
enough (length filter), and must have enough words left after the first
shared one (positional filter).  The pairs left are counted exactly: the
shared words must stand close together, and the words that tell the licence
from others must be among them, each next to a neighbour it has in the
template.  So "the Apache License" is no MIT notice, whatever else it shares.

Set phrases are found apart from that, wherever their words stand in a row.

Defined cases: null texts are empty, texts without notices get empty labels
and score 0, repeated rows each get their result, an empty table gives an
empty result, further columns are ignored.  All work uses built-in Spark
functions.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.session import cut_lineage

#: Everything but digits, letters a-z and characters beyond ASCII separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that name a licence by themselves, with their labels.
PHRASES: dict[str, str] = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Licence notices, (label, text, words without which it is another licence).
TEMPLATES: tuple[tuple[str, str, str], ...] = (
    ("mit", "released under the mit license", "mit"),
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
        "permission this",
    ),
    ("apache-2.0", "licensed under the apache license version 2 0", "apache 2"),
    (
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted",
        "redistribution",
    ),
    ("gpl", "this work is licensed under the gnu general public license version 3", "general public"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla 2"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "nc"),
    ("reserved", "all rights reserved", "all reserved"),
)

#: A notice may be this many times as long as its template, counted in words.
SPREAD = 1.5


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS), lambda w: w != "")


def phrase_places(docs: DataFrame, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """doc_id, n_words, n_base, first_word, last_word and the labels of phrases found in a row."""
    w = F.col("__words")

    def starts(phrase: str) -> Column:
        parts = phrase.split(" ")

        def here(i: Column) -> Column:
            found = F.get(w, i) == parts[0]
            for k, part in enumerate(parts[1:], 1):
                found = found & (F.get(w, i + k) == part)
            return found

        places = F.filter(F.sequence(F.lit(0), F.size(w) - len(parts)), here)
        possible = (F.size(w) >= len(parts)) & F.array_contains(w, parts[-1])
        return F.when(possible, places).otherwise(F.array().cast("array<int>"))

    found = docs.select("doc_id", _words(F.col("text")).alias("__words")).select(
        "doc_id",
        F.size(w).cast("long").alias("n_words"),
        *[starts(phrase).alias(f"__p{k}") for k, phrase in enumerate(phrases)],
    )
    columns = [F.col(f"__p{k}") for k in range(len(phrases))]
    places = F.concat(*columns)
    labels = [
        F.when(F.size(c) > 0, F.lit(label)) for c, label in zip(columns, phrases.values(), strict=True)
    ]
    return found.select(
        "doc_id",
        "n_words",
        F.size(places).cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"),
        F.array_max(places).cast("long").alias("last_word"),
        F.array_compact(F.array(*labels)).alias("phrase_labels"),
    )


def word_blocks(docs: DataFrame, reach: int) -> DataFrame:
    """doc_id, block and words: runs of 2 * `reach` words, a new one every `reach` words.

    Any `reach` words in a row lie whole in one block.
    """
    words = F.col("__words")
    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - 1, F.lit(0)), F.lit(reach))
    runs = F.transform(starts, lambda k: F.slice(words, k + 1, 2 * reach))
    return (
        docs.select("doc_id", _words(F.col("text")).alias("__words"))
        .select("doc_id", F.posexplode(runs))
        .toDF("doc_id", "block", "words")
    )


def _marks(text: str, telling: str) -> list[list[str]]:
    """For every telling word, the pairs it forms with its neighbours in the template."""
    words = text.split(" ")
    pairs = list(zip(words, words[1:]))
    return [[f" {a} {b} " for a, b in pairs if word in (a, b)] for word in telling.split(" ")]


def template_matches(
    docs: DataFrame,
    templates: tuple[tuple[str, str, str], ...] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Blocks that hold enough of a template: doc_id, block, template, containment."""
    spark = docs.sparkSession
    sets = [sorted(set(text.split(" "))) for _, text, _ in templates]
    vocabulary = sorted({w for s in sets for w in s})
    known = F.array(*[F.lit(w) for w in vocabulary])
    need = [math.ceil(round(threshold * len(s), 9)) for s in sets]
    spans = [math.ceil(SPREAD * len(text.split(" "))) for _, text, _ in templates]
    reach = max(spans)
    tellings = [
        reduce(and_, [F.array_contains("tokens", w) for w in telling.split(" ")])
        for _, _, telling in templates
    ]
    blocks = cut_lineage(
        word_blocks(docs, reach)
        .select("doc_id", "block", "words", F.array_intersect("words", known).alias("tokens"))
        .where(F.size("tokens") >= min(need))
        .where(reduce(or_, [(F.size("tokens") >= n) & t for n, t in zip(need, tellings, strict=True)]))
    )
    # One row per template word: bounded by the templates, not by the corpus.
    counted = {
        r["token"]: r["count"]
        for r in blocks.select(F.explode("tokens").alias("token")).groupBy("token").count().collect()
    }
    order = sorted(vocabulary, key=lambda w: (counted.get(w, 0), w))
    rank = {w: k for k, w in enumerate(order, 1)}
    index = spark.createDataFrame(
        [
            (rank[w], t, place, len(s), need[t], [rank[x] for x in s], s, spans[t], _marks(*templates[t][1:]))
            for t, s in enumerate(sets)
            for place, w in enumerate(sorted(s, key=rank.get)[: len(s) - need[t] + 1])
        ],
        "token int, template int, t_place int, t_size int, need int, t_tokens array<int>, "
        "t_words array<string>, span int, marks array<array<string>>",
    )
    ranks = F.array(*[F.lit(w) for w in order])
    ranked = blocks.select(
        "doc_id",
        "block",
        "words",
        F.array_sort(
            F.transform("tokens", lambda w: F.array_position(ranks, w).cast("int"))
        ).alias("tokens"),
    )
    rare = F.array(*[F.lit(r[0]) for r in index.select("token").distinct().collect()])
    probes = ranked.where(F.arrays_overlap("tokens", rare)).select(
        "doc_id", "block", "words", "tokens", F.posexplode("tokens").alias("place", "token")
    )
    left_in_block = F.size("tokens") - F.col("place")
    left_in_template = F.col("t_size") - F.col("t_place")
    shared = F.size(F.array_intersect("tokens", "t_tokens"))

    def shared_from(start: Column) -> Column:
        """How many template words stand within the span from `start`; 0 without the telling ones."""
        near = F.slice("words", start, F.col("span"))
        row = F.concat(F.lit(" "), F.array_join(near, " "), F.lit(" "))
        told = F.forall("marks", lambda pairs: F.exists(pairs, lambda pair: F.contains(row, pair)))
        return F.when(told, F.size(F.array_intersect(near, F.col("t_words")))).otherwise(0)

    close = F.array_max(F.transform(F.sequence(F.lit(1), F.size("words")), shared_from))
    return (
        probes.join(F.broadcast(index), "token")
        .where(F.size("tokens") >= F.col("need"))
        .where(F.least(left_in_block, left_in_template) >= F.col("need"))
        .where(shared >= F.col("need"))
        .withColumn("close", close)
        .where(F.col("close") >= F.col("need"))
        .select("doc_id", "block", "template", (F.col("close") / F.col("t_size")).alias("containment"))
        .distinct()
    )


def license_scan(
    docs: DataFrame,
    templates: tuple[tuple[str, str, str], ...] = TEMPLATES,
    phrases: dict[str, str] = PHRASES,
    threshold: float = 0.8,
) -> DataFrame:
    """Per document: words, phrase places, labels of phrases and of all notices, and a score.

    The score is the largest share of a template found in one block, or 1
    where a set phrase stands.
    """
    names = F.array(*[F.lit(label) for label, _, _ in templates])
    matched = (
        template_matches(docs, templates, threshold)
        .groupBy(F.col("doc_id").alias("__matched_id"))
        .agg(
            F.collect_set(F.get(names, F.col("template"))).alias("__labels"),
            F.max("containment").alias("__containment"),
        )
    )
    none = F.array().cast("array<string>")
    every = F.array_union("phrase_labels", F.coalesce("__labels", none))
    return (
        phrase_places(docs, phrases)
        .join(matched, F.col("doc_id") == F.col("__matched_id"), "left")
        .select(
            "doc_id",
            "n_words",
            "n_base",
            "first_word",
            "last_word",
            F.array_join(F.array_sort(F.array_distinct("phrase_labels")), ",").alias("base_labels"),
            F.array_join(F.array_sort(every), ",").alias("labels"),
            F.when(F.col("n_base") > 0, F.lit(1.0))
            .otherwise(F.coalesce("__containment", F.lit(0.0)))
            .alias("score"),
        )
    )
