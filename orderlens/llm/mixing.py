"""Mix document sources to target weights by words, exactly and repeatably.

Every document gets a hash-random key; within its source, documents are
taken in key order until the source's word budget is met.  The running word
count comes from distributed prefix sums, so a source holding most of the
corpus is spread over all executors.  A budget above the source's size
repeats the whole source (an epoch) before the final cut.

Defined cases: a null text has size 0, a null source is a source of its own
that sorts last, an empty table gives an empty mix, and repeated rows count
each.  Further columns of the input are ignored by `mix_sources` and kept by
`mixed_documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.prefix_sums import running_total
from orderlens.llm.text import SPACE, word_count
from orderlens.session import cut_lineage

WEIGHTS = (5.0, 2.0, 1.0)


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...], share: float, most_epochs: float
) -> DataFrame:
    """Word targets per source from (source key, source_size) rows.

    Sources in key order take `weights` in turn.  Together they get `share`
    times all words, divided by weight; no source gets more than
    `most_epochs` times its size, and what it can't use goes to the others by
    weight.  The level at which sources are capped is found by sorting them by
    the level they could bear.  There is one row per source.
    """
    place = F.row_number().over(Window.orderBy("__source"))
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(place - 1, F.lit(len(weights))) + 1)
    )
    capped = sizes.withColumn("__weight", weight).withColumn(
        "__cap", F.col("source_size") * F.lit(float(most_epochs))
    )
    by_level = Window.orderBy(F.col("__cap") / F.col("__weight"), "__source")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything) * F.lit(float(share))
    level = (total - F.coalesce(F.sum("__cap").over(before), F.lit(0.0))) / F.sum(
        "__weight"
    ).over(onward)
    levels = capped.withColumns(
        {"__level": level, "__cap_order": F.row_number().over(by_level)}
    )
    # The first source that can bear more than the level left for it sets the level for all after it.
    common = F.min(
        F.when(
            F.col("__cap") / F.col("__weight") > F.col("__level"),
            F.struct("__cap_order", "__level"),
        )
    ).over(everything)["__level"]
    return (
        levels.withColumn("__common", common).select(
            F.col("__source").alias("__target_source"),
            "source_size",
            F.least(
                F.col("__cap"),
                F.coalesce(F.col("__common") * F.col("__weight"), F.col("__cap")),
            ).alias("target"),
        )
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = 1.5,
    most_epochs: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """Per document, how many of its words the mix takes.

    Returns doc_id, size, source_size, target, taken (words, repeats counted)
    and epochs (whole copies taken).  A source's taken words add up to its
    target rounded to a whole number: the document at the cut gives only its
    first words.
    """
    source = F.when(F.col("source").isNull(), "1").otherwise(F.concat(F.lit("0"), "source"))
    sized = cut_lineage(
        docs.select("doc_id", source.alias("__source"), word_count(F.col("text")).alias("size"))
    )
    totals = sized.groupBy("__source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, weights, share, most_epochs)
    placed = running_total(
        sized,
        "__source",
        F.col("size"),
        F.xxhash64(F.lit(seed), "doc_id", "size"),
        [F.col("doc_id"), F.col("size")],
        "__words_before",
    )
    budget = F.round("target").cast("long")
    epochs = F.when(
        F.col("source_size") > 0, F.floor(budget / F.col("source_size"))
    ).otherwise(F.lit(0))
    rest = budget - F.col("epochs") * F.col("source_size") - F.col("__words_before")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return (
        placed.join(targets, F.col("__source") == F.col("__target_source"))
        .withColumn("epochs", epochs.cast("long"))
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("epochs") * F.col("size") + part).cast("long").alias("taken"),
            "epochs",
        )
    )


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself, in the columns of `docs`: a document taken twice occurs twice.

    The document at a source's cut keeps the text up to its last taken word.
    Documents without words carry no weight and are left out.  Ids must be
    unique.
    """
    taken = mix_sources(docs, **settings).select(
        F.col("doc_id").alias("__mixed_id"),
        F.col("size").alias("__size"),
        F.col("taken").alias("__taken"),
    )
    copies = F.ceil(F.col("__taken") / F.col("__size")).cast("int")
    rows = (
        docs.join(taken.where(F.col("__taken") > 0), F.col("doc_id") == F.col("__mixed_id"))
        .withColumn("__copy", F.explode(F.sequence(F.lit(1), copies)))
        .withColumn("__words", F.col("__taken") - (F.col("__copy") - 1) * F.col("__size"))
    )
    body = F.ltrim(F.col("text"), F.lit(" \t\n\x0b\f\r"))
    pieces = F.split(body, SPACE + "+", F.col("__words").cast("int") + 1)
    head = F.left(body, F.length(body) - F.length(F.element_at(pieces, -1)))
    text = F.when(F.col("__words") >= F.col("__size"), F.col("text")).otherwise(head)
    rows = rows.withColumn("text", text)
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rows.select(*docs.columns)
