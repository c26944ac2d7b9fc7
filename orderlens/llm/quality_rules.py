"""Quality rules as a ledger of failure bits, judged by versioned policies.

Every rule is evaluated once per document.  The ledger keeps the
measurements and one bit per failed rule, so a new policy (a set of rules)
or an ablation (what each rule costs) needs no second look at the texts.

Defined cases: null and blank texts have no words and fail `few_words`;
repeated rows are judged alike; an empty table gives an empty ledger; further
columns are ignored.  All work uses built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.text import keep_rows, words

SYMBOLS = r"[#*$%&|<>]"

#: A document fails a rule where its condition over the measurements holds; bits follow this order.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > 2 * n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
}

#: Policies name the rules that reject a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "v1": ("few_words", "repeated_words"),
    "v2": tuple(RULES),
}


def _repeated_words(ordered: Column) -> Column:
    """Words covered by 3-word windows whose hash occurs twice, from sorted (hash, place) pairs."""
    last = F.size(ordered) - 1

    def has_twin(pair: Column, k: Column) -> Column:
        before = F.get(ordered, k - 1)["hash"]
        after = F.get(ordered, k + 1)["hash"]
        return ((k > 0) & (before == pair["hash"])) | ((k < last) & (after == pair["hash"]))

    places = F.array_sort(F.transform(F.filter(ordered, has_twin), lambda pair: pair["place"]))
    start = F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("covered"))
    return F.aggregate(
        places,
        start,
        lambda seen, place: F.struct(
            place.alias("last"),
            (seen["covered"] + F.least(F.lit(3), place - seen["last"])).alias("covered"),
        ),
        lambda seen: seen["covered"],
    )


def measurements(docs: DataFrame) -> DataFrame:
    """doc_id and the measurements the rules use, from the whole text of every document."""
    text = F.coalesce("text", F.lit(""))
    w = F.col("__words")
    base = docs.select("doc_id", text.alias("__text"), words(F.col("text")).alias("__words"))
    windows = F.when(
        F.size(w) >= 3,
        F.transform(
            F.sequence(F.lit(0), F.size(w) - 3),
            lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)),
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    measured = base.select(
        "doc_id",
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        (F.length("__text") - F.length(F.regexp_replace("__text", SYMBOLS, "")))
        .cast("long")
        .alias("n_symbols"),
        F.filter(
            F.split("__text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
        ).alias("__lines"),
        windows.alias("__windows"),
    )
    h = F.col("__windows")
    pairs = F.array_sort(
        F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("place")))
    )
    return measured.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        F.size("__lines").cast("long").alias("n_lines"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size(F.array_distinct(h)) < F.size(h), pairs).alias("__pairs"),
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_lines",
        "n_dup_lines",
        F.coalesce(_repeated_words(F.col("__pairs")), F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def rule_mask(names: tuple[str, ...], rules: dict[str, str] = RULES) -> int:
    """The bits of the named rules."""
    order = list(rules)
    return sum(1 << order.index(name) for name in names)


def rule_ledger(docs: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """The measurements of every document and `failed_rules`, one bit per failed rule."""
    bits = [
        F.when(F.expr(condition), F.lit(1 << k)).otherwise(F.lit(0)).cast("long")
        for k, condition in enumerate(rules.values())
    ]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measurements(docs).withColumn("failed_rules", failed)


def passes(policy: tuple[str, ...], rules: dict[str, str] = RULES) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed_rules").bitwiseAND(F.lit(rule_mask(policy, rules)).cast("long")) == 0


def ablation(
    ledger: DataFrame,
    policies: dict[str, tuple[str, ...]] = POLICIES,
    rules: dict[str, str] = RULES,
) -> DataFrame:
    """What every rule does in every policy: policy, rule, failing, failing_only_this, kept_without.

    Documents are first counted per combination of failed bits, so the
    report costs one aggregation whatever the number of policies.
    """
    counts = ledger.groupBy("failed_rules").agg(F.count(F.lit(1)).alias("n"))
    parts = [
        F.struct(
            F.lit(policy).alias("policy"),
            F.lit(rule).alias("rule"),
            F.lit(rule_mask(names, rules)).cast("long").alias("mask"),
            F.lit(rule_mask((rule,), rules)).cast("long").alias("bit"),
        )
        for policy, names in policies.items()
        for rule in names
    ]
    rows = counts.select("failed_rules", "n", F.explode(F.array(*parts)).alias("p"))
    failed = F.col("failed_rules").bitwiseAND(F.col("p.mask"))

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("long")

    return rows.groupBy("p.policy", "p.rule").agg(
        total(failed.bitwiseAND(F.col("p.bit")) != 0).alias("failing"),
        total(failed == F.col("p.bit")).alias("failing_only_this"),
        total((failed == 0) | (failed == F.col("p.bit"))).alias("kept_without"),
    )


def without_failures(docs: DataFrame, policy: tuple[str, ...] = POLICIES["v2"]) -> DataFrame:
    """`docs` that pass the policy, columns unchanged."""
    return keep_rows(docs, rule_ledger(docs).where(passes(policy)).select("doc_id"))
