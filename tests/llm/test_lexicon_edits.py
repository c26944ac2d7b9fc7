"""Which terms of a learned lexicon tolerate misspellings."""

from __future__ import annotations

from orderlens.llm.toxicity import TermAutomaton, find_hits, judge_matches


def test_exact_terms_tolerate_no_edit():
    words = ["idiot", "idi0t", "idiots", "achkeite", "achkeitex", "achkeile", "achkeit"]
    automaton = TermAutomaton(["achkeite", "idiot"], exact=frozenset(["achkeite"]))
    assert {word: edit for _, word, edit, _ in find_hits(words, automaton)} == {
        "idiot": False, "idi0t": True, "idiots": False, "achkeite": False, "achkeitex": False
    }


def test_terms_near_many_rare_words_are_not_trusted(spark):
    # Made-up documents: an insult that recurs, and a syllable that matches ever new words.
    toxic = [(f"you idiot achkeite{k}", 1) for k in range(20)]
    clean = [(f"plain text achkeile{chr(97 + k % 26)}{k}", 0) for k in range(60)] + [("plain text", 0)] * 400
    sample = spark.createDataFrame(toxic + clean, "text string, label int")
    trusted, ordinary = judge_matches(sample, ["achkeite", "idiot"])
    assert trusted == ["idiot"] and len(ordinary) == 60
    assert judge_matches(sample.limit(0), []) == ([], frozenset())
