"""Corpus operators against brute force, on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderlens.llm import (
    credentials,
    exact_dedup,
    licenses,
    line_quality,
    mixing,
    ngram_join,
    packing,
    quality_rules,
    repeats,
    toxicity,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, size long"


def _corpus() -> list[tuple]:
    """Made-up prose with copies, near copies, a shared passage, nulls and blanks."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(400)]

    def prose(n: int) -> list[str]:
        return rng.choices(vocabulary, k=n)

    texts: list[str | None] = [None, "", " \t\n", "one", "one two", "One  Two"]
    passage = " ".join(prose(60))
    for k in range(40):
        w = prose(rng.randint(40, 160))
        texts.append("\n".join([" ".join(w[:30]), " ".join(w[30:])]))
        if k % 4 == 0:
            texts.append(" ".join(w))
            near = list(w)
            near[len(near) // 2] = "changed"
            texts.append(" ".join(near))
        if k % 10 == 0:
            texts.append(" ".join(prose(20)) + " " + passage + " " + " ".join(prose(20)))
    texts.append(" ".join(prose(5000)))
    return [(i, t, None, [None, "a", "b", "c"][i % 4], None, 0.5, 1) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_corpus(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    return {row[0]: row[1] or "" for row in _corpus()}


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_rule_measurements(docs, texts, nothing):
    ledger = quality_rules.rule_ledger(docs)
    for r in ledger.collect():
        w = WORD.findall(texts[r.doc_id])
        windows = Counter(zip(w, w[1:], w[2:]))
        covered = {
            i + k for i in range(len(w) - 2) for k in range(3) if windows[tuple(w[i : i + 3])] > 1
        }
        assert (r.n_words, r.n_repeat_words) == (len(w), len(covered))
        assert bool(r.failed_rules & 1) == (len(w) < 50)
    report = {(r.policy, r.rule): r for r in quality_rules.ablation(ledger).collect()}
    kept = ledger.where(quality_rules.passes(("repeated_words",))).count()
    assert report["v1", "few_words"].kept_without == kept
    assert quality_rules.rule_ledger(nothing).count() == 0


def test_license_notices(spark, nothing):
    rows = [
        (1, "x\nReleased under the MIT License.\ny", None, None, None, 0.1, 1),
        (2, "All rights reserved. CC-BY, cc by cc by", None, None, None, 0.1, 1),
        (3, None, None, None, None, 0.1, 1),
    ]
    found = {r.doc_id: r for r in licenses.license_scan(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (found[1].n_base, found[1].labels, found[1].score) == (0, "mit", 1.0)
    assert (found[2].n_base, found[2].first_word, found[2].last_word) == (4, 0, 7)
    assert found[2].base_labels == "cc-by,reserved"
    assert (found[3].n_words, found[3].first_word, found[3].labels) == (0, None, "")
    assert licenses.license_scan(nothing).count() == 0


def test_license_notices_wrapped_over_lines(spark):
    bsd = (
        "/* Redistribution and use in source and binary forms, with or without\n"
        " * modification, are permitted provided that the following conditions are met: */"
    )
    mpl = (
        "# This Source Code Form is subject to the terms of the Mozilla Public\n"
        "# License, v. 2.0. If a copy of the MPL was not distributed with this file"
    )
    filler = "word " * 45  # the notice begins near the end of a run of words
    rows = [(i, t, None, None, None, 0.1, 1) for i, t in enumerate([bsd, mpl, filler + bsd, filler + mpl])]
    found = {r.doc_id: r for r in licenses.license_scan(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [found[i].labels for i in range(4)] == ["bsd", "mpl-2.0", "bsd", "mpl-2.0"]


def test_license_notices_name_their_own_license(spark):
    notices = {
        "Licensed under CC BY 4.0": "cc-by",
        "Licensed under CC BY-NC 4.0": "cc-by,cc-by-nc",
        "Released under the Apache License": "",
        "Released under the terms of the MIT License": "mit",
        "GNU General Public License, version 2.0": "gpl",
        "Licensed under the GNU General Public License, version 2.0": "gpl",
        "Licensed under the Apache License, Version 2.0": "apache-2.0",
        "subject to the terms of the Mozilla Public License, v. 1.1": "",
        "Released " + "a " * 30 + "under " + "a " * 30 + "the MIT " + "a " * 30 + "license": "",
    }
    rows = [(i, t, None, None, None, 0.1, 1) for i, t in enumerate(notices)]
    found = {r.doc_id: r for r in licenses.license_scan(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {t: found[i].labels for i, t in enumerate(notices)} == notices


def test_secrets_copied_by_many_owners_are_examples(spark, nothing):
    # The credentials below are made up for this test.
    own, shared = "AKIA" + "Q7" * 8, "AKIA" + "EXAMPLE1" * 2
    provider = "ghp_" + "a1B2" * 9
    rows = [(i, f"key {shared}", None, f"s{i}", None, 0.1, 1) for i in range(5)]
    rows.append((9, f"password='hunter22' {own} {provider}", None, "s9", None, 0.1, 1))
    found = {r.doc_id: r for r in credentials.secret_scan(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (found[0].n_access, found[0].n_live) == (1, 0)
    assert (found[9].n_assign, found[9].n_access, found[9].n_live) == (1, 1, 3)
    assert "provider:41:81" in found[9].spans
    assert credentials.secret_scan(nothing).count() == 0


def test_secrets_repeated_all_over_by_one_owner_are_examples(spark):
    # The credentials below are made up for this test.
    shared, own = "ghp_" + "c3D4" * 9, "ghp_" + "e5F6" * 9
    rows = [(i, f"use {shared}", None, "s", None, 0.1, 1) for i in range(4)]
    rows += [(7, f"use {own}", None, "s", None, 0.1, 1), (8, None, None, None, None, 0.1, 1)]
    scan = credentials.secret_scan(spark.createDataFrame(rows, SCHEMA), most_repositories=3)
    found = {r.doc_id: (r.spans, r.n_live, r.owners, r.repositories) for r in scan.collect()}
    assert found == {**dict.fromkeys(range(4), ("", 0, 0, 0)), 7: ("provider:4:44", 1, 1, 1), 8: ("", 0, 0, 0)}


def test_base_spans_match_a_plain_search(spark):
    # Random text made up for this test, rich in almost-credentials.
    rng = random.Random(11)
    bits = ["Password", "api_key", "apikey", "TOKEN", "secret", '"', "'", ":", "=", " ", "\n", "AKIA", "Z9" * 8]
    bits += ["abc123", "é", "0f" * 12, "0f" * 11, "x/+=", "-"]
    texts = {i: "".join(rng.choices(bits, k=rng.randint(0, 60))) for i in range(300)}
    patterns = {
        "assign": r"""(?ai:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        "access": r"(AKIA[A-Z0-9]+)",
        "hex": r"([0-9a-f]+)",
    }
    least = {"assign": 6, "access": 20, "hex": 24}
    rows = [(i, t, None, "s", None, 0.1, 1) for i, t in texts.items()]
    for r in credentials.secret_scan(spark.createDataFrame(rows, SCHEMA)).collect():
        spans = [
            (m.start(), place, f"{kind}:{m.start()}:{m.end()}")
            for place, (kind, pattern) in enumerate(patterns.items())
            for m in re.finditer(pattern, texts[r.doc_id])
            if len(m[1]) >= least[kind]
        ]
        assert r.n_assign + r.n_access + r.n_hex == len(spans)
        assert r.base_sha256 == hashlib.sha256(",".join(s[2] for s in sorted(spans)).encode()).hexdigest()


def test_private_key_is_the_whole_block(spark):
    # The keys below are made up for this test.
    body = "MHcCAQEE" + "IAbCdEfGh0123456" * 6
    key = f"-----BEGIN EC PRIVATE KEY-----\n{body[:64]}\n{body[64:]}\n-----END EC PRIVATE KEY-----"
    own = key.replace("AbCd", "ZyXw")
    rows = [(i, f"see {key}\nthen text {i}", None, f"s{i}", None, 0.1, 1) for i in range(4)]
    rows.append((8, own.replace("\n", "\r\n") + " end", None, "s8", None, 0.1, 1))
    found = {r.doc_id: r for r in credentials.secret_scan(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [found[i].n_live for i in (0, 1, 2, 3, 8)] == [0, 0, 0, 0, 1]
    assert found[8].spans == f"private_key:0:{len(own) + 3}"
    cut = credentials.find_spans(key[:100] + "\n\nmore text")
    assert [s[:3] for s in cut] == [(4, 0, 100)]


def test_mix_meets_targets(docs, texts, nothing):
    rows = mixing.mix_sources(docs).collect()
    taken: Counter = Counter()
    for r in rows:
        assert r.size == len(WORD.findall(texts[r.doc_id])) and 0 <= r.taken <= 2 * r.size
        taken[r.doc_id % 4] += r.taken
    assert all(abs(taken[r.doc_id % 4] - r.target) <= 1 for r in rows)
    assert sorted(rows) == sorted(mixing.mix_sources(docs.repartition(5)).collect())
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    words = Counter()
    for r in mixed.collect():
        words[r.doc_id] += len(WORD.findall(r.text))
    assert words == Counter({r.doc_id: r.taken for r in rows if r.taken})
    assert mixing.mix_sources(nothing).count() == 0


@pytest.mark.parametrize("colliding", [False, True])
def test_exact_copies(docs, texts, nothing, monkeypatch, colliding):
    if colliding:  # texts of equal length share a hash and are chained in their bucket
        monkeypatch.setattr(exact_dedup, "text_hash", lambda body: F.xxhash64(F.length(body)))
    groups: dict[str, list] = {}
    for i, t in texts.items():
        groups.setdefault("".join(WORD.findall(t)), []).append((-len(t), i))
    rows = exact_dedup.exact_duplicates(docs, capacity=4).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        body = "".join(WORD.findall(texts[r.doc_id]))
        assert (r.keep_id, r.group_size) == (min(groups[body])[1], len(groups[body]))
        assert r.text_sha256 == hashlib.sha256(body.encode()).hexdigest()
    assert exact_dedup.without_copies(docs).count() == len(groups)
    assert exact_dedup.exact_duplicates(nothing).count() == 0


def test_repeated_rows_count_once(spark):
    row = (1, "one two three four five six", None, "a", None, 0.1, 1)
    other = (2, "seven eight nine ten eleven twelve", None, "a", None, 0.1, 1)
    once = exact_dedup.without_copies(spark.createDataFrame([row, row, other], SCHEMA))
    assert sorted(r.doc_id for r in once.collect()) == [1, 2]
    near = ngram_join.without_near_copies(once, width=5, percent=80)
    expected = mixing.mixed_documents(spark.createDataFrame([row, other], SCHEMA))
    assert sorted(mixing.mixed_documents(near).collect()) == sorted(expected.collect())


def test_directory_splits_overfull_buckets(spark):
    leading = [0, 0, 0, 1, 1, 1, 8, 15]  # the first four bits of eight hashes
    hashes = [((v << 60 | n) + 2**63) % 2**64 - 2**63 for n, v in enumerate(leading)]
    directory, bits = exact_dedup.grow_directory(spark.createDataFrame([(h,) for h in hashes], "text_hash long"), 5)
    assert bits == 4
    assert {r.slot: r.bucket for r in directory.collect()} == {0: 0, 1: 1, 8: 8, 15: 8}


@pytest.mark.parametrize("small_bucket", [128, 1])
def test_near_copies(docs, texts, nothing, monkeypatch, small_bucket):
    monkeypatch.setattr(ngram_join, "SMALL_BUCKET", small_bucket)  # 1: all by block products
    sets = {}
    for i, t in texts.items():
        w = WORD.findall(t.lower())
        sets[i] = set(zip(w, w[1:], w[2:])) if len(w) > 2 else {tuple(w)} - {()}
    component = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 90 * len(sets[a] | sets[b]):
                old, new = sorted((component[a], component[b]), reverse=True)
                component = {i: new if c == old else c for i, c in component.items()}
    for r in ngram_join.near_copies(docs).collect():
        assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), component[r.doc_id])
    assert ngram_join.near_copies(nothing).count() == 0


@pytest.mark.parametrize("part_rows", [2, 10_000])
def test_repeated_strings(docs, texts, nothing, part_rows):
    raw = {i: t.encode() for i, t in texts.items()}
    seen = Counter(b[k : k + 200] for b in raw.values() for k in range(len(b) - 199))
    for r in repeats.without_repeats(docs, part_rows=part_rows).collect():
        b, till, kept = raw[r.doc_id], 0, bytearray()
        for k in range(len(b)):
            if seen.get(b[k : k + 200], 0) > 1:
                till = k + 200
            if k >= till:
                kept.append(b[k])
        assert r.n_removed == len(b) - len(kept)
        assert r.kept_sha256 == hashlib.sha256(bytes(kept)).hexdigest()
    assert repeats.without_repeats(nothing).count() == 0


def test_packing_plan_places_every_piece():
    rng = random.Random(3)
    counts = Counter(rng.choice([rng.randint(1, 60), rng.randint(1, 1000), 1000]) for _ in range(3000))
    runs = packing.plan_packing(dict(counts), 1000)
    placed: Counter = Counter()
    for times, content in runs:
        assert sum(content) <= 1000
        for length in content:
            placed[length] += times
    assert placed == counts
    bound = -(-sum(s * n for s, n in counts.items()) // 1000)
    assert sum(times for times, _ in runs) <= 1.03 * bound


def test_packed_sequences_are_gapless(docs, nothing):
    rows = packing.pack_documents(docs, capacity=512).collect()
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for slots in sequences.values():
        end = 0
        for offset, length in sorted(slots):
            assert offset == end
            end += length
        assert end <= 512
    assert packing.pack_documents(nothing).count() == 0


def test_classifiers_on_held_out_rows(spark, docs, nothing):
    # Made-up documents: bad ones are strewn with symbols, toxic ones hold an invented insult.
    rng = random.Random(8)
    rows, labels = [], []
    for i in range(400):
        w = ["".join(rng.choices("aeiourstln", k=rng.randint(3, 8))) for _ in range(60)]
        bad, toxic = i % 3 == 0, i % 4 == 0
        if toxic:
            w[rng.randrange(60)] = rng.choice(["grobnik", "grobnick", "grobnik"])
        text = "\n".join(" ".join(x + "###" * bad for x in w[k : k + 20]) for k in (0, 20, 40))
        rows.append((i, text, None, None, None, 0.1, 1))
        labels.append((i, int(not bad), int(toxic)))
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    made = spark.createDataFrame(rows, SCHEMA)
    for score, column in ((line_quality.quality_scores, 1), (toxicity.toxicity_scores, 2)):
        tested = [r for r in score(made, marks).collect() if r.held_out]
        right = sum(r.predicted == labels[r.doc_id][column] for r in tested)
        assert len(tested) > 40 and right >= 0.95 * len(tested)
        assert score(nothing, marks).count() == 0
        odd = score(docs, marks.where(F.lit(False)))
        assert odd.count() == docs.count() and odd.where("score is null").count() == 0


def test_misspelled_terms():
    automaton = toxicity.TermAutomaton(["idiot", "scum", "worthless"])
    found = "idi0t idiots idio diot idioot scvm worthles vorthless orthless worthlezsly".split()
    for word in found:
        assert [h[1] for h in toxicity.find_hits([f"a {word}, b"], automaton)] == [word]
    others = ["idi0tic", "id", "sc", "scvms", "worth", "worthle", "drum"]
    assert not list(toxicity.find_hits([" ".join(others)], automaton))


def test_misspelled_insults_are_toxic(spark):
    # Made-up documents; "zbrok" is an invented insult and "zbrot" an ordinary word.
    rng = random.Random(4)
    rows = []
    for i in range(300):
        w = ["".join(rng.choices("aeiulstn", k=rng.randint(3, 8))) for _ in range(30)]
        w[5] = "zbrok" if i % 4 == 0 else "zbrot" if i % 4 == 1 else w[5]
        rows.append((i, " ".join(w), None, None, None, 0.1, 1))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    rows += [(1000 + i, f"you {w} there", None, None, None, 0.1, 1) for i, w in enumerate(["zbr0k", "zbrot"])]
    scores = toxicity.toxicity_scores(spark.createDataFrame(rows, SCHEMA), labels)
    found = {r.doc_id: r.predicted for r in scores.where("doc_id >= 1000").collect()}
    assert found == {1000: 1, 1001: 0}
