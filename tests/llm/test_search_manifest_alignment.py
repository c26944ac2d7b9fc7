"""Vector search, the corpus manifest and tokenizer alignment against plain Python versions."""

from __future__ import annotations

import hashlib
import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.llm import alignment, manifest, vector_search

DOCS = "doc_id long, text string, lang string, source string, n_chars long, label string"


# --- vector search ------------------------------------------------------------


def plain_search(rows, k):
    numbers = {
        i: [math.floor(64 * x) for x in v]
        for i, v in rows
        if v is not None and all(x is not None and math.isfinite(x) for x in v)
    }
    out = []
    for q in numbers:
        if q % 20 == 0:
            scored = sorted((-sum(map(int.__mul__, numbers[q], v)), i) for i, v in numbers.items() if i != q)
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("n, k", [(0, 20), (1, 20), (15, 20), (700, 20), (700, 3)])
def test_search_equals_plain_search(spark, monkeypatch, n, k):
    monkeypatch.setattr(vector_search, "PART_VECTORS", 150)
    monkeypatch.setattr(vector_search, "GROUP_QUERIES", 10)
    made = np.random.default_rng(n).normal(0, 0.3, (n, 8)).round(2)
    made[: n // 3] = made[0] if n else 0  # a third of all vectors is the same one
    rows = [(i, v.tolist()) for i, v in enumerate(made)]
    if n > 20:
        rows[20] = (20, None)
        rows[40] = (40, [None] + [0.5] * 7)
        rows[60] = (60, [float("nan")] * 8)
        rows[61] = (61, [float("inf")] * 8)
        rows[80] = (80, [0.0] * 8)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("score", F.lit("extra"))
    rows = [(r["vec_id"], r["embedding"]) for r in df.collect()]
    got = vector_search.nearest_vectors(df, F.col("vec_id") % 20 == 0, k)
    assert sorted(map(tuple, got.collect())) == plain_search(rows, k)


def test_search_takes_shorter_vectors_and_large_components(spark):
    rows = [(0, [1000.0, -2.0, 3.0]), (1, [5.0e6]), (2, [5.0e6, 1.0]), (3, []), (3, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vector_search.nearest_vectors(df, F.col("vec_id") == 0).collect()
    assert [tuple(r)[2:] for r in sorted(got, key=lambda r: r["rank"])] == [
        (1, 64000 * 320_000_000), (2, 64000 * 320_000_000 - 128 * 64), (3, 0)
    ]


# --- manifest -----------------------------------------------------------------


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """(root, path of every node) of a list of digests."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, place in zip(paths, places, strict=True):
            run = place // 16 * 16
            path.append((nodes[run:place], nodes[place + 1 : run + 16]))
        nodes = [sha(*nodes[k : k + 16]) for k in range(0, len(nodes), 16)]
        places = [p // 16 for p in places]
    return nodes[0], paths


def plain_manifest(rows):
    def leaf(doc_id, text, lang, source, n_chars):
        fields = [doc_id, source, lang, n_chars, text]
        return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields])

    sources = {}
    for row in rows:
        sources.setdefault(row[3], []).append(row[:5])
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        members = sorted(sources[name], key=lambda r: (r[0], leaf(*r)))
        trees[name] = members, *plain_tree([leaf(*r) for r in members])
    root, tops = plain_tree([trees[n][1] for n in names]) if names else ("", [])
    out = []
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for name, top in zip(names, tops, strict=True):
        members, subroot, paths = trees[name]
        for row, path in zip(members, paths, strict=True):
            node = changed = leaf(*row)
            if zlib.crc32(str(row[0]).encode()) % 5 == 0 and row[1] is not None:
                changed = leaf(row[0], row[1].translate(lower), *row[2:])
            whole = path + top
            for left, right in whole:
                changed = sha(*left, changed, *right)
            proof = sha(*[d for left, right in whole for d in left + right])
            out.append((row[0], node, subroot, root, proof, changed, changed == root))
    return sorted(out)


@pytest.mark.parametrize("n, sources", [(0, 1), (1, 1), (16, 1), (17, 2), (900, 3), (400, 40)])
def test_manifest_equals_plain_trees(spark, n, sources):
    rng = np.random.default_rng(n)
    names = [None, "", "b", "B", "é", *map(str, range(40))][:sources]
    rows = []
    for i in range(n):
        text = [None, "", "Änd Ünd AbC", "plain", "x\ny" * 50][i % 5]
        source = names[0] if rng.random() < 0.4 else names[int(rng.integers(sources))]
        rows.append((i * 7, text, [None, "en"][i % 2], source, None if i % 3 else len(text or ""), "extra"))
    rows += rows[:2]  # repeated rows
    docs = spark.createDataFrame(rows, DOCS)
    got = manifest.corpus_manifest(docs, block_levels=1).collect()  # several rounds of blocks for few rows
    assert sorted(map(tuple, got)) == plain_manifest(rows)


def test_manifest_of_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text", "lang", "source", "n_chars")
    got = manifest.corpus_manifest(docs).collect()
    assert sorted(map(tuple, got)) == plain_manifest([tuple(r) for r in docs.collect()])


# --- alignment ----------------------------------------------------------------


def plain_alignment(rows):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letters = manifest_letters()
    found, counts = [], Counter()
    for doc_id, text in rows:
        groups = []
        if text:
            a = first.encode(" " + text, add_special_tokens=False).ids
            b = second.encode(text)
            bytes_a = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
            bytes_b = [
                bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
                else second.id_to_piece(i).replace("▁", " ").encode()
                for i in b
            ]
            if b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
                group, size_a, size_b = ([], []), 0, 0
                a, b = list(zip(a, bytes_a, strict=True)), list(zip(b, bytes_b, strict=True))
                while a or b:
                    if size_a <= size_b:
                        i, raw = a.pop(0)
                        group[0].append(i)
                        size_a += len(raw)
                    else:
                        i, raw = b.pop(0)
                        group[1].append(i)
                        size_b += len(raw)
                    if size_a == size_b:
                        groups.append(group)
                        group = ([], [])
        links = [(x, y) for g in groups for x in g[0] for y in g[1]]
        counts.update(set(links))
        found.append((doc_id, groups, links))
    best = {}
    for (x, _), n in counts.items():
        best[x] = max(best.get(x, 0), n)
    return sorted(
        (
            doc_id,
            sum(len(g[0]) for g in groups),
            sum(len(g[1]) for g in groups),
            len(groups),
            len(links),
            sum(counts[link] == best[link[0]] for link in links),
            sum(counts[link] for link in links),
            sha(";".join(f"{','.join(map(str, g[0]))}|{','.join(map(str, g[1]))}" for g in groups)) if groups else "",
        )
        for doc_id, groups, links in found
    )


def manifest_letters():
    """How a byte-level vocabulary spells bytes, taken from the tokenizer library itself."""
    from tokenizers import pre_tokenizers

    level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    out = {}
    for code in [*range(128), *range(0x80, 0x7C0, 7), *range(0x80, 0x7C0), *range(0x800, 0xFFFF, 97), *range(0x10000, 0x10FFFF, 9973)]:
        if 0xD800 <= code < 0xE000:
            continue
        raw = chr(code).encode()
        out.update(zip(level.pre_tokenize_str(chr(code))[0][0], raw, strict=True))
    return out


@pytest.mark.parametrize("frequent", [1 << 17, 4])
def test_alignment_equals_plain_alignment(spark, monkeypatch, frequent):
    monkeypatch.setattr(alignment, "FREQUENT", frequent)  # 4: most pairs are joined instead of sent
    texts = [
        None, "", " ", "  ", "a", " a  b\tc \n d", "one▁piece", "zero \x00 byte", "<s> <0x41> <|endoftext|> </s>",
        "Tokenizers align tokenizers, unhappily.", "naïve café \U0001f600　x y \x1c z", "x" * 3000, "don't  can't  12345 1,000.50",
        "\n\n a\r\n\r\n  b   c    d", "日本語のテキスト と русский текст", "internationalization " * 40,
    ]
    rows = [(i, t) for i, t in enumerate(texts * 3)] + [(0, texts[0]), (9, texts[9])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("pairs", F.lit("extra")).repartition(3)
    got = sorted(map(tuple, alignment.align_tokenizers(docs).collect()))
    assert got == plain_alignment(rows)


def test_alignment_of_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text")
    got = sorted(map(tuple, alignment.align_tokenizers(docs).collect()))
    assert got == plain_alignment([tuple(r) for r in docs.collect()])
    assert alignment.align_tokenizers(docs.limit(0)).collect() == []
