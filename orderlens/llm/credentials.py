"""Find credentials and tell live-looking ones from widely copied examples.

Texts are scanned once for assignments (`password=...`), access key ids and
long hexadecimal strings, and for tokens in formats of their own.  The
secrets found are hashed and counted over the whole corpus by distinct
repositories and owners.  A secret held by few owners, in few repositories,
looks live; one that many owners hold, or that one owner's repositories repeat
all over, is an example that people copied.  Tokens in formats of their own are
reported only where they look live.

Counting goes in steps (repository and owner, then owner, then secret), each
combined on the executors first, so a secret copied a billion times is no
burden for one task.

Defined cases: null texts are empty, texts without secrets return zeros and
empty strings, repeated rows each get their result and count as one
repository, a null owner is an owner, an empty table gives an empty result,
further columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import cut_lineage

KINDS = ("assign", "access", "hex", "provider", "private_key")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Token formats that name their provider, each with a text that must occur before it is searched.
_PROVIDER = (
    ("gh", re.compile(r"gh[pousr]_[A-Za-z0-9]{36,}")),
    ("xox", re.compile(r"xox[abprs]-[A-Za-z0-9-]{10,}")),
    ("sk_live_", re.compile(r"sk_live_[A-Za-z0-9]{16,}")),
    ("eyJ", re.compile(r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}")),
)
_KEY_BEGIN = re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----")
_KEY_END = re.compile(r"-----END [A-Z ]*PRIVATE KEY-----")
_BLANK_LINE = re.compile(r"\n[^\S\n]*\n")
_KEY_SPACE = re.compile(r"\s|\\[nrt]")  # also as written in quoted strings

SPAN = pa.struct(
    [("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64()), ("secret", pa.string())]
)
SCAN_SCHEMA = (
    "doc_id long, owner string, n_assign long, n_access long, n_hex long, base_sha256 string, "
    "spans array<struct<kind:int,start:long,end:long,secret:string>>"
)


def _private_keys(text: str) -> Iterator[tuple[int, int, str]]:
    """(start, end, key without white space) of every private key, BEGIN and END lines included.

    A key without an END line reaches to the next blank line or marker.
    """
    for begin in _KEY_BEGIN.finditer(text):
        stop = text.find("-----", begin.end())
        closing = _KEY_END.match(text, stop) if stop >= 0 else None
        if closing:
            end = closing.end()
        else:
            stop = len(text) if stop < 0 else stop
            blank = _BLANK_LINE.search(text, begin.end(), stop)
            end = stop = blank.start() if blank else stop
        yield begin.start(), end, _KEY_SPACE.sub("", text[begin.end() : stop])


def find_spans(text: str) -> list[tuple[int, int, int, str]]:
    """(kind's place in KINDS, start, end, secret) in code points, by start and then kind."""
    found = []
    lowered = text.lower()
    if any(word in lowered for word in _ASSIGN_WORDS):
        for m in _ASSIGN.finditer(text):
            if len(m[2]) >= 6:
                found.append((0, m.start(), m.end(), m[2]))
    if "AKIA" in text:
        found += [(1, m.start(), m.end(), m[0]) for m in _ACCESS.finditer(text)]
    found += [(2, m.start(), m.end(), m[0]) for m in _HEX.finditer(text)]
    for sign, pattern in _PROVIDER:
        if sign in text:
            found += [(3, m.start(), m.end(), m[0]) for m in pattern.finditer(text)]
    if "PRIVATE KEY-----" in text:
        found += [(4, *key) for key in _private_keys(text)]
    return sorted(found, key=lambda s: (s[1], s[0]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns: list[list] = [[] for _ in range(5)]
        for text in batch.column("text"):
            spans = find_spans(text.as_py() or "")
            base = [s for s in spans if s[0] < 3]
            for k in range(3):
                columns[k].append(sum(s[0] == k for s in base))
            listed = ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b, _ in base)
            columns[3].append(hashlib.sha256(listed.encode()).hexdigest())
            columns[4].append(
                [
                    {"kind": k, "start": a, "end": b, "secret": hashlib.sha256(s.encode()).hexdigest()}
                    for k, a, b, s in spans
                ]
            )
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id").cast(pa.int64()),
                batch.column("owner").cast(pa.string()),
                *[pa.array(c, pa.int64()) for c in columns[:3]],
                pa.array(columns[3], pa.string()),
                pa.array(columns[4], pa.list_(SPAN)),
            ],
            ["doc_id", "owner", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
        )


def ownership(spans: DataFrame) -> DataFrame:
    """secret, owners and repositories, from rows of secret, owner and repository."""
    return (
        spans.groupBy("secret", "owner", "repository")
        .agg(F.lit(1).alias("one"))
        .groupBy("secret", "owner")
        .agg(F.count(F.lit(1)).alias("repositories"))
        .groupBy("secret")
        .agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories"))
    )


def secret_scan(
    docs: DataFrame, owner: str = "source", most_owners: int = 2, most_repositories: int = 20
) -> DataFrame:
    """Per document: counts per kind, digest of the base spans, all spans, and live-looking ones.

    A document is a repository and `owner` names the column of its owner.  A
    secret held by at most `most_owners` owners in at most `most_repositories`
    repositories looks live.  `owners` and `repositories` are those of the
    document's most widely held listed secrets, 0 without any.
    """
    scanned = cut_lineage(
        docs.select("doc_id", F.col(owner).cast("string").alias("owner"), "text").mapInArrow(
            _scan, SCAN_SCHEMA
        )
    )
    spans = scanned.select("doc_id", "owner", F.explode("spans").alias("s")).select(
        "doc_id", "owner", "s.*"
    )
    held = ownership(spans.withColumnRenamed("doc_id", "repository"))
    live = (F.col("owners") <= most_owners) & (F.col("repositories") <= most_repositories)
    names = F.array(*[F.lit(k) for k in KINDS])
    distinct = spans.select("doc_id", "kind", "start", "end", "secret").distinct()
    judged = (
        distinct.join(held, "secret")
        .withColumn("live", live)
        .where(F.col("live") | (F.col("kind") < 3))
        .groupBy(F.col("doc_id").alias("judged_id"))
        .agg(
            F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("listed"),
            F.count_if("live").alias("live_spans"),
            F.max("owners").alias("owners"),
            F.max("repositories").alias("repositories"),
        )
    )
    listed = F.transform(
        "listed", lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])
    )
    return scanned.join(judged, F.col("doc_id") == F.col("judged_id"), "left").select(
        "doc_id",
        "n_assign",
        "n_access",
        "n_hex",
        "base_sha256",
        F.coalesce(F.array_join(listed, ","), F.lit("")).alias("spans"),
        F.coalesce("live_spans", F.lit(0)).cast("long").alias("n_live"),
        F.coalesce("owners", F.lit(0)).cast("long").alias("owners"),
        F.coalesce("repositories", F.lit(0)).cast("long").alias("repositories"),
    )
