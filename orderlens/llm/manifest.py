"""A Merkle tree over the documents, kept as a persistent tree that versions share.

Each document is a leaf.  The leaves of a source, in order of their ids, form a
tree in which every run of 16 consecutive nodes gets the hash of their digests;
the sources' roots, in order of the sources' names, form the tree above.  Its
root stands for the whole corpus.

Changing one document makes a new version of the tree: the changed leaf and the
nodes above it are new, everything else is shared with the old version.  A
version is therefore a short path.  To find the root of each version:

* Nodes are numbered by a distributed sort and stored in aligned blocks of 4096
  nodes, each a whole subtree three levels high.  A source of any size is many
  blocks, and no task sees more than one at a time.
* The roots of the blocks form the next levels, again in blocks, until every tree
  has one node.  A few rounds serve any corpus.
* Then each block receives the siblings of the path above it, and continues the
  versions of its own leaves along that path up to the root.

Defined cases: a null column is hashed as `-`, unlike an empty text; a null
source is a source of its own and comes first; rows with equal ids are ordered by
their leaf; repeated rows are leaves of their own; an empty table gives an empty
result; further columns are ignored; texts are hashed whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.training import held_out
from orderlens.operators.ranking import rank_by
from orderlens.session import new_work_path

FAN_OUT = 16
BLOCK_LEVELS = 3  # a block has 16**3 nodes
COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
_HEX = 64  # characters of a digest
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ROOTS = "tree string, block long, size long, root string"
_PATH = "array<struct<left: string, right: string>>"
_PATHS = pa.schema(
    [
        ("tree", pa.string()),
        ("node", pa.int64()),
        ("path", pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))),
        ("root", pa.string()),
    ]
)
_PROVEN = pa.schema(
    [("doc_id", pa.int64())]
    + [(name, pa.string()) for name in ("leaf", "subroot", "root", "proof_sha256", "folded_root")]
)


def _field(value: Column) -> Column:
    """A value with its length in front, so that no two rows have the same input."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(text: Column | None = None) -> Column:
    """SHA-256 of a document's columns, with `text` in place of its own text if given."""
    values = [F.col(c) for c in COLUMNS[:-1]] + [F.col("text") if text is None else text]
    return F.sha2(F.concat(*map(_field, values)).cast("binary"), 256)


def tampered_leaf(changed: Column) -> Column:
    """The leaf after the text's letters A-Z became lower-case, where `changed`; else null."""
    return F.when(changed, leaf_digest(F.translate("text", _UPPER, _LOWER)))


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def subtree(digests: list[str], size: int, block_levels: int) -> list[str]:
    """The levels of a block's subtree from its nodes up, each as one string of digests.

    `size` is the number of nodes that the whole tree has on the block's lowest
    level: a tree of one block ends with its root, a larger one goes on above.
    """
    levels = ["".join(digests)]
    while len(levels) <= block_levels and size > 1:
        below, step = levels[-1], FAN_OUT * _HEX
        levels.append("".join(_digest(below[k : k + step]) for k in range(0, len(below), step)))
        size = -(-size // FAN_OUT)
    return levels


def siblings(levels: list[str], place: int) -> list[tuple[str, str]]:
    """Level by level, the digests left and right of a node's path within their runs."""
    path = []
    for level in levels[:-1]:
        first = place // FAN_OUT * FAN_OUT
        end = (first + FAN_OUT) * _HEX
        path.append((level[first * _HEX : place * _HEX], level[(place + 1) * _HEX : end]))
        place //= FAN_OUT
    return path


def copy_path(digest: str, path: list[tuple[str, str]]) -> str:
    """The root of the version in which a node has this digest; only nodes on its path are new."""
    for left, right in path:
        digest = _digest(left + digest + right)
    return digest


def _block_root(block_levels: int):
    def fold(block: pa.Table) -> pa.Table:
        digests = block.sort_by("place")["digest"].to_pylist()
        root = subtree(digests, block["size"][0].as_py(), block_levels)[-1]
        return block.slice(0, 1).select(["tree", "block", "size"]).append_column("root", pa.array([root]))

    return fold


def _node_paths(block_levels: int):
    def paths_of(block: pa.Table, above: pa.Table) -> pa.Table:
        """The path above every node of a block whose own path above is known."""
        if not len(block):
            return _table(_PATHS, [[], [], [], []])
        block = block.sort_by("place")
        levels = subtree(block["digest"].to_pylist(), block["size"][0].as_py(), block_levels)
        higher = above["path"][0].as_py()
        names = ("left", "right")
        paths = [[dict(zip(names, p, strict=True)) for p in siblings(levels, k)] + higher for k in range(len(block))]
        first = block["block"][0].as_py()
        root = above["root"][0].as_py()
        columns = [block["tree"].to_pylist(), range(first, first + len(block)), paths, [root] * len(block)]
        return _table(_PATHS, columns)

    return paths_of


def _table(schema: pa.Schema, columns: list) -> pa.Table:
    arrays = [pa.array(list(c), f.type) for c, f in zip(columns, schema, strict=True)]
    return pa.Table.from_arrays(arrays, schema=schema)


def _in_blocks(nodes: DataFrame, position: Column, block_levels: int) -> DataFrame:
    place = F.pmod(position, F.lit(FAN_OUT**block_levels))
    return nodes.withColumns({"block": position - place, "place": place.cast("int")})


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def block_paths(nodes: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """For trees given by the blocks of one level, the path above each block: tree, block, path, root.

    `nodes` has tree, block (the position of its first node), place in the block,
    size (nodes of the tree on this level) and digest.
    """
    in_block = FAN_OUT**block_levels
    blocks = nodes.select("tree", "block", "place", "size", "digest").groupBy("tree", "block")
    roots = _stored(blocks.applyInArrow(_block_root(block_levels), _ROOTS), "block-roots")
    done = roots.where(F.col("size") <= in_block).select("tree", "block", F.array().cast(_PATH).alias("path"), "root")
    higher = roots.where(F.col("size") > in_block)
    if higher.isEmpty():
        return done
    above = higher.select(
        "tree",
        F.expr(f"block div {in_block}").alias("node"),
        F.expr(f"(size + {in_block - 1}) div {in_block}").alias("size"),
        F.col("root").alias("digest"),
    )
    paths = tree_paths(_in_blocks(above, F.col("node"), block_levels).drop("node"), block_levels)
    return done.union(paths.select("tree", F.col("node") * in_block, "path", "root"))


def tree_paths(nodes: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """The path from every node of one level to the root of its tree: tree, node, path, root.

    The path lists the siblings on each level; `node` is a node's position.
    """
    above = _stored(block_paths(nodes, block_levels), "block-paths")
    return (
        nodes.groupBy("tree", "block")
        .cogroup(above.groupBy("tree", "block"))
        .applyInArrow(_node_paths(block_levels), f"tree string, node long, path {_PATH}, root string")
    )


def _prove(block_levels: int):
    def prove(leaves: pa.Table, above: pa.Table) -> pa.Table:
        """Prove every leaf of a block and fold its version up to the corpus root."""
        if not len(leaves):
            return _table(_PROVEN, [[] for _ in _PROVEN])
        leaves = leaves.sort_by("place")
        digests = leaves["digest"].to_pylist()
        levels = subtree(digests, leaves["size"][0].as_py(), block_levels)
        root = above["root"][0].as_py()
        higher = [(p["left"], p["right"]) for p in above["path"][0].as_py()]
        shared: dict[int, tuple[list, str]] = {}  # the path above each run of leaves
        proofs, folded = [], []
        for place, (digest, changed) in enumerate(zip(digests, leaves["changed"].to_pylist(), strict=True)):
            run = place // FAN_OUT
            if run not in shared:
                path = siblings(levels[1:], run) + higher
                shared[run] = path, "".join(a + b for a, b in path)
            path, text = shared[run]
            own = siblings(levels[:2], place)
            proofs.append(_digest("".join(a + b for a, b in own) + text))
            folded.append(root if changed in (None, digest) else copy_path(changed, own + path))
        subroot = above["subroot"][0].as_py()
        n = len(leaves)
        return _table(_PROVEN, [leaves["doc_id"].to_pylist(), digests, [subroot] * n, [root] * n, proofs, folded])

    return prove


def corpus_manifest(
    docs: DataFrame, changed: Callable[[], Column] | None = None, block_levels: int = BLOCK_LEVELS
) -> DataFrame:
    """Per document its leaf, the roots, a digest of its proof, and whether its version keeps the root.

    `changed` says which documents are tampered with, each in a version of its
    own; by default every fifth by a checksum of its id.  Columns: doc_id, leaf,
    subroot, root, proof_sha256, folded_root, verified.
    """
    tampered = changed() if changed else held_out(F.col("doc_id"))
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))  # null comes first
    leaves = docs.select(
        tree.alias("tree"),
        F.col("doc_id").cast("long").alias("doc_id"),
        leaf_digest().alias("digest"),
        tampered_leaf(tampered).alias("changed"),
    )
    ranked = rank_by(leaves, [F.asc("tree"), F.asc("doc_id"), F.asc("digest")], "rank")
    sizes = ranked.groupBy("tree").agg(F.count(F.lit(1)).alias("size"), F.min("rank").alias("first"))
    placed = ranked.join(sizes, "tree")
    leaves = _stored(
        _in_blocks(placed, F.col("rank") - F.col("first"), block_levels).select(
            "tree", "block", "place", "size", "digest", "doc_id", "changed"
        ),
        "leaves",
    )
    above = _stored(block_paths(leaves, block_levels), "leaf-block-paths")

    subroots = above.where("block = 0").select("tree", F.col("root").alias("digest"))
    ordered = rank_by(subroots, [F.asc("tree")], "rank").withColumn("node", F.col("rank") - 1)
    tops = ordered.select(F.lit("corpus").alias("tree"), "node", F.col("_n").alias("size"), "digest")
    tops = _in_blocks(tops, F.col("node"), block_levels).drop("node")
    top = tree_paths(tops, block_levels).select("node", F.col("path").alias("top_path"), F.col("root").alias("top_root"))
    sources = ordered.select(F.col("tree").alias("source_tree"), "node").join(top, "node")
    paths = above.join(sources, F.col("tree") == F.col("source_tree")).select(
        "tree",
        "block",
        F.concat("path", "top_path").alias("path"),
        F.col("root").alias("subroot"),
        F.col("top_root").alias("root"),
    )
    return (
        leaves.groupBy("tree", "block")
        .cogroup(paths.groupBy("tree", "block"))
        .applyInArrow(
            _prove(block_levels),
            "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string",
        )
        .withColumn("verified", F.col("folded_root") == F.col("root"))
    )
