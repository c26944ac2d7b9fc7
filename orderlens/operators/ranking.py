"""Distributed global ranking and quantile tiles.

``ntile`` over a whole table is a window with no partition key: Spark runs
it in a single task, which does not scale.  ``exact_tiles`` instead sorts
with range partitioning (Spark samples the keys and splits the sort across
all executors), numbers rows inside each sorted partition, and adds the
sizes of the partitions before it.  The partition sizes form a table with
one row per shuffle partition, so broadcasting it is bounded by the
configured partition count, not by the data.

Only the columns that decide the order are sorted.  A tile is then told by
comparing a row with the last key of each tile, so whole rows stay where they are.

Every ordering is total: ties in the value are broken by an id column, so
ranks and tiles are the same at any partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import cut_lineage

MOST_GROUPS = 1000  # of approximate tiles; bounds the marks that are ranked in one task
_ROW_BITS = 33  # monotonically_increasing_id puts the partition id above bit 33
_ROW_MASK = (1 << _ROW_BITS) - 1


def _idiv(a: Column, b: Column) -> Column:
    """Exact floor division of non-negative integers."""
    return F.call_function("div", a, b)


def rank_by(df: DataFrame, order: list[Column], rank_col: str) -> DataFrame:
    """Add ``rank_col`` (1..n) and ``_n`` (row count) for a total ``order``.

    The sorted rows are checkpointed to the shared folder so that the
    partition sizes and the row numbers are taken from the same
    materialised data.
    """
    pos = "_pos"
    ordered = df.orderBy(*order).withColumn(pos, F.monotonically_increasing_id())
    ordered = cut_lineage(ordered)
    part = F.shiftright(F.col(pos), _ROW_BITS)
    sizes = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
        F.sum("_size").over(Window.partitionBy()).alias("_n"),
    )
    ranked = ordered.join(F.broadcast(offsets), part == F.col("_part"))
    return ranked.withColumn(
        rank_col, F.col("_offset") + F.col(pos).bitwiseAND(F.lit(_ROW_MASK)) + 1
    ).drop(pos, "_part", "_offset")


def _order_key(value: str, id_col: str, descending: bool) -> Column:
    """A struct whose natural order is (value asc/desc, nulls last, id asc)."""
    v = F.col(value)
    return F.struct(v.isNull().alias("f0"), (-v if descending else v).alias("f1"), F.col(id_col).alias("f2"))


def _tile_ends(tiles: int) -> list[Column]:
    """Rank of the last row of every tile but the highest, among ``_n`` rows.

    With ``q, m = divmod(n, tiles)`` the first ``m`` tiles hold ``q + 1`` rows
    and the rest ``q``, matching SQL ``NTILE``.
    """
    size, larger = _idiv(F.col("_n"), F.lit(tiles)), F.pmod("_n", F.lit(tiles))
    return [size * j + F.least(larger, F.lit(j)) for j in range(1, tiles)]


def _keys_at_ends(ranked: DataFrame, key: str, tiles: int) -> DataFrame:
    """One row with a struct of the first key at or after each tile's end."""
    return ranked.agg(
        F.struct(
            *[F.min(F.when(F.col("_rank") >= e, F.col(key))).alias(f"c{j}") for j, e in enumerate(_tile_ends(tiles))]
        )
    )


def _add_tiles(keyed: DataFrame, cuts: Column, out: str, tiles: int) -> DataFrame:
    """Add ``out``: one more than the number of tiles that end before the row's ``_key``."""
    tile = F.lit(1)
    for j in range(tiles - 1):
        tile = tile + (cuts[f"c{j}"] < F.col("_key")).cast("int")
    return keyed.withColumn(out, tile).drop("_key")


def exact_tiles(
    df: DataFrame,
    value: str,
    id_col: str,
    out: str,
    tiles: int = 4,
    descending: bool = False,
) -> DataFrame:
    """Add ``out``: exact ``NTILE(tiles)`` over (value, id), nulls last; ids are unique.

    ``df`` is read twice, for its keys and for its rows, so it should be stored.
    """
    keyed = df.withColumn("_key", _order_key(value, id_col, descending))
    order = [F.asc(f"_key.{field}") for field in ("f0", "f1", "f2")]
    ranked = rank_by(keyed.select("_key"), order, "_rank")
    at_ends = ranked.where(F.col("_rank").isin(*_tile_ends(tiles)))
    return _add_tiles(keyed, _keys_at_ends(at_ends, "_key", tiles).scalar(), out, tiles)


def tile_cuts(keyed: DataFrame, key: str, id_col: str, tiles: int, marks: int = 500) -> DataFrame:
    """One row holding the last key of every tile but the highest, found from all rows.

    Rows are dealt into one group per shuffle partition, up to ``MOST_GROUPS``, by
    a hash of their id.
    Every group is sorted on its own and represented by about ``marks`` evenly
    spaced keys, each standing for the rows since the one before.  The cuts are
    read off all marks in order; their rank is off by less than
    ``rows / marks``, and not at all in groups of up to ``marks`` rows.
    """
    groups = int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    group = F.pmod(F.xxhash64(id_col), F.lit(groups)).alias("_group")
    in_group = Window.partitionBy("_group")
    step = F.ceil(F.col("_size") / marks)
    left_over = F.pmod("_place", step)
    marked = (
        keyed.select(group, F.col(key).alias("_mark"))
        .withColumn("_place", F.row_number().over(in_group.orderBy("_mark")))
        .withColumn("_size", F.count(F.lit(1)).over(in_group))
        .where((left_over == 0) | (F.col("_place") == F.col("_size")))
        .select("_mark", F.when(left_over == 0, step).otherwise(left_over).alias("_rows"))
    )
    # The windows below see the marks only: at most `marks` + 1 rows per group.
    ranked = marked.withColumn("_rank", F.sum("_rows").over(Window.orderBy("_mark"))).withColumn(
        "_n", F.sum("_rows").over(Window.partitionBy())
    )
    return _keys_at_ends(ranked, "_mark", tiles)


def approximate_tiles(
    df: DataFrame,
    value: str,
    id_col: str,
    out: str,
    tiles: int = 4,
    descending: bool = False,
    marks: int = 500,
) -> DataFrame:
    """Add ``out``: tiles over (value, id) from approximate cuts (see ``tile_cuts``).

    Only narrow keys are shuffled and sorted; scoring the rows is a
    comparison with ``tiles - 1`` keys.  A tile can be off by one near a
    boundary, by less than ``1 / marks`` of all rows.
    """
    keyed = df.withColumn("_key", _order_key(value, id_col, descending))
    return _add_tiles(keyed, tile_cuts(keyed, "_key", id_col, tiles, marks).scalar(), out, tiles)
