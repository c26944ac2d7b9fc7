"""The closest sellers of each category for each customer area."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.plans.base import delivered_orders, priced_items, product_categories
from orderlens.plans.delivery import EARTH_RADIUS_KM, great_circle_km, zip_centres
from orderlens.session import cut_lineage

#: Cells per turn of longitude, from fine to coarse: about 80, 310 and 1,250 km wide at the equator.
GRIDS = (512, 128, 32)


def sellers_of_categories(
    orders: DataFrame, items: DataFrame, products: DataFrame, translations: DataFrame | None, sellers: DataFrame
) -> DataFrame:
    """Which sellers sell which categories, by delivered orders: seller_id, zip, category."""
    sold = (
        priced_items(items)
        .join(delivered_orders(orders).select("order_id"), "order_id", "left_semi")
        .select("seller_id", "product_id")
        .distinct()
        .join(product_categories(products, translations), "product_id")
        .select("seller_id", F.col("category_english").alias("category"))
        .distinct()
    )
    return sold.join(sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("zip")), "seller_id")


def _cell(degrees: Column, cells: int) -> Column:
    return F.floor(degrees * cells / 360).cast("int")


def _reach_km(lat: Column, lng: Column, cells: int) -> Column:
    """Distance from a place within which the 3 x 3 cells around it hold everything."""
    width = 360 / cells
    lat_left, lng_left = (F.pmod(x, F.lit(width)) for x in (lat, lng))
    north_south = F.radians(width + F.least(lat_left, width - lat_left)) * EARTH_RADIUS_KM
    aside = F.radians(width + F.least(lng_left, width - lng_left))
    return F.least(north_south, EARTH_RADIUS_KM * F.asin(F.cos(F.radians(lat)) * F.sin(aside)))


def _nearest(pairs: DataFrame, n: int) -> DataFrame:
    """The n nearest sellers of every area and category, from candidate pairs of places."""
    km = great_circle_km(F.col("lat"), F.col("lng"), F.col("s_lat"), F.col("s_lng"))
    order = Window.partitionBy("zip_code", "category").orderBy("distance_km", "seller_id")
    return (
        pairs.withColumn("distance_km", km)
        .withColumn("seller_rank", F.row_number().over(order))
        .where(F.col("seller_rank") <= n)
    )


def nearest_sellers(customers: DataFrame, selling: DataFrame, geolocation: DataFrame, n: int = 3) -> DataFrame:
    """For every customer zip prefix and category, the n closest sellers by great-circle distance.

    ``selling`` is the result of ``sellers_of_categories``.  Places lie on a grid.
    Each area first looks into its own cell and the eight around it.  If the n-th
    seller found is nearer than anything outside can be, the search is over;
    otherwise it goes on in coarser cells, and at last everywhere.  Only the n
    first sellers of a prefix and category can be among the nearest, so no more
    are kept.  Areas and sellers without a known place are left out.
    """
    centres = cut_lineage(zip_centres(geolocation))
    in_prefix = Window.partitionBy("zip", "category").orderBy("seller_id")
    places = cut_lineage(
        selling.withColumn("_place", F.row_number().over(in_prefix))
        .where(F.col("_place") <= n)
        .join(centres, "zip")
        .select("category", "seller_id", F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng"))
    )
    areas = customers.select(F.col("customer_zip_code_prefix").alias("zip")).distinct().join(centres, "zip")
    categories = places.agg(F.collect_set("category").alias("categories"))  # a fixed, short list
    open_pairs = cut_lineage(
        areas.select(
            F.col("zip").alias("zip_code"), "lat", "lng", F.explode(categories.scalar()).alias("category")
        )
    )
    found = []
    around = F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x in (-1, 0, 1) for y in (-1, 0, 1)])
    for cells in GRIDS:
        near = open_pairs.withColumn("_step", F.explode(around)).withColumns(
            {
                "cell_lat": _cell(F.col("lat"), cells) + F.col("_step.x"),
                "cell_lng": F.pmod(_cell(F.col("lng"), cells) + F.col("_step.y"), F.lit(cells)),
            }
        )
        gridded = places.withColumns(
            {"cell_lat": _cell(F.col("s_lat"), cells), "cell_lng": F.pmod(_cell(F.col("s_lng"), cells), F.lit(cells))}
        )
        best = _nearest(near.join(gridded, ["category", "cell_lat", "cell_lng"]), n)
        sure = Window.partitionBy("zip_code", "category")
        proven = (F.count(F.lit(1)).over(sure) == n) & (
            F.max("distance_km").over(sure) < _reach_km(F.col("lat"), F.col("lng"), cells)
        )
        done = cut_lineage(best.withColumn("_done", proven).where("_done").select(*_COLUMNS))
        found.append(done)
        open_pairs = cut_lineage(open_pairs.join(done, ["zip_code", "category"], "left_anti"))
    found.append(_nearest(open_pairs.join(places, "category"), n).select(*_COLUMNS))
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


_COLUMNS = ("zip_code", "category", "seller_rank", "seller_id", "distance_km")
