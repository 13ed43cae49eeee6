"""Places summed up per tile of a web map, at every zoom level."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_LATITUDE = 85.0511  # the square map ends here
DEEPEST_ZOOM = 30
LEVELS_TOGETHER = 7  # a block of tiles that share a task then has 4**7 at most


def _above(c: str, levels: Column) -> Column:
    """The x or y of the tile that holds this one so many levels up."""
    return F.floor(F.col(c) / F.pow(F.lit(2.0), levels))


def map_tiles(places: DataFrame, max_zoom: int = 12) -> DataFrame:
    """One row per tile that holds a place, for zooms 0 to ``max_zoom``.

    ``places`` has countryCode, cityName, population, latitude and
    longitude.  Rows equal in all columns count once; those off the map,
    also with null or NaN, take no part.  A tile is named after its largest
    place; a null population is the lowest, ties go to the smallest country
    code, then name.  Places are summed on the deepest level first, so the
    levels above handle one row per tile, however crowded it is.  Tiles
    are then brought together by the block of the map they lie in, and a
    task sums up several levels of its blocks without another shuffle.
    """
    if not 0 <= max_zoom <= DEEPEST_ZOOM:
        raise ValueError(f"max_zoom must be from 0 to {DEEPEST_ZOOM}")
    lat, lon = F.col("latitude").cast("double"), F.col("longitude").cast("double")
    on_map = lat.between(-MAX_LATITUDE, MAX_LATITUDE) & lon.between(-180, 180)  # NaN is above all numbers
    n = float(1 << max_zoom)
    x = F.floor((F.when(lon == 180, -180.0).otherwise(lon) + 180) * n / 360)
    y = F.floor((1 - F.asinh(F.tan(F.radians(lat))) / math.pi) / 2 * n)
    # The smallest struct is that of the largest population: ~p falls as p grows.
    label = F.struct(F.col("population").isNull().alias("unknown"), F.bitwise_not("population").alias("rest"), "countryCode", "cityName")
    deepest = places.distinct().where(on_map).groupBy(x.alias("x"), y.alias("y")).agg(
        F.count(F.lit(1)).alias("n_cities"), F.sum("population").alias("population"), F.min(label).alias("label")
    )
    totals = [F.sum("n_cities").alias("n_cities"), F.sum("population").alias("population"), F.min("label").alias("label")]
    levels, tiles, zoom = [], deepest, max_zoom
    while zoom >= 0:
        n_levels = min(LEVELS_TOGETHER, zoom + 1)
        block = [_above(c, F.lit(n_levels)).alias(f"block_{c}") for c in ("x", "y")]
        laid = tiles.select("*", *block).repartition("block_x", "block_y")
        up = F.explode(F.sequence(F.lit(0), F.lit(n_levels - 1))).alias("up")
        tile = [_above(c, F.col("up")).alias(c) for c in ("x", "y")]
        level = laid.select("*", up).groupBy("block_x", "block_y", "up", *tile).agg(*totals)
        levels.append(level.withColumn("zoom", F.lit(zoom) - F.col("up")))
        # Needs the same columns as the levels do, so Spark shuffles the tiles once for both.
        tiles = laid.groupBy(*[_above(c, F.lit(n_levels)).alias(c) for c in ("x", "y")]).agg(*totals)
        zoom -= n_levels
    tiles = reduce(DataFrame.unionByName, levels)
    return tiles.select(
        "zoom", F.col("x").cast("int").alias("x"), F.col("y").cast("int").alias("y"), "n_cities", "population",
        F.col("label.countryCode").alias("label_country"), F.col("label.cityName").alias("label_city"),
    )
