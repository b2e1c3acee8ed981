"""Grid cells under the straight line from each ride's pickup to its drop-off.

The line is cut at the column boundaries it crosses. Within one column it covers the rows
between the heights where it comes in and goes out, so the route follows from a few
column expressions and no step depends on the one before. A line never turns back, so a cell's
place on the route is its distance in columns plus rows from the first one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import geo
from eventide.sources.tables import read_table

GRID_ROWS = 400


def _span(begin: Column, end: Column, last: int) -> Column:
    """Whole numbers from ``begin`` to ``end``, up or down, within 0 and ``last``; none if all lie outside."""
    first, final = (F.least(F.greatest(x, F.lit(0)), F.lit(last)) for x in (begin, end))
    outside = (F.greatest(begin, end) < 0) | (F.least(begin, end) > last)
    return F.when(outside, F.array().cast("array<int>")).otherwise(F.sequence(first, final))


def route_cells(rides: DataFrame) -> DataFrame:
    """One row per ride and crossed cell: ride_id, step (from 0 at the pickup) and cell.

    Every ride counts once, whether its START, its END or both are known, since both carry
    the same coordinates. Only cells of the city grid exist: of a line that leaves it, for
    example towards a missing coordinate, the part inside remains.
    """
    ends = ["start_lon", "start_lat", "end_lon", "end_lat"]
    across = lambda lon: (F.lit(-geo.LON_WEST) - F.abs(F.col(lon).cast("double"))) / F.lit(geo.CELL_WIDTH_DEG)
    down = lambda lat: (F.lit(geo.LAT_NORTH) - F.col(lat).cast("double")) / F.lit(geo.CELL_HEIGHT_DEG)
    lines = rides.select("ride_id", *ends).distinct().select(
        "ride_id", across("start_lon").alias("x1"), down("start_lat").alias("y1"), across("end_lon").alias("x2"), down("end_lat").alias("y2")
    )
    whole = lambda x: F.floor(x).cast("int")
    first, last = whole(F.col("x1")), whole(F.col("x2"))
    east = F.col("x1") <= F.col("x2")

    def height(boundary: Column) -> Column:
        return F.col("y1") + (boundary - F.col("x1")) * (F.col("y2") - F.col("y1")) / (F.col("x2") - F.col("x1"))

    def rows_within(column: Column) -> Column:
        enter = F.when(column == first, F.col("y1")).otherwise(height(F.when(east, column).otherwise(column + 1)))
        leave = F.when(column == last, F.col("y2")).otherwise(height(F.when(east, column + 1).otherwise(column)))
        return _span(whole(enter), whole(leave), GRID_ROWS - 1)

    def steps_to(column: Column, row: Column) -> Column:
        return F.abs(column - first) + F.abs(row - whole(F.col("y1")))

    columns = _span(first, last, geo.GRID_COLUMNS - 1)
    # of a line that begins outside the grid, steps count from the first cell inside
    starts_inside = first.between(0, geo.GRID_COLUMNS - 1) & whole(F.col("y1")).between(0, GRID_ROWS - 1)
    inside = F.get(F.flatten(F.transform(columns, lambda c: F.transform(rows_within(c), lambda r: F.struct(c.alias("column"), r.alias("row"))))), F.lit(0))
    skipped = F.when(starts_inside, F.lit(0)).otherwise(steps_to(inside["column"], inside["row"]))
    crossed = lines.withColumn("skipped", skipped).select("*", F.explode(columns).alias("column"))
    crossed = crossed.select("*", F.explode(rows_within(F.col("column"))).alias("row"))
    return crossed.select(
        "ride_id", (steps_to(F.col("column"), F.col("row")) - F.col("skipped")).cast("int").alias("step"),
        (F.col("column") + geo.GRID_COLUMNS * F.col("row")).alias("cell"),
    )


def run_route_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Routes of all rides."""
    return route_cells(read_table(spark, folder, "rides"))
