"""Match returned units to the purchases they take back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAIR = ["customer_id_raw", "product_id_raw"]
#: Quantities are added exactly, to 6 decimal places; more than this many units count as this many.
MOST_UNITS = 1e21


def returns_matching(lines: DataFrame) -> DataFrame:
    """Which purchase each returned unit cancels: (return_row_id, purchase_row_id, return_date, purchase_date, units).

    ``lines`` holds typed current lines, one per row id. Within a customer and product, a returned
    unit cancels one bought on its day or before, the oldest first, and no unit is cancelled twice.
    Units without such a purchase make a row with a NULL purchase.

    Cancelled units are always the oldest ones, so they are a stretch of the running total of units
    bought. Returns and purchases both end at places on that scale, and each piece between two
    places belongs to one of each. Running totals find them all, without joining lines to lines.
    """
    units = F.least(F.abs("order_quantity"), F.lit(MOST_UNITS)).cast("decimal(28,6)")
    moved = lines.where("order_quantity != 0").select(
        *PAIR, "row_id", F.col("order_date").alias("day"), (F.col("order_quantity") < 0).alias("back"), units.alias("units")
    )
    complete = F.col("day").isNotNull() & F.col(PAIR[0]).isNotNull() & F.col(PAIR[1]).isNotNull()
    returned = moved.where("back")
    # Few products are ever returned, so most purchases leave before anything is ordered.
    bought = moved.where(~F.col("back") & complete).join(returned.where(complete).select(*PAIR).distinct(), PAIR, "left_semi")

    in_time = Window.partitionBy(*PAIR).orderBy("day", "back", "row_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = lambda which: F.coalesce(F.sum(F.when(which, F.col("units"))).over(in_time), F.lit(0).cast("decimal(38,6)"))
    running = returned.where(complete).unionByName(bought).withColumns({"bought": total(~F.col("back")), "returned": total(F.col("back"))})
    # Returns can't cancel more than was bought until then; what one of them lacked, later ones don't make up for.
    lacking = F.min(F.when(F.col("back"), F.col("bought") - F.col("returned"))).over(in_time)
    placed = running.withColumn("at", F.when(F.col("back"), F.col("returned") + F.least(lacking, F.lit(0))).otherwise(F.col("bought")))
    one_kind = Window.partitionBy(*PAIR, "back").orderBy("day", "row_id")
    placed = placed.withColumn("matched", F.col("at") - F.lag("at", 1, 0).over(one_kind))

    line = F.struct("row_id", "day")
    down = Window.partitionBy(*PAIR).orderBy(F.col("at").desc())
    pieces = placed.where("matched > 0").select(
        F.last(F.when(F.col("back"), line), ignorenulls=True).over(down).alias("r"),
        F.last(F.when(~F.col("back"), line), ignorenulls=True).over(down).alias("p"),
        (F.col("at") - F.lead("at", 1, 0).over(down)).alias("units"),
    ).where("units > 0 AND r IS NOT NULL")
    columns = lambda r, day, p, bought_on, n: [
        F.col(r).alias("return_row_id"), p.alias("purchase_row_id"), F.col(day).alias("return_date"),
        bought_on.alias("purchase_date"), n.cast("double").alias("units"),
    ]
    nothing = [F.lit(None).cast("string"), F.lit(None).cast("date")]
    uncovered = placed.where("back AND matched < units").select(*columns("row_id", "day", *nothing, F.col("units") - F.col("matched")))
    incomplete = returned.where(~complete).select(*columns("row_id", "day", *nothing, F.col("units")))
    return pieces.select(*columns("r.row_id", "r.day", F.col("p.row_id"), F.col("p.day"), F.col("units"))).unionByName(uncovered).unionByName(incomplete)
