"""Reports over the in-scope orders: demand, carriers, KPIs, top spenders, sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lookupforge.session import checkpointed


def valid_amount(col: str = "total_amount") -> Column:
    """The amount, with NaN read as missing."""
    return F.when(~F.isnan(col), F.col(col))


def order_line_detail(order_lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Every line of an in-scope order with its order date and customer.

    An inner join on ``order_id``: the orders domain arrives partitioned by
    ``order_id`` from its version pick, so only the lines are shuffled (or,
    when the orders are small at run time, broadcast instead).
    """
    facts = orders.select("order_id", "order_date", "customer_id")
    return (order_lines.join(facts, "order_id", "inner")
            .select("order_id", "line_no", "product_id", "quantity", "unit_price",
                    (F.col("quantity") * F.col("unit_price")).alias("line_amount"),
                    "order_date", "customer_id"))


def product_daily_demand(detail: DataFrame) -> DataFrame:
    """Lines, units and revenue per product and order day.

    Partial aggregation per map task keeps a dominant product from landing
    all of its lines in one reducer.
    """
    return (detail.where(F.col("product_id").isNotNull())
            .groupBy("product_id", "order_date")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.sum("quantity").cast("bigint").alias("units"),
                 F.sum("line_amount").alias("revenue")))


def carrier_performance(latest: DataFrame) -> DataFrame:
    """Per normalized carrier: orders, delivered, failed and mean days to deliver."""
    status = F.col("delivery_status")
    delivered = status == F.lit("delivered")
    days = F.when(delivered, F.datediff(F.to_date("event_timestamp"), F.col("ship_date")))
    return (latest.withColumn("carrier", F.lower(F.trim("carrier")))
            .groupBy("carrier")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_if(delivered).alias("delivered"),
                 F.count_if(status.isin("exception", "returned_to_sender")).alias("failed"),
                 F.avg(days).alias("mean_days_to_deliver"))
            .select("carrier", "orders", "delivered", "failed",
                    (F.col("delivered") / F.col("orders")).alias("delivered_share"),
                    "mean_days_to_deliver"))


def daily_order_kpis(orders: DataFrame) -> DataFrame:
    """Orders, distinct buyers and revenue per order day."""
    return (orders.groupBy("order_date")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count_distinct("customer_id").alias("customers"),
                 F.sum(valid_amount()).alias("revenue")))


def top_customers_by_spend(orders: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the greatest spend, ties to the smaller id.

    ``orderBy().limit(n)`` runs as a per-partition top-n merged on the
    driver side of the plan, so only ``n`` rows per partition move.
    """
    spend = (orders.where(F.col("customer_id").isNotNull())
             .groupBy("customer_id")
             .agg(F.sum(valid_amount()).alias("spend"), F.count(F.lit(1)).alias("orders"))
             .where(F.col("spend").isNotNull()))
    top = spend.orderBy(F.col("spend").desc(), F.col("customer_id").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("spend").desc(), F.col("customer_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "customer_id", "spend", "orders")


def amount_quantiles(orders: DataFrame, probabilities: Sequence[float] = (0.5, 0.9, 0.99),
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of valid totals; each is an input value.

    A mergeable quantile sketch per partition: rank error at most
    ``1 / accuracy`` of the count.
    """
    probs = list(probabilities)
    values = F.percentile_approx(valid_amount(), probs, accuracy)
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"),
                         values.alias("amount"))
    return orders.agg(pairs.alias("q")).select(F.explode("q").alias("q")).select("q.p", "q.amount")


def approx_distinct_customers_daily(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyers per order day."""
    return (orders.groupBy("order_date")
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double")
                 .alias("approx_customers")))


def frequent_values(df: DataFrame, column: str, min_share: float = 0.01) -> DataFrame:
    """Values on at least ``min_share`` of the non-NULL rows, with their share.

    One scan: counts per value are combined on the map side (a dominant value
    adds one partial count per task), written once to the checkpoint folder,
    and the total is taken from those counts rather than a second scan.
    """
    counts = checkpointed(df.where(F.col(column).isNotNull()).groupBy(column)
                          .agg(F.count(F.lit(1)).alias("_lines")))
    total = counts.agg(F.sum("_lines")).first()[0] or 0
    if total == 0:
        return counts.select(column, F.col("_lines").alias("approx_lines"),
                             F.lit(0.0).alias("share")).limit(0)
    share = F.col("_lines") / F.lit(float(total))
    return (counts.where(share >= F.lit(min_share))
            .select(column, F.col("_lines").alias("approx_lines"), share.alias("share")))


#: Equal ranges of draws that a stratum's rows fall into.
DRAW_RANGES = 65_536


def stratified_sample(df: DataFrame, stratum: str, key: str, fraction: float,
                      seed: int) -> DataFrame:
    """A repeatable sample of exactly ``fraction`` of each stratum, rounded, and at least one row.

    Each row draws a uniform number from a hash of its key and the seed, and the
    smallest draws of a stratum are kept, so every row of it has the same chance.
    Rows are only counted per range of draws; just the range in which the last
    sampled row lies is ordered, so no stratum is gathered in one task. NULL is a
    stratum of its own. ``df`` is read twice.
    """
    drawn = (df.withColumn("_draw", F.xxhash64(F.lit(seed), F.col(key)))
             .withColumn("_range", F.pmod("_draw", F.lit(DRAW_RANGES))))
    whole = Window.partitionBy("_stratum")
    sizes = (drawn.groupBy(F.col(stratum).alias("_stratum"), F.col("_range").alias("_r")).agg(F.count(F.lit(1)).alias("_n"))
             .withColumn("_through", F.sum("_n").over(whole.orderBy("_r")))
             .withColumn("_wanted", F.greatest(F.lit(1), F.round(F.sum("_n").over(whole) * fraction).cast("long")))
             .withColumn("_left", F.col("_wanted") - F.col("_through") + F.col("_n"))
             .where(F.col("_left") > 0).select("_stratum", "_r", "_n", "_left"))
    rows = drawn.join(sizes, F.col(stratum).eqNullSafe(F.col("_stratum")) & (F.col("_range") == F.col("_r")))
    last = rows.where(F.col("_left") < F.col("_n")).withColumn(
        "_place", F.row_number().over(Window.partitionBy("_stratum", "_r").orderBy("_draw", key)))
    return (rows.where(F.col("_left") >= F.col("_n")).select(*df.columns)
            .unionByName(last.where(F.col("_place") <= F.col("_left")).select(*df.columns)))
