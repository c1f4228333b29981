"""Learned scores over orders and customers, trained with Spark MLlib.

Feature tables are built with DataFrame aggregations keyed by order or
customer; training and scoring run in MLlib on the cluster. Rows whose
order id ends in ``0`` are held out for scoring, the rest train.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookupforge.operators.analytics import valid_amount


def held_out() -> F.Column:
    return F.col("order_id").endswith("0")


def versions_at_hand_over(order_feed: DataFrame, latest_scans: DataFrame) -> DataFrame:
    """Order versions recorded until the end of the day on which the carrier took the order over."""
    handed_over = latest_scans.where(F.col("ship_date").isNotNull()).select("order_id", "ship_date")
    return (order_feed.join(handed_over, "order_id")
            .where(F.to_date("updated_at") <= F.col("ship_date")).select(*order_feed.columns))


def order_facts(order_feed: DataFrame, order_lines: DataFrame,
                customer_latest: DataFrame) -> DataFrame:
    """Per order: latest version's total and dates, line figures, customer tier."""
    latest = (order_feed.where(F.col("order_id").isNotNull())
              .groupBy("order_id")
              .agg(F.max_by(F.struct("customer_id", "order_date", "total_amount"),
                            F.struct("order_date", "updated_at")).alias("o"),
                   F.count(F.lit(1)).alias("versions"))
              .select("order_id", "o.*", "versions"))
    lines = (order_lines.where(F.col("order_id").isNotNull()).groupBy("order_id")
             .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
                  F.sum(F.col("quantity") * F.col("unit_price")).alias("lines_amount")))
    tiers = customer_latest.select("customer_id", F.lower(F.trim("loyalty_tier")).alias("tier"))
    return (latest.join(lines, "order_id", "left").join(tiers, "customer_id", "left")
            .withColumn("total_amount", valid_amount()))


def _categorical(columns):
    stages, outputs = [], []
    for c in columns:
        stages += [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep"),
                   OneHotEncoder(inputCol=f"{c}_ix", outputCol=f"{c}_oh", handleInvalid="keep")]
        outputs.append(f"{c}_oh")
    return stages, outputs


def _numeric(columns):
    filled = [f"{c}_f" for c in columns]
    return [Imputer(inputCols=list(columns), outputCols=filled, strategy="median")], filled


def delivery_time_model(latest_scans: DataFrame, facts: DataFrame, seed: int = 7) -> DataFrame:
    """Days from hand-over to delivery, learned from facts known at hand-over.

    Labels come from delivered latest scans; features use the carrier, the
    hand-over date and order facts, never scan times or statuses.
    """
    labelled = (latest_scans.where((F.col("delivery_status") == "delivered")
                                   & F.col("ship_date").isNotNull()
                                   & F.col("event_timestamp").isNotNull())
                .select("order_id", F.lower(F.trim("carrier")).alias("carrier"), "ship_date",
                        F.datediff(F.to_date("event_timestamp"), F.col("ship_date"))
                        .cast("bigint").alias("actual_days")))
    data = (labelled.join(facts, "order_id", "left")
            .withColumn("ship_dow", F.dayofweek("ship_date").cast("string"))
            .withColumn("handover_lag", F.datediff("ship_date", "order_date").cast("double"))
            .withColumn("label", F.col("actual_days").cast("double")))
    for c in ("lines", "units", "lines_amount", "total_amount", "versions"):
        data = data.withColumn(c, F.col(c).cast("double"))
    cat_stages, cat_cols = _categorical(["carrier", "ship_dow", "tier"])
    num_stages, num_cols = _numeric(["handover_lag", "lines", "units", "lines_amount",
                                     "total_amount", "versions"])
    model = Pipeline(stages=cat_stages + num_stages + [
        VectorAssembler(inputCols=cat_cols + num_cols, outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="label", maxIter=20, maxDepth=4,
                     seed=seed)]).fit(data.where(~held_out()))
    scored = model.transform(data.where(held_out()))
    return scored.select("order_id", "actual_days",
                         F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_days"))


def scan_features(scans: DataFrame) -> DataFrame:
    """Per order, figures over all of its scans."""
    delay_h = F.timestamp_diff("MINUTE", F.col("event_timestamp"), F.col("received_at")) / 60.0
    failed = F.col("delivery_status").isin("exception", "returned_to_sender")
    latest = F.max_by(F.struct(F.lower(F.trim("carrier")).alias("carrier"), "delivery_status",
                               "ship_date", "event_timestamp"),
                      F.struct("event_timestamp", "event_id"))
    return (scans.where(F.col("order_id").isNotNull()).dropDuplicates(["event_id"])
            .groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("scans"),
                 F.count_if(failed).alias("failed_scans"),
                 F.max(delay_h).alias("max_feed_delay_h"),
                 latest.alias("last"))
            .select("order_id", "scans", "failed_scans", "max_feed_delay_h",
                    F.col("last.carrier").alias("carrier"),
                    F.col("last.delivery_status").alias("last_status"),
                    F.datediff(F.to_date("last.event_timestamp"), F.col("last.ship_date"))
                    .alias("transit_days"),
                    F.col("last.ship_date").alias("ship_date")))


def ticket_risk_model(scan_figures: DataFrame, facts: DataFrame, ticket_orders: DataFrame,
                      seed: int = 7) -> DataFrame:
    """Probability that a shipped order raises a ticket, from order and scan facts."""
    label = ticket_orders.select("order_id").distinct().withColumn("has_ticket", F.lit(True))
    data = (scan_figures.join(facts, "order_id", "left").join(label, "order_id", "left")
            .withColumn("has_ticket", F.coalesce("has_ticket", F.lit(False)))
            .withColumn("label", F.col("has_ticket").cast("double"))
            .withColumn("handover_lag", F.datediff("ship_date", "order_date")))
    numeric = ["scans", "failed_scans", "max_feed_delay_h", "transit_days", "handover_lag",
               "lines", "units", "lines_amount", "total_amount", "versions"]
    for c in numeric:
        data = data.withColumn(c, F.col(c).cast("double"))
    cat_stages, cat_cols = _categorical(["carrier", "last_status", "tier"])
    num_stages, num_cols = _numeric(numeric)
    model = Pipeline(stages=cat_stages + num_stages + [
        VectorAssembler(inputCols=cat_cols + num_cols, outputCol="features"),
        GBTClassifier(featuresCol="features", labelCol="label", maxIter=20, maxDepth=4,
                      seed=seed)]).fit(data.where(~held_out()))
    scored = model.transform(data.where(held_out()))
    return scored.select("order_id", "has_ticket",
                         vector_to_array("probability")[1].alias("risk"))


def _robust_z(df: DataFrame, column: str, out: str) -> DataFrame:
    """|x - median| / (1.4826 * MAD) over the whole column (two approximate quantiles)."""
    med = df.agg(F.percentile_approx(column, 0.5, 10_000)).first()[0]
    if med is None:
        return df.withColumn(out, F.lit(None).cast("double"))
    mad = df.agg(F.percentile_approx(F.abs(F.col(column) - F.lit(med)), 0.5, 10_000)).first()[0]
    scale = max((mad or 0.0) * 1.4826, 1e-9)
    return df.withColumn(out, F.abs(F.col(column) - F.lit(med)) / F.lit(scale))


#: Orders that the spread over all customers weighs against a customer's own.
SPREAD_ORDERS = 5


def amount_anomalies(orders: DataFrame, facts: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Score in-scope orders whose total is unusual for its lines or its customer.

    ``line_z`` is the robust z-score of log(total / line amount) across all
    orders; ``customer_z`` the robust distance of the total from the
    customer's median in-scope total. A customer's own spread counts as much as
    the orders behind it: it is averaged with the spread over all customers,
    which weighs ``SPREAD_ORDERS`` orders. Medians come from bounded, mergeable
    quantile sketches, so a customer holding a large share of orders is
    summarized map-side like any other. The
    score is the larger of the two; ``threshold`` flags. A missing or NaN
    total is flagged with an infinite score.
    """
    lines = facts.select("order_id", "lines_amount")
    base = (orders.join(lines, "order_id", "left").withColumn("amount", valid_amount())
            .withColumn("log_ratio", F.when((F.col("amount") > 0) & (F.col("lines_amount") > 0),
                                            F.log(F.col("amount") / F.col("lines_amount")))))
    base = _robust_z(base, "log_ratio", "line_z")
    deviation = base.where(F.col("customer_id").isNotNull()).select("customer_id", "amount")
    per_customer = (deviation.groupBy("customer_id")
                    .agg(F.percentile_approx("amount", 0.5, 1_000).alias("cust_median"),
                         F.count("amount").alias("cust_orders")))
    apart = (deviation.join(per_customer, "customer_id")
             .withColumn("apart", F.abs(F.col("amount") - F.col("cust_median"))))
    mad = apart.groupBy("customer_id").agg(F.percentile_approx("apart", 0.5, 1_000).alias("cust_mad"))
    overall = apart.where("cust_orders > 1").agg(F.percentile_approx("apart", 0.5, 10_000)).first()[0] or 0.0
    scored = base.join(per_customer, "customer_id", "left").join(mad, "customer_id", "left")
    spread = ((F.col("cust_orders") * F.col("cust_mad") + SPREAD_ORDERS * overall)
              / (F.col("cust_orders") + SPREAD_ORDERS))
    z = F.abs(F.col("amount") - F.col("cust_median")) / F.greatest(spread * 1.4826, F.lit(0.01))
    score = F.greatest(F.coalesce("line_z", F.lit(0.0)), F.coalesce(z, F.lit(0.0)))
    score = F.when(F.col("amount").isNull(), F.lit(float("inf"))).otherwise(score)
    return scored.select("order_id", "customer_id", "total_amount", "lines_amount",
                         F.col("cust_median").alias("customer_median_amount"),
                         "line_z", z.alias("customer_z"),
                         score.alias("score"), (score >= threshold).alias("flagged"))


def customer_segments(customers: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """K-means segments over standardized order, spend, ticket and tier figures."""
    tiers = {"bronze": 1.0, "silver": 2.0, "gold": 3.0, "platinum": 4.0}
    tier = F.lower(F.trim("loyalty_tier"))
    tier_rank = F.coalesce(*[F.when(tier == t, F.lit(v)) for t, v in tiers.items()], F.lit(0.0))
    data = (customers
            .withColumn("f_orders", F.log1p(F.coalesce(F.col("order_count").cast("double"),
                                                       F.lit(0.0))))
            .withColumn("f_spend", F.log1p(F.coalesce("amount_total", F.lit(0.0))))
            .withColumn("f_tickets", F.log1p(F.coalesce(F.col("open_ticket_count").cast("double"),
                                                        F.lit(0.0))))
            .withColumn("f_tier", tier_rank))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=["f_orders", "f_spend", "f_tickets", "f_tier"],
                        outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed)]).fit(data)
    return model.transform(data).select(
        "customer_id", F.col("segment").cast("int").alias("segment"),
        "order_count", "amount_total", "open_ticket_count", "loyalty_tier")
