"""How likely each customer is to order again, learned from what customers did before."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.expressions import key_to_date
from salesmart.operators.joins import join_dimension
from salesmart.sources.storage import BuildStore

#: Days ahead that the probability is about.
HORIZON_DAYS = 90
#: Earlier days, a horizon apart, whose outcomes a model learns from.
PAST_SNAPSHOTS = 4
_FEATURES = ["log_orders", "log_recent_orders", "log_idle_days", "log_known_days"]


def customer_snapshots(fact: DataFrame, days: list[dt.date], horizon: int = HORIZON_DAYS) -> DataFrame:
    """What was known of each customer at the end of each day, and whether they ordered
    in the ``horizon`` days after it. Customers without an order by then are left out."""
    # A customer's lines shrink to one row per order day before they meet the snapshots.
    visits = fact.groupBy("customer_key", key_to_date("order_date_key").alias("day")).agg(
        F.count_distinct("order_id").alias("orders")
    )
    as_of, day = F.col("as_of_date"), F.col("day")
    known, recent = day <= as_of, (day <= as_of) & (day > F.date_sub(as_of, 365))
    seen = (
        visits.withColumn("as_of_date", F.explode(F.array(*[F.lit(d) for d in days])))
        .where(day <= F.date_add(as_of, horizon))
        .groupBy("as_of_date", "customer_key")
        .agg(
            F.sum(F.when(known, F.col("orders"))).alias("orders"),
            F.coalesce(F.sum(F.when(recent, F.col("orders"))), F.lit(0)).alias("recent_orders"),
            F.max(F.when(known, day)).alias("last_day"),
            F.min("day").alias("first_day"),
            F.max(day > as_of).alias("ordered_again"),
        )
        .where("orders > 0")
    )
    return seen.select(
        "as_of_date",
        "customer_key",
        "ordered_again",
        F.log1p("orders").alias("log_orders"),
        F.log1p("recent_orders").alias("log_recent_orders"),
        F.log1p(F.datediff(as_of, "last_day")).alias("log_idle_days"),
        F.log1p(F.datediff(as_of, "first_day")).alias("log_known_days"),
    )


def _probabilities(snapshots: DataFrame, as_of: dt.date) -> DataFrame:
    """Probabilities at one day by a logistic regression on the snapshots whose outcome was
    known by then; 0.5 for all where there is none, and the share where all were alike."""
    step = dt.timedelta(days=HORIZON_DAYS)
    past = [as_of - n * step for n in range(1, PAST_SNAPSHOTS + 1)]
    now, learned = (snapshots.where(F.col("as_of_date").isin(days)) for days in ([as_of], past))
    share, lowest, highest = learned.agg(
        *[f(F.col("ordered_again").cast("double")) for f in (F.avg, F.min, F.max)]
    ).first()
    if share is None or lowest == highest:
        return now.withColumn("return_probability", F.lit(0.5 if share is None else share))
    vectors = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    fitted = LogisticRegression(labelCol="label", regParam=0.001).fit(
        vectors.transform(learned.withColumn("label", F.col("ordered_again").cast("double")))
    )
    return fitted.transform(vectors.transform(now)).withColumn(
        "return_probability", F.get(vector_to_array("probability"), F.lit(1))
    )


def customer_return_probability(store: BuildStore, build_id: str, fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Each customer's probability to order within 90 days, at the latest order date and 90
    days before it. For the earlier date ``ordered_again`` tells what happened; the model
    of a date never sees a line ordered after it."""
    latest = fact.agg(F.max(key_to_date("order_date_key")).alias("day")).first().day
    # Without any line there is no date either, and the snapshots of any day are empty.
    latest = latest or dt.date(1970, 1, 1)
    days = [latest - dt.timedelta(days=HORIZON_DAYS * n) for n in range(PAST_SNAPSHOTS + 2)]
    snapshots = store.write(build_id, "customer_snapshots", customer_snapshots(fact, days))
    scored = _probabilities(snapshots, days[0]).withColumn("ordered_again", F.lit(None).cast("boolean"))
    columns = ["as_of_date", "customer_key", "return_probability", "ordered_again"]
    scored = scored.select(*columns).unionByName(_probabilities(snapshots, days[1]).select(*columns))
    named = join_dimension(scored, customers.select("customer_key", "customer_id"), "customer_key")
    return named.select("as_of_date", "customer_id", "return_probability", "ordered_again")
