"""Fast profiling of large inputs, using fixed-size sketches instead of wide shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billflow.functions.calendar import month_of
from billflow.functions.money import IS_EXPENSE
from billflow.operators.dimensions import join_categories
from billflow.operators.joins import MIN_SKETCH_SHARE, frequent_keys

# 2^15 HyperLogLog registers give distinct counts a standard error of about 0.6%.
_SKETCH_BITS = 15

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def monthly_distinct_counts(bill: DataFrame) -> DataFrame:
    """Count records and estimate distinct transactions and names, per arrival month and overall."""
    distinct_cols = {"transactions": "trans_no", "names": "counterparty"}
    monthly = bill.groupBy(month_of("arrived_at").alias("arrival_month")).agg(
        F.expr("count(*) AS records"),
        *(
            F.expr(f"hll_sketch_agg(nullif({column}, ''), {_SKETCH_BITS}) AS {name}")
            for name, column in distinct_cols.items()
        ),
    )
    overall = monthly.selectExpr(
        "'all'",
        "coalesce(sum(records), 0)",
        *(f"hll_union_agg({name})" for name in distinct_cols),
    )
    return monthly.union(overall).selectExpr(
        "arrival_month",
        "records",
        *(f"hll_sketch_estimate({name}) AS {name}" for name in distinct_cols),
    )


def expense_quantiles(facts: DataFrame, categories: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of the expenses in each category."""
    quantiles = (
        f"approx_percentile(amount, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY}) AS q"
    )
    return (
        join_categories(facts.where(IS_EXPENSE), categories)
        .groupBy("main_cat")
        .agg(F.expr("count(*) AS transaction_count"), F.expr(quantiles))
        .selectExpr(
            "main_cat", "transaction_count", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
        )
    )


def frequent_counterparties(bill: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return exact counts of the counterparties in at least `min_share` of the records with one.

    A frequent-items sketch prefilters the candidates, unless `min_share` is too small to sketch.
    """
    counterparties = candidates = bill.select("counterparty").where(
        "counterparty != ''"
    )
    if min_share / 2 >= MIN_SKETCH_SHARE:
        is_candidate = frequent_keys(counterparties, "counterparty", min_share / 2)
        candidates = counterparties.where(
            F.lit(False) if is_candidate is None else is_candidate
        )
    return (
        candidates.groupBy("counterparty")
        .agg(F.expr("count(*) AS records"))
        .withColumn("total_records", counterparties.selectExpr("count(*)").scalar())
        .where(f"records >= total_records * {min_share:.12f}")
    )
