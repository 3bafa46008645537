"""Customer reports on spend rankings, visit frequency and store preference."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.functions.columns import alias_columns
from tillsight.functions.kpis import is_identified, store_standing
from tillsight.functions.money import (
    growth_rate,
    percent,
    to_dollars,
    sum_or_zero,
    safe_int_divide,
)
from tillsight.functions.periods import month_index, period_conditions_at
from tillsight.operators.net_sales import NetSales
from tillsight.operators.ranking import (
    compute_cumulative_distribution,
    compute_exact_percentiles,
)
from tillsight.operators.rollup import GROUP, sum_cents
from tillsight.operators.summary import compute_receipt_kpis
from tillsight.relational import get_top_n_per_group
from tillsight.settings import KpiSettings
from tillsight.sources.folders import materialize
from tillsight.sources.tables import SourcesOrFolder

# Windows partitioned by customer only run over rows pre-aggregated by day, month or store. This
# bounds the partition size even for a skewed key such as a shared till card.


def _receipts(
    spark: SparkSession, sources: SourcesOrFolder, kpi: KpiSettings
) -> DataFrame:
    return NetSales.read(spark, sources, kpi).receipts().filter(is_identified())


def _get_customers_with_spend(
    spark: SparkSession, sources: SourcesOrFolder, kpi: KpiSettings
) -> DataFrame:
    summary = compute_receipt_kpis(NetSales.read(spark, sources, kpi))
    return summary.filter(is_identified() & F.isnotnull("ttl_spend"))


def _cents() -> Column:
    return sum_or_zero("ttl_cents").alias("cents")


def customer_true_distincts(
    spark: SparkSession, sources: SourcesOrFolder, kpi: KpiSettings = KpiSettings()
) -> DataFrame:
    """Count distinct visits and items per customer.

    For comparison, also returns the summary's counts, which are summed over stores and discount levels.
    """
    # Explode each receipt into a store-level visit (position 0), a customer-level visit (position 1)
    # and one row per item.
    position = F.col("place")
    item = F.col("item")
    store = F.col("store_name")
    exploded = F.posexplode(F.concat(F.array(F.lit(None), F.lit(None)), "items"))
    key_conditions = {
        "store_name": position != 1,
        "disc_level": position != 1,
        "trx_key": position < 2,
        "calendar_date": position == 1,
    }
    top_store = F.min(F.struct(store.isNull(), F.negative("cents"), store))
    return (
        _receipts(spark, sources, kpi)
        .select("*", exploded.alias("place", "item"))
        .withColumns(
            {
                name: F.when(condition, F.col(name))
                for name, condition in key_conditions.items()
            }
        )
        .groupBy("clt_id", item, *key_conditions)
        .agg(sum_or_zero("ttl_cents", position == 0).alias("ttl_cents"))
        .groupBy("clt_id", item, F.when(item.isNull(), store).alias("store_name"))
        .agg(F.count("*").alias("rows"), _cents())
        .groupBy("clt_id")
        .agg(
            sum_or_zero("rows", store.isNotNull()).alias("summed_visits"),
            sum_or_zero("rows", store.isNull() & item.isNull()).alias("true_visits"),
            sum_or_zero("rows", item.isNotNull()).alias("summed_items"),
            F.count(item).alias("true_items"),
            F.count(store).alias("stores"),
            top_store["store_name"].alias("top_store"),
        )
    )


def customer_main_department(
    spark: SparkSession, sources: SourcesOrFolder, kpi: KpiSettings = KpiSettings()
) -> DataFrame:
    """Return each customer's highest-spend department and its share of their total spend."""
    top_department = F.min(F.struct(F.negative("cents"), "department_id"))
    max_cents = F.max("cents")
    total_cents = F.sum("cents")
    return (
        NetSales.read(spark, sources, kpi)
        .weighted_lines()
        .filter(is_identified())
        .groupBy("clt_id", "department_id")
        .agg(_cents())
        .groupBy("clt_id")
        .agg(
            top_department["department_id"].alias("main_department_id"),
            to_dollars(max_cents).alias("main_department_spend"),
            to_dollars(total_cents).alias("ttl_spend"),
            percent(max_cents, total_cents).alias("main_department_pct"),
            F.count("*").alias("departments"),
        )
    )


def top_customers_per_store(
    spark: SparkSession,
    sources: SourcesOrFolder,
    kpi: KpiSettings = KpiSettings(),
    top: int = 10,
) -> DataFrame:
    """Return the top customers of each main store, ranked by their spend across all stores."""
    order_by = [F.desc("ttl_cents"), "clt_id"]
    top_customers = get_top_n_per_group(
        _get_customers_with_spend(spark, sources, kpi),
        ["main_store"],
        order_by,
        top,
        "store_rank",
    )
    output_cols = ["clt_type", "ttl_spend", "ttl_visit", "days_since_last_visit"]
    return top_customers.select("main_store", "store_rank", "clt_id", *output_cols)


def customer_spend_ranking(
    spark: SparkSession, sources: SourcesOrFolder, kpi: KpiSettings = KpiSettings()
) -> DataFrame:
    """Rank all customers by spend, with decile and cumulative share. Ties share a rank."""
    customers = materialize(
        _receipts(spark, sources, kpi).groupBy("clt_id").agg(_cents())
    )
    customers = customers.withColumn("shortfall", F.negative("cents"))
    distribution = compute_cumulative_distribution(
        customers, ["shortfall"], {"customers": F.lit(1), "spend": F.col("cents")}
    )
    num_higher_spenders = F.col("customers_through") - F.col("customers")
    return customers.join(distribution, F.col("shortfall") == F.col("value")).select(
        "clt_id",
        to_dollars("cents").alias("ttl_spend"),
        (num_higher_spenders + 1).alias("spend_rank"),
        (safe_int_divide(num_higher_spenders * 10, "customers_total") + 1)
        .cast("int")
        .alias("decile"),
        to_dollars("spend_through").alias("cumulative_spend"),
        percent("spend_through", "spend_total").alias("cumulative_pct"),
    )


def customer_rfm_scores(
    spark: SparkSession, sources: SourcesOrFolder, kpi: KpiSettings = KpiSettings()
) -> DataFrame:
    """Score customers 1 to 5 on recency, frequency and monetary value for rule-based segmentation.

    A score increases by one for every 20% of customers who rank strictly lower. This is equivalent
    to exceeding an exact quintile boundary, so four thresholds per metric determine all scores.
    """
    output_cols = ["clt_id", "days_since_last_visit", "ttl_visit", "ttl_spend"]
    metrics = {
        "recency": F.negative("days_since_last_visit"),
        "frequency": F.col("ttl_visit"),
        "monetary": F.col("ttl_cents"),
    }
    customers = materialize(
        _get_customers_with_spend(spark, sources, kpi).select(
            *output_cols, *alias_columns(metrics)
        )
    )
    quintiles = compute_exact_percentiles(customers, list(metrics), [20, 40, 60, 80])
    scores = {
        f"{metric}_score": sum(
            ((F.col(metric) > threshold).cast("int") for threshold in thresholds),
            start=1,
        )
        for metric, thresholds in quintiles.items()
    }
    return customers.select(*output_cols, *alias_columns(scores))


def customer_visit_gaps(
    spark: SparkSession, sources: SourcesOrFolder, kpi: KpiSettings = KpiSettings()
) -> DataFrame:
    """Compute per-customer statistics on the gap in days between consecutive shopping dates."""
    previous_date = F.lag("calendar_date").over(
        Window.partitionBy("clt_id").orderBy("calendar_date")
    )
    return (
        _receipts(spark, sources, kpi)
        .select("clt_id", "calendar_date")
        .distinct()
        .withColumn("gap", F.datediff("calendar_date", previous_date))
        .groupBy("clt_id")
        .agg(
            F.count("*").alias("shopping_days"),
            F.min("gap").alias("min_gap"),
            F.max("gap").alias("max_gap"),
            F.avg("gap").alias("mean_gap"),
            F.median("gap").alias("median_gap"),
            F.stddev_pop("gap").alias("std_gap"),
        )
    )


def overdue_customers(
    spark: SparkSession,
    sources: SourcesOrFolder,
    kpi: KpiSettings = KpiSettings(),
    min_visits: int = 4,
    min_missed_visits: int = 3,
) -> DataFrame:
    """List regular customers inactive for several times their average visit gap, for win-back campaigns.

    ``missed_spend`` is the number of missed visits times the customer's average spend per visit.
    The average gap is clamped to a minimum of one day.
    """
    avg_gap = F.greatest("avg_days_between_visits", F.lit(1))
    missed_visits = F.col("missed_visits")
    output_cols = [
        "main_store",
        "ttl_visit",
        "days_since_last_visit",
        "avg_days_between_visits",
    ]
    return (
        _get_customers_with_spend(spark, sources, kpi)
        .withColumn("missed_visits", safe_int_divide("days_since_last_visit", avg_gap))
        .withColumn("missed_spend", missed_visits * F.col("avg_spend_per_visit"))
        .filter(
            (F.col("ttl_visit") >= min_visits) & (missed_visits >= min_missed_visits)
        )
        .select("clt_id", *output_cols, "missed_visits", "missed_spend")
    )


def customer_trailing_growth(
    spark: SparkSession, sources: SourcesOrFolder, kpi: KpiSettings = KpiSettings()
) -> DataFrame:
    """Compute each customer's trailing three-month spend and growth as of each shopping date."""
    # Pad every month to 31 days so that three months is a fixed-size range frame. The padding days
    # have no sales, so this is equivalent to clamping to the last day of the month.
    padded_day = month_index("calendar_date") * 31 + F.dayofmonth("calendar_date")
    quarter_days = 3 * 31
    customer_window = Window.partitionBy("clt_id").orderBy(padded_day)
    trailing_sums = {
        "three": F.sum("cents").over(customer_window.rangeBetween(1 - quarter_days, 0)),
        "six": F.sum("cents").over(
            customer_window.rangeBetween(1 - 2 * quarter_days, 0)
        ),
    }
    last3_cents = F.col("three")
    prior3_cents = F.col("six") - F.col("three")
    daily_spend = (
        _receipts(spark, sources, kpi).groupBy("clt_id", "calendar_date").agg(_cents())
    )
    return daily_spend.withColumns(trailing_sums).select(
        "clt_id",
        "calendar_date",
        to_dollars("cents").alias("day_spend"),
        to_dollars(last3_cents).alias("last3_months_spend"),
        to_dollars(prior3_cents).alias("prior3_months_spend"),
        growth_rate(last3_cents, prior3_cents).alias("last3_months_growth_ratio"),
    )


def first_visit_cohort_retention(
    spark: SparkSession, sources: SourcesOrFolder, kpi: KpiSettings = KpiSettings()
) -> DataFrame:
    """Compute monthly retention and spend for customer cohorts defined by first-visit month."""
    months_since = month_index("month") - month_index("cohort_month")
    # Every customer is active in their first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        _receipts(spark, sources, kpi)
        .groupBy("clt_id", F.trunc("calendar_date", "month").alias("month"))
        .agg(*sum_cents(["ttl"]))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("clt_id")))
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_customers"), _cents())
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_customers",
            percent("active_customers", cohort_size).alias("retention_pct"),
            to_dollars("cents").alias("ttl_spend"),
        )
    )


def main_store_switches(
    spark: SparkSession, sources: SourcesOrFolder, kpi: KpiSettings = KpiSettings()
) -> DataFrame:
    """Count customers who kept, changed, gained or lost a main store between the last two half-years."""
    periods = period_conditions_at(kpi.run_time)
    period_filters = {"prior": ~F.col("recent"), "last": F.col("recent")}
    store_sort_key = store_standing()
    store_aggs, spend_aggs = {}, {}
    for period, in_period in period_filters.items():
        store_aggs[f"{period}_store"] = F.min(F.when(in_period, store_sort_key))[
            "store_name"
        ]
        spend_aggs[f"{period}6_months_spend"] = sum_or_zero("ttl_cents", in_period)
    return (
        _receipts(spark, sources, kpi)
        .filter(periods["prior6"] | periods["last6"])
        .groupBy(*GROUP, periods["last6"].alias("recent"))
        .agg(*sum_cents(["ttl"]))
        .groupBy("clt_id")
        .agg(*alias_columns(store_aggs | spend_aggs))
        .groupBy(*store_aggs)
        .agg(
            F.count("*").alias("customers"),
            *alias_columns({name: to_dollars(F.sum(name)) for name in spend_aggs}),
        )
    )


def cross_store_spend(
    spark: SparkSession, sources: SourcesOrFolder, kpi: KpiSettings = KpiSettings()
) -> DataFrame:
    """Aggregate customers, visits and spend by main store and visited store, which may be the same."""
    customer_store_keys = ["clt_id", "store_name"]
    is_level_subtotal = F.isnull("trx_key")
    customer_stores = (
        _receipts(spark, sources, kpi)
        .groupingSets([GROUP, [*customer_store_keys, "trx_key"]], *GROUP, "trx_key")
        .agg(*sum_cents(["ttl"]))
        .groupBy(*customer_store_keys)
        .agg(
            F.count("trx_key").alias("visits"),
            sum_or_zero("ttl_cents", is_level_subtotal).alias("ttl_cents"),
            F.min(F.when(is_level_subtotal, store_standing())).alias("standing"),
        )
    )
    main_store = F.min("standing").over(Window.partitionBy("clt_id"))["store_name"]
    spend_pct = percent("cents", F.sum("cents").over(Window.partitionBy("main_store")))
    return (
        customer_stores.withColumn("main_store", main_store)
        .groupBy("main_store", "store_name")
        .agg(F.count("*").alias("customers"), F.sum("visits").alias("visits"), _cents())
        .withColumns({"ttl_spend": to_dollars("cents"), "spend_pct": spend_pct})
        .drop("cents")
    )
