"""Market reports built from the tender catalog."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    desc,
    explode,
    inline,
    lag,
    lead,
    lit,
    lower,
    min_by,
    rank,
    row_number,
    sequence,
    struct,
    try_divide,
    unix_date,
    when,
)

from tenderlake.functions.aggregates import MONEY_TOTAL_TYPE, rollup_label, sum_money
from tenderlake.functions.classifier import is_it, it_classes, product_class
from tenderlake.functions.dates import (
    to_utc_date,
    month_label,
    quarter_label,
    week_start,
)
from tenderlake.functions.paths import url_host
from tenderlake.functions.text import name_key, null_if_empty, or_unknown, strip
from tenderlake.operators.catalog import deduplicate_by_number
from tenderlake.operators.sequences import exact_quantiles
from tenderlake.operators.skew import broadcast_or_salted_join
from tenderlake.sources.folders import materialize
from tenderlake.sources.lake import Lake
from tenderlake.sources.schemas import TENDERS
from tenderlake.vocabulary import (
    CANCELLED_ID,
    CLOSED_STAGE_IDS,
    COMPLETED_ID,
    DEFAULT_AS_OF,
)


def open_tenders_per_day(
    spark: SparkSession, input_dir: str, *, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the count and total value of tenders open for bids on each day up to `as_of`.

    Each tender emits a +1 event on its placement date and a -1 event the day after it closes.
    Events are aggregated by day first, so the running sum processes at most one row per day.
    """

    def build_event(day: Column, delta: int, closing: int = 0) -> Column:
        return struct(
            day.alias("day"), lit(delta).alias("change"), lit(closing).alias("closing")
        )

    placement_date = col("placement_date")
    end_date = col("end_date")
    delta = col("change")
    events = array(
        build_event(placement_date, 1),
        build_event(end_date, 0, closing=1),
        build_event(date_add(end_date, 1), -1),
    )
    as_of_date = lit(to_utc_date(as_of))
    daily_deltas = (
        Lake(spark, input_dir)
        .read(TENDERS)
        .filter(placement_date <= end_date)
        .withColumn("is_it", is_it("okpd2_codes"))
        .select("price", "is_it", inline(events))
        .filter(col("day") <= as_of_date)
        .groupBy("day")
        .agg(
            F.sum(delta).alias("tenders"),
            F.sum(delta * col("is_it").cast("int")).alias("it_tenders"),
            sum_money(delta * col("price")).alias("value"),
            count_if(delta > 0).alias("placed"),
            F.sum("closing").alias("closing"),
        )
    )
    cumulative_window = Window.orderBy("day")
    running_totals = daily_deltas.select(
        "day",
        "placed",
        "closing",
        coalesce(date_sub(lead("day").over(cumulative_window), 1), as_of_date).alias(
            "holds_until"
        ),
        F.sum("tenders").over(cumulative_window).alias("open_count"),
        F.sum("it_tenders").over(cumulative_window).alias("it_open_count"),
        F.sum("value")
        .over(cumulative_window)
        .cast(MONEY_TOTAL_TYPE)
        .alias("open_value"),
    )
    is_event_day = (col("calendar_day") == col("day")).cast("int")
    return running_totals.withColumn(
        "calendar_day", explode(sequence("day", "holds_until"))
    ).select(
        "calendar_day",
        "open_count",
        "it_open_count",
        "open_value",
        (col("placed") * is_event_day).alias("placed_count"),
        (col("closing") * is_event_day).alias("closing_count"),
    )


def market_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate counts, value, outcomes and terms by month, law and method family, with subtotals."""
    lake = Lake(spark, input_dir)
    rollup_levels = {
        "placement_month": month_label("placement_date"),
        "law": lake.dimensions.law(col("law_id")),
        "method_family": lake.dimensions.method_family(col("method_id")),
    }
    labels = [or_unknown(label).alias(name) for name, label in rollup_levels.items()]
    fact_columns = ("stage_id", "price", "security_pct", "deadline_days")
    deadline_days = col("deadline_days")
    avg_security_pct = try_divide(
        F.sum("security_pct").cast("double"), count("security_pct")
    )
    return (
        deduplicate_by_number(lake.read(TENDERS), *labels, *fact_columns)
        .rollup(*rollup_levels)
        .agg(
            count("*").alias("tender_count"),
            count_if(col("stage_id") == COMPLETED_ID).alias("completed_count"),
            count_if(col("stage_id") == CANCELLED_ID).alias("cancelled_count"),
            sum_money("price").alias("total_price"),
            avg_security_pct.alias("avg_security_pct"),
            avg(when(deadline_days >= 0, deadline_days)).alias("avg_deadline_days"),
        )
        .withColumns({name: rollup_label(name) for name in rollup_levels})
    )


def customer_profiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize each customer's volume, IT spending, cancellation rate and most used platform."""
    tenders = deduplicate_by_number(
        Lake(spark, input_dir).read(TENDERS),
        name_key("customer_name").alias("customer_key"),
        null_if_empty(lower(strip("platform_name"))).alias("platform"),
        is_it("okpd2_codes").alias("is_it"),
        "price",
        "placement_date",
        "stage_id",
    )
    platform_stats = (
        tenders.filter(col("customer_key") != "")
        .groupBy("customer_key", "platform")
        .agg(
            count("*").alias("tenders"),
            F.sum("price").alias("value"),
            count_if("is_it").alias("it_tenders"),
            F.sum(when(col("is_it"), col("price"))).alias("it_value"),
            F.min("placement_date").alias("first"),
            F.max("placement_date").alias("last"),
            count_if(col("stage_id") == CANCELLED_ID).alias("cancelled"),
            count_if(col("stage_id").isin(*CLOSED_STAGE_IDS)).alias("closed"),
        )
    )
    platform_sort_key = when(
        col("platform").isNotNull(), struct(-col("tenders"), "platform")
    )
    return platform_stats.groupBy("customer_key").agg(
        F.sum("tenders").alias("tender_count"),
        sum_money("value").alias("total_price"),
        F.sum("it_tenders").alias("it_count"),
        sum_money("it_value").alias("it_price"),
        F.min("first").alias("first_placed"),
        F.max("last").alias("last_placed"),
        try_divide(F.sum("cancelled"), F.sum("closed")).alias("cancel_rate"),
        min_by("platform", platform_sort_key).alias("main_platform"),
    )


def platform_shares(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank trading platforms, identified by URL host, by share of tender value in each quarter.

    Tenders are aggregated first, so each window partition has one row per host.
    """
    tenders = deduplicate_by_number(
        Lake(spark, input_dir).read(TENDERS), "placement_date", "platform_url", "price"
    )
    quarter_window = Window.partitionBy("placement_quarter")
    return (
        tenders.filter(col("placement_date").isNotNull())
        .groupBy(
            quarter_label("placement_date").alias("placement_quarter"),
            or_unknown(url_host("platform_url")).alias("platform_host"),
        )
        .agg(count("*").alias("tender_count"), sum_money("price").alias("total_price"))
        .withColumn(
            "value_share",
            try_divide(
                "total_price", F.sum("total_price").over(quarter_window).cast("double")
            ),
        )
        .withColumn(
            "value_rank", rank().over(quarter_window.orderBy(desc("total_price")))
        )
    )


def it_demand_by_week(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return weekly demand per IT service class, with a moving average and the prior-year count."""
    tenders = deduplicate_by_number(
        Lake(spark, input_dir).read(TENDERS), "placement_date", "okpd2_codes", "price"
    )
    weekly_totals = materialize(
        tenders.filter(col("placement_date").isNotNull())
        .withColumn("it_class", explode(it_classes("okpd2_codes")))
        .groupBy("it_class", week_start("placement_date").alias("week_start"))
        .agg(count("*").alias("tender_count"), sum_money("price").alias("total_price"))
    )
    first_week, last_week = (
        weekly_totals.agg(agg_fn(unix_date("week_start"))).scalar()
        for agg_fn in (F.min, F.max)
    )
    week_spine = (
        weekly_totals.select("it_class")
        .distinct()
        .withColumn("days", sequence(first_week, last_week, lit(7)))
        .select("it_class", explode("days").alias("day"))
        .select("it_class", date_from_unix_date("day").alias("week_start"))
    )
    class_window = Window.partitionBy("it_class").orderBy("week_start")
    return (
        week_spine.join(weekly_totals, ["it_class", "week_start"], "left")
        .fillna(0)
        .withColumn(
            "avg_4_weeks", avg("tender_count").over(class_window.rowsBetween(-3, 0))
        )
        .withColumn("count_year_before", lag("tender_count", 52).over(class_window))
    )


def price_outliers(
    spark: SparkSession, input_dir: str, *, factor: int = 20, min_class_size: int = 20
) -> DataFrame:
    """Flag prices over `factor` times above or below the exact median of their product class."""
    priced_tenders = (
        Lake(spark, input_dir)
        .read(TENDERS)
        .select(
            "tender_id", product_class("okpd2_codes").alias("product_class"), "price"
        )
        .filter(col("product_class").isNotNull() & (col("price") > 0))
    )
    class_medians = exact_quantiles(
        priced_tenders, ["product_class"], "price", {"median": 0.5}
    )
    class_medians = materialize(
        class_medians.filter(col("row_count") >= min_class_size)
    )
    # Twice the median is an exact decimal, which avoids rounding errors at the threshold.
    twice_price = col("price") * 2
    twice_median = col("median.low") + col("median.high")
    median = twice_median.cast("double") / 2
    return (
        broadcast_or_salted_join(
            priced_tenders, class_medians, ["product_class"], spread_by=["tender_id"]
        )
        .filter(
            (twice_price > twice_median * factor)
            | (twice_price * factor < twice_median)
        )
        .select(
            *priced_tenders.columns,
            col("row_count").alias("class_size"),
            median.alias("median_price"),
            (col("price") / median).alias("price_ratio"),
        )
    )


def retender_chains(
    spark: SparkSession, input_dir: str, *, max_gap_days: int = 120
) -> DataFrame:
    """Find chains of cancelled and republished tenders, with attempt number and price drift.

    A purchase is keyed by customer and tender name. Only its first and last tender on a given day
    can belong to a chain. The rest are dropped by pre-aggregation, so each window partition has at
    most two rows per day, however often a customer repeats the purchase.
    """
    purchase_keys = ["customer", "name"]
    tenders = deduplicate_by_number(
        Lake(spark, input_dir).read_parallel(TENDERS),
        name_key("customer_name").alias("customer"),
        name_key("tender_name").alias("name"),
        "placement_date",
        "stage_id",
        "price",
    )
    tender_struct = struct("tender_id", "stage_id", "price")
    daily_first_and_last = (
        tenders.filter((col("customer") != "") & (col("name") != ""))
        .filter(col("placement_date").isNotNull())
        .groupBy(*purchase_keys, "placement_date")
        .agg(
            array_distinct(array(F.min(tender_struct), F.max(tender_struct))).alias(
                "ends"
            )
        )
        .select(*purchase_keys, "placement_date", inline("ends"))
    )
    purchase_window = Window.partitionBy(purchase_keys).orderBy(
        "placement_date", "tender_id"
    )
    gap_days = datediff("placement_date", lag("placement_date").over(purchase_window))
    is_retender = (
        lag("stage_id").over(purchase_window) == CANCELLED_ID
    ) & gap_days.between(1, max_gap_days)
    chain_start = when(
        ~is_retender.eqNullSafe(True), struct("placement_date", "tender_id", "price")
    )
    chain_window = Window.partitionBy(*purchase_keys, "first.tender_id")
    return (
        daily_first_and_last.withColumn("start", chain_start)
        .withColumn("first", F.max("start").over(purchase_window))
        .select(
            "tender_id",
            col("first.tender_id").alias("first_tender_id"),
            row_number()
            .over(chain_window.orderBy("placement_date"))
            .alias("attempt_no"),
            count("*").over(chain_window).cast("int").alias("chain_length"),
            datediff("placement_date", "first.placement_date").alias(
                "days_since_first"
            ),
            try_divide("price", col("first.price").cast("double")).alias("price_ratio"),
        )
        .filter(col("chain_length") > 1)
    )
