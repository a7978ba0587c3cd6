"""Data quality reports on feed records that are missing, late, duplicated or inconsistent with the register."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.columns import (
    AMOUNT,
    DAY,
    ATM_ID,
    KEY_COLUMNS,
    MEASURES,
    REGION,
    SEQ,
    UNKNOWN,
)
from tillcast.functions.calendar import (
    atm_date_window,
    atm_cumulative_window,
    month_start,
)
from tillcast.functions.numbers import MONEY_DECIMALS, non_negative_or_zero, sum_or_zero
from tillcast.operators.daily import observed_days
from tillcast.operators.partitions import (
    repartition_by_machine,
    group_by_input_partition,
)
from tillcast.operators.standardize import (
    FLAGGED,
    REPORT_DAY,
    has_valid_key,
    keyed_reports,
    existing_columns,
    report_status,
    usable_reports,
    with_report_day,
)
from tillcast.session import checkpoint_dataframe

_NULL_COUNT_COLUMNS = ("n_null_amount", "n_null_count")


def _summarize(source: str, df: DataFrame, value_columns: Sequence[str]) -> DataFrame:
    null_checks = dict(zip(_NULL_COUNT_COLUMNS, value_columns))
    key_counts = df.groupBy(*KEY_COLUMNS).agg(
        F.count("*").alias("n"),
        *(
            F.count_if(F.col(name).isNull()).alias(metric)
            for metric, name in null_checks.items()
        ),
    )
    n, has_key = F.col("n"), has_valid_key()
    return key_counts.agg(
        F.lit(source).alias("source"),
        sum_or_zero(n).alias("n_rows"),
        sum_or_zero(F.when(F.col(DAY).isNull(), n)).alias("n_null_dt"),
        sum_or_zero(F.when(F.col(ATM_ID).isNull(), n)).alias("n_null_id"),
        F.min(F.when(has_key, F.col(DAY))).alias("first_dt"),
        F.max(F.when(has_key, F.col(DAY))).alias("last_dt"),
        F.count_distinct(F.when(has_key, F.col(ATM_ID))).alias("n_machines"),
        sum_or_zero(F.when(has_key, n - 1)).alias("n_duplicate_keys"),
        *(
            (
                sum_or_zero(F.when(has_key, F.col(metric)))
                if metric in null_checks
                else F.lit(None).cast("bigint")
            ).alias(metric)
            for metric in _NULL_COUNT_COLUMNS
        ),
    )


def summarize_inputs(
    inputs: Mapping[str, tuple[DataFrame, Sequence[str]]],
) -> DataFrame:
    """Return one row of summary counts per input.

    ``inputs`` maps each source name to a typed DataFrame and its amount and count columns, if any.
    """
    return reduce(
        DataFrame.unionByName,
        (_summarize(source, *input_spec) for source, input_spec in inputs.items()),
    )


def reporting_gaps(feed: DataFrame) -> DataFrame:
    """Find every range of days without a usable report between two observed days of an ATM."""
    with_next_date = observed_days(feed).withColumn(
        "next", F.lead(DAY).over(atm_date_window())
    )
    return with_next_date.select(
        ATM_ID,
        F.date_add(DAY, 1).alias("gap_start"),
        F.date_sub("next", 1).alias("gap_end"),
        (F.datediff("next", DAY) - 1).alias("n_days"),
    ).filter(F.col("n_days") > 0)


def stuck_meters(feed: DataFrame, min_days: int = 5) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive days on which an ATM reported the same positive amount.

    Real demand never repeats like that. Such days pass every other check and then dominate the models.
    Only parseable, non-negative amounts count, and a day without one ends a run. Zeros are excluded because
    they indicate an idle ATM rather than a fault.
    """
    positive_reports = usable_reports(feed, (DAY, ATM_ID, AMOUNT)).filter(
        F.col(AMOUNT) > 0
    )
    subtotals = group_by_input_partition(positive_reports, *KEY_COLUMNS).agg(
        F.sum(AMOUNT).alias(AMOUNT)
    )
    daily_totals = (
        repartition_by_machine(subtotals)
        .groupBy(*KEY_COLUMNS)
        .agg(F.round(F.sum(AMOUNT), MONEY_DECIMALS).alias(AMOUNT))
    )
    previous_day, previous_amount = (
        F.lag(name).over(atm_date_window()) for name in (DAY, AMOUNT)
    )
    continues_run = (F.datediff(DAY, previous_day) == 1) & (
        F.col(AMOUNT) == previous_amount
    )
    return (
        daily_totals.withColumn("opens", ~continues_run.eqNullSafe(True))
        .withColumn("run", F.count_if("opens").over(atm_cumulative_window()))
        .groupBy(ATM_ID, "run")
        .agg(
            F.min(DAY).alias("first_dt"),
            F.max(DAY).alias("last_dt"),
            F.count("*").alias("n_days"),
            F.max(AMOUNT).alias(AMOUNT),
        )
        .filter(F.col("n_days") >= min_days)
        .drop("run")
    )


def delay_profile(feed: DataFrame) -> DataFrame:
    """Summarize the delay from business date to report arrival per region and month. More than one day is late.

    Delays are whole days, so a small histogram gives exact quantiles however many reports a region has.
    """
    delay, n = F.col("delay"), F.col("count")
    histogram = (
        usable_reports(with_report_day(feed), (DAY, ATM_ID, REGION))
        .fillna(UNKNOWN, subset=[REGION])
        .groupBy(REGION, month_start(), F.datediff(REPORT_DAY, DAY).alias("delay"))
        .count()
    )
    return histogram.groupBy(REGION, "month_start").agg(
        F.sum(n).alias("n_reports"),
        sum_or_zero(F.when(delay.isNull(), n)).alias("n_unknown"),
        sum_or_zero(F.when(delay < 0, n)).alias("n_early"),
        sum_or_zero(F.when(delay > 1, n)).alias("n_late"),
        F.percentile(delay, 0.5, n).alias("median_delay"),
        F.percentile(delay, 0.99, n).alias("p99_delay"),
        F.max(delay).alias("max_delay"),
    )


def audit_flags(feed: DataFrame) -> DataFrame:
    """Compare each ATM's duplicate flags with its true duplicates: rows matching an earlier one on date and measures.

    The cleaning job double-counts unflagged duplicates and wrongly drops flagged originals.
    """
    reports = keyed_reports(feed, (DAY, ATM_ID, AMOUNT))
    duplicate_groups = (
        reports.withColumn(
            "flagged", (report_status(reports) == FLAGGED).cast("bigint")
        )
        .groupBy(*KEY_COLUMNS, *existing_columns(reports, MEASURES))
        .agg(
            F.count("*").alias("n"),
            F.sum("flagged").alias("n_flagged"),
            F.min_by("flagged", SEQ).alias("original"),
        )
    )
    flagged_duplicates = F.col("n_flagged") - F.col("original")
    unflagged_duplicates = F.col("n") - 1 - flagged_duplicates
    return duplicate_groups.groupBy(ATM_ID).agg(
        F.sum("n").alias("n_rows"),
        F.sum(flagged_duplicates).alias("n_flagged_repeats"),
        F.sum(unflagged_duplicates).alias("n_unflagged_repeats"),
        F.sum("original").alias("n_flagged_originals"),
        F.sum(unflagged_duplicates * non_negative_or_zero(AMOUNT)).alias(
            "unflagged_repeat_kwd"
        ),
        F.sum(F.col("original") * non_negative_or_zero(AMOUNT)).alias(
            "flagged_original_kwd"
        ),
    )


def _is_out_of_service() -> Column:
    """Check whether the date falls outside the ATM's service period. A null bound is open-ended."""
    return ~F.coalesce(
        F.col(DAY).between(F.col("installed_date"), F.col("decommissioned_date")),
        F.lit(True),
    )


def reconcile_register(
    feed: DataFrame, register: DataFrame, lookup: DataFrame, model_params: DataFrame
) -> DataFrame:
    """Return one row per ATM found in any source, showing which sources contain it and where they disagree."""
    subtotals = group_by_input_partition(keyed_reports(feed), *KEY_COLUMNS).count()
    total_count = F.sum("count").alias("count")
    daily_counts = (
        repartition_by_machine(subtotals)
        .groupBy(*KEY_COLUMNS)
        .agg(total_count)
        .join(register, ATM_ID, "left")
    )
    out_of_service_count = F.sum(F.when(_is_out_of_service(), F.col("count"))).alias(
        "stray"
    )
    # Pre-aggregate the daily counts, because min/max on the region below forces a sort-based aggregation.
    source_dfs = [
        daily_counts.groupBy(ATM_ID).agg(
            F.max(DAY).alias(DAY), total_count, out_of_service_count
        ),
        register.select(ATM_ID, REGION, F.lit(True).alias("registered")),
        lookup.dropna(subset=[ATM_ID]).select(
            ATM_ID, REGION, F.lit(True).alias("in_lookup")
        ),
        model_params.select(ATM_ID, F.lit(True).alias("modelled")),
    ]
    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            source_dfs,
        )
        .groupBy(ATM_ID)
        .agg(
            *(
                (F.count(name) > 0).alias(name)
                for name in ("registered", "in_lookup", "modelled")
            ),
            sum_or_zero("count").alias("n_reports"),
            F.max(DAY).alias("last_dt"),
            sum_or_zero("stray").alias("n_out_of_service"),
            (~F.min(REGION).eqNullSafe(F.max(REGION))).alias("region_conflict"),
        )
    )


def reporting_coverage(feed: DataFrame, register: DataFrame) -> DataFrame:
    """Count the registered ATMs in service, and how many of them reported, per region and day.

    To avoid exploding every ATM into daily rows, each contributes +1 to its region on entering service and -1
    on leaving. Only the running sum of those deltas is expanded to one row per day.
    """
    observed = checkpoint_dataframe(observed_days(feed))
    first_day, last_day = (
        F.lit(day).cast("date") for day in observed.agg(F.min(DAY), F.max(DAY)).first()
    )
    atms = register.fillna(UNKNOWN, subset=[REGION])

    start = F.greatest("installed_date", first_day)
    end_exclusive = F.date_add(F.least("decommissioned_date", last_day), 1)
    region_window = Window.partitionBy(REGION).orderBy("since")
    in_service = (
        atms.filter(first_day.isNotNull() & (start < end_exclusive))
        .select(
            REGION,
            F.stack(F.lit(2), start, F.lit(1), end_exclusive, F.lit(-1)).alias(
                "since", "change"
            ),
        )
        .groupBy(REGION, "since")
        .agg(F.sum("change").alias("change"))
        .withColumns(
            {
                "n_in_service": F.sum("change").over(region_window),
                "until": F.lead("since").over(region_window),
            }
        )
        .filter(F.col("n_in_service") > 0)
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.datediff("until", "since") - 1))
        )
        .select(REGION, F.date_add("since", "offset").alias(DAY), "n_in_service")
    )
    reporting = (
        observed.join(atms, ATM_ID)
        .filter(~_is_out_of_service())
        .groupBy(REGION, DAY)
        .count()
    )
    n_reporting = F.coalesce("count", F.lit(0))
    return in_service.join(reporting, [REGION, DAY], "left").select(
        REGION,
        DAY,
        "n_in_service",
        n_reporting.alias("n_reporting"),
        (n_reporting / F.col("n_in_service")).alias("coverage"),
    )


def heavy_reporters(feed: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Find the ATM IDs that account for at least ``min_share`` of all reports with a valid key.

    Map-side aggregation reduces the counts to one row per ID, so no sketch is needed and the results are exact.
    """
    counts = checkpoint_dataframe(
        keyed_reports(feed).groupBy(ATM_ID).agg(F.count("*").alias("estimated_reports"))
    )
    counts_with_total = counts.withColumn(
        "n_total", counts.agg(F.sum("estimated_reports")).scalar()
    )
    return counts_with_total.filter(
        F.col("estimated_reports") >= min_share * F.col("n_total")
    )
