"""Join forecasts to actuals and score them.

To prevent a model from improving its score by omitting hard-to-predict ATMs, forecasts are evaluated on a
grid: every ATM with actuals crossed with every forecast day. A missing forecast is scored as a forecast of 0.
"""

from collections.abc import Mapping
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.columns import (
    AMOUNT,
    COUNT,
    DAY,
    FORECAST_COLUMNS,
    ATM_ID,
    KEY_COLUMNS,
    PREDICTED_AMOUNT,
    PREDICTED_COUNT,
    PREDICTIONS,
    SEQ,
    WITHDRAWALS,
)
from tillcast.functions.numbers import (
    non_negative_or_zero,
    root_mean_square,
    sum_or_zero,
)
from tillcast.operators.daily import keep_last
from tillcast.operators.forecast import finalize_forecast
from tillcast.operators.panel import forward_backward_fill
from tillcast.operators.standardize import (
    drop_null_keys,
    keyed_reports,
    require_columns,
    typed_rows,
)

ACTUAL_COLUMNS = (DAY, ATM_ID, *WITHDRAWALS)
ERROR_PAIRS = {
    "rmse_kwd": (AMOUNT, PREDICTED_AMOUNT),
    "rmse_cnt": (COUNT, PREDICTED_COUNT),
}


class Grid(StrEnum):
    """Policy for when to reindex forecasts to the evaluation grid.

    ``IF_SHORT`` reindexes only if there are fewer forecasts than grid cells, so forecasts for unknown ATMs
    can mask missing ones. ``ALWAYS`` prevents this, and ``count_grid_mismatches`` detects it.
    """

    ALWAYS = "always"
    IF_SHORT = "if_short"
    NEVER = "never"

    def given_shortfall(self, shortfall: int) -> "Grid":
        """Resolve ``IF_SHORT`` to ``ALWAYS`` or ``NEVER`` using a precomputed shortfall."""
        if self is not Grid.IF_SHORT:
            return self
        return Grid.ALWAYS if shortfall > 0 else Grid.NEVER


def deduplicate_actuals(actuals: DataFrame) -> DataFrame:
    """Return the latest record per ATM and day from raw actuals, preserving nulls and negative values."""
    return keep_last(
        keyed_reports(actuals, ACTUAL_COLUMNS).select(*ACTUAL_COLUMNS, SEQ)
    ).drop(SEQ)


def deduplicate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the latest record per ATM and day from raw forecasts, preserving nulls and negative values."""
    return keep_last(drop_null_keys(typed_rows(forecasts, PREDICTIONS))).drop(SEQ)


def impute_actuals(actuals: DataFrame) -> DataFrame:
    """Forward-fill and backward-fill deduplicated actuals per ATM, then set negatives and remaining nulls to 0."""
    return actuals.select(
        DAY,
        ATM_ID,
        *(
            non_negative_or_zero(forward_backward_fill(name)).alias(name)
            for name in WITHDRAWALS
        ),
        F.col(AMOUNT).isNull().alias("imputed_kwd"),
        F.col(COUNT).isNull().alias("imputed_cnt"),
    )


def count_grid_mismatches(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Return one row counting missing grid cells and forecasts outside the grid. Expects deduplicated forecasts."""
    combined = actuals.select(ATM_ID, F.lit(True).alias("counted")).unionByName(
        forecasts.select(ATM_ID, F.lit(False).alias("counted"))
    )
    atm_counts = combined.groupBy(ATM_ID).agg(
        F.max("counted").alias("known"), F.count_if(~F.col("counted")).alias("n")
    )
    counts = atm_counts.agg(
        F.count_if("known").alias("n_machines"),
        sum_or_zero("n").alias("n_forecasts"),
        sum_or_zero(F.when(~F.col("known"), F.col("n"))).alias("n_unknown"),
    ).withColumn("n_days", forecasts.agg(F.count_distinct(DAY)).scalar())
    shortfall = F.col("n_machines") * F.col("n_days") - F.col("n_forecasts")
    return counts.select(
        "n_machines",
        "n_days",
        "n_forecasts",
        shortfall.alias("shortfall"),
        (shortfall + F.col("n_unknown")).alias("n_missing"),
        "n_unknown",
    )


def _grid_applies(forecasts: DataFrame, actuals: DataFrame, grid: Grid) -> Column:
    if Grid(grid) is not Grid.IF_SHORT:
        return F.lit(grid == Grid.ALWAYS)
    num_atms = actuals.agg(F.count_distinct(ATM_ID)).scalar()
    forecast_counts = forecasts.agg(
        F.count_distinct(DAY).alias("days"), F.count("*").alias("rows")
    )
    return forecast_counts.select(num_atms * F.col("days") > F.col("rows")).scalar()


def complete_grid(
    forecasts: DataFrame, actuals: DataFrame, grid: Grid = Grid.ALWAYS
) -> DataFrame:
    """Reindex deduplicated forecasts to the grid and finalize them. ``filled`` flags the added rows.

    The distinct days are collected into one array, bounded by the date range, and exploded for each ATM.
    """
    forecast_days = forecasts.agg(F.collect_set(DAY)).scalar()
    grid_keys = (
        actuals.select(ATM_ID)
        .distinct()
        .withColumn("days", forecast_days)
        .select(ATM_ID, F.explode("days").alias(DAY))
    )
    submitted = forecasts.select(*FORECAST_COLUMNS, F.lit(False).alias("filled"))
    reindexed = grid_keys.join(submitted, list(KEY_COLUMNS), "left").fillna(
        True, subset=["filled"]
    )
    use_grid = _grid_applies(forecasts, actuals, grid)
    return finalize_forecast(
        submitted.filter(~use_grid).unionByName(reindexed.filter(use_grid))
    )


def align_actuals(actuals: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Inner-join typed actuals and forecasts on ATM and day. The job fails if either side duplicates a matched key."""

    def deduplicate_with_count(df: DataFrame, count_column: str) -> DataFrame:
        first_values = (
            F.first(name).alias(name) for name in df.columns if name not in KEY_COLUMNS
        )
        return df.groupBy(DAY, ATM_ID).agg(
            *first_values, F.count("*").alias(count_column)
        )

    joined = deduplicate_with_count(actuals, "_actuals").join(
        deduplicate_with_count(forecasts, "_forecasts"), [DAY, ATM_ID]
    )
    error_message = F.concat(
        F.lit("Pairing is not one to one for "),
        F.col(ATM_ID),
        F.lit(" on "),
        F.col(DAY).cast("string"),
    )
    is_one_to_one = F.assert_true(
        F.greatest("_actuals", "_forecasts") == 1, error_message
    ).isNull()
    return joined.filter(is_one_to_one).drop("_actuals", "_forecasts")


def join_for_scoring(
    actuals: DataFrame, forecasts: DataFrame, grid: Grid = Grid.IF_SHORT
) -> DataFrame:
    """Join deduplicated inputs, returning imputed actuals and finalized forecasts for each scored ATM and day.

    Grid cells without an actual are never scored, so the full grid is not built. Filtering the actuals
    to forecast days gives exactly the cells needed.
    """
    # One row per distinct day, so the broadcast size is bounded by the date range.
    forecast_days = F.broadcast(forecasts.select(DAY).distinct())
    grid_actuals = impute_actuals(actuals).join(forecast_days, DAY, "left_semi")
    joined = grid_actuals.join(
        forecasts.withColumn("given", F.lit(True)), list(KEY_COLUMNS), "left"
    )
    scorable = joined.filter(
        F.coalesce("given", _grid_applies(forecasts, actuals, grid))
    )
    return finalize_forecast(scorable).select(*ACTUAL_COLUMNS, *PREDICTIONS)


def scored_pairs(
    actuals: DataFrame, forecasts: DataFrame, grid: Grid = Grid.IF_SHORT
) -> DataFrame:
    """Validate and deduplicate raw actuals and forecasts, then apply ``join_for_scoring``."""
    require_columns(
        actuals=(actuals, ACTUAL_COLUMNS), forecasts=(forecasts, FORECAST_COLUMNS)
    )
    return join_for_scoring(
        deduplicate_actuals(actuals), deduplicate_forecasts(forecasts), grid
    )


def rmse_aggregates(
    column_pairs: Mapping[str, tuple[str, str]] = ERROR_PAIRS,
) -> list[Column]:
    """Return an RMSE aggregate expression per named column pair, skipping rows where either value is null."""
    return [
        root_mean_square(F.col(actual) - F.col(predicted)).alias(name)
        for name, (actual, predicted) in column_pairs.items()
    ]


def rmse(
    aligned: DataFrame, column_pairs: Mapping[str, tuple[str, str]] = ERROR_PAIRS
) -> DataFrame:
    """Return one row of RMSE values over all ATMs and days; null where there are no rows to score."""
    return aligned.agg(*rmse_aggregates(column_pairs))


def score(pairs: DataFrame) -> DataFrame:
    """Return one row with overall RMSE values, plus duplicate-key and null counts that must both be 0."""
    row_null_count = sum(
        F.col(name).isNull().cast("int") for name in (*WITHDRAWALS, *PREDICTIONS)
    )
    return pairs.agg(
        F.count("*").alias("n_pairs"),
        *rmse_aggregates(),
        (F.count("*") - F.count_distinct(*KEY_COLUMNS)).alias("n_duplicate_keys"),
        sum_or_zero(row_null_count).alias("n_null_values"),
    )


def evaluate(
    actuals: DataFrame, forecasts: DataFrame, grid: Grid = Grid.IF_SHORT
) -> DataFrame:
    """Score raw forecasts against raw actuals."""
    return score(scored_pairs(actuals, forecasts, grid))
