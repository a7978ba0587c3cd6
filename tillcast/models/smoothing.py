"""Simple exponential smoothing (SES).

The level is initialized to the first value of a series. Each later value ``y`` adds ``(y - level)**2`` to the
sum of squared errors (SSE), then updates the level to ``alpha * y + (1 - alpha) * level``. Each row is one
time step, regardless of gaps between dates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.columns import AMOUNT, DAY, ATM_ID, PREDICTED_AMOUNT, SEQ, WITHDRAWALS
from tillcast.functions.numbers import (
    TIE_TOLERANCE,
    floor_at_zero,
    non_negative_or_zero,
    zero_below,
)
from tillcast.models.catalog import SES
from tillcast.models.runs import (
    merge_runs,
    join_slices,
    one_step_forecasts,
    smooth_runs,
    materialize_sorted_history,
)
from tillcast.operators.skew import exact_quantiles, join_lookup
from tillcast.session import checkpoint_dataframe

ALPHA_GRID = tuple(percent / 100 for percent in range(5, 100, 5))

# Fallback smoothing factor for series with too little data to fit one.
DEFAULT_ALPHA = 0.3

# A refined alpha lies within this range and within one grid step of the grid search result.
REFINED_RANGE = (0.01, 0.99)
_REFINEMENTS = tuple(thousandths / 1000 for thousandths in range(-50, 51))

# Column suffixes for the two withdrawal measures in the parameter table.
_MEASURE_SUFFIXES = ("kwd", "cnt")


def _candidate_fits(measure_index: int = 0, num_measures: int = 1) -> Column:
    """Return a run's (alpha, level, sse) candidates for one measure. An overflowed SSE is treated as infinity."""
    num_alphas = (F.size("alpha") / num_measures).cast("int")
    sse = F.transform("sse", lambda value: F.nanvl(value, F.lit(float("inf")))).alias(
        "sse"
    )
    return F.slice(
        F.arrays_zip("alpha", "level", sse), num_alphas * measure_index + 1, num_alphas
    )


def _select_best_candidates(runs: DataFrame, **candidates: Column) -> DataFrame:
    """Add a column per keyword holding its lowest-SSE candidate, breaking ties by smallest alpha."""
    min_sse_columns = {
        f"_least_{name}": F.array_min(f"{name}.sse") for name in candidates
    }

    def select_best_fit(name: str) -> Column:
        min_sse = F.col(f"_least_{name}")
        fit = F.array_min(
            F.filter(
                name, lambda entry: entry.sse <= min_sse + TIE_TOLERANCE * (1 + min_sse)
            )
        )
        return F.when(F.col("n") > 1, fit).otherwise(
            fit.withField("alpha", F.lit(DEFAULT_ALPHA))
        )

    best_fits = (
        runs.withColumns(candidates)
        .withColumns(min_sse_columns)
        .withColumns({name: select_best_fit(name) for name in candidates})
    )
    return best_fits.drop(*min_sse_columns)


def with_best_fit(runs: DataFrame) -> DataFrame:
    """Add ``fit``, the best (alpha, level, sse), to merged runs of a single measure."""
    return _select_best_candidates(runs, fit=_candidate_fits())


def with_parameters(runs: DataFrame) -> DataFrame:
    """Add the SES parameter columns to merged runs of both withdrawal measures."""
    fits = _select_best_candidates(
        runs,
        **{
            suffix: _candidate_fits(index, len(_MEASURE_SUFFIXES))
            for index, suffix in enumerate(_MEASURE_SUFFIXES)
        },
    )
    return fits.withColumns(
        {
            **{
                f"ses_level_{suffix}": non_negative_or_zero(f"{suffix}.level")
                for suffix in _MEASURE_SUFFIXES
            },
            **{
                f"alpha_{suffix}": F.col(f"{suffix}.alpha")
                for suffix in _MEASURE_SUFFIXES
            },
            **{f"n_used_{suffix}": F.col("n") for suffix in _MEASURE_SUFFIXES},
            "last_train_dt": F.col(DAY),
        }
    ).drop(*_MEASURE_SUFFIXES)


def fit_ses(history: DataFrame, alphas: Sequence[float] = ALPHA_GRID) -> DataFrame:
    """Return the SES parameter table: each ATM's best alpha and final level, fitted separately for amount and count."""
    return with_parameters(
        merge_runs(smooth_runs(history, WITHDRAWALS, alphas))
    ).select(*SES.columns)


def fit_amount(history: DataFrame, key: str = ATM_ID) -> DataFrame:
    """Fit SES to the amount only, returning ``alpha``, ``level`` and length ``n`` for each series."""
    fits = with_best_fit(
        merge_runs(smooth_runs(history, [AMOUNT], ALPHA_GRID, [key]), [key])
    )
    return fits.select(
        key, "fit.alpha", non_negative_or_zero("fit.level").alias("level"), "n"
    )


def fit_measures(history: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Fit each measure independently, returning ``level_<measure>`` and ``alpha_<measure>`` per ATM."""
    runs = merge_runs(smooth_runs(history, measures, ALPHA_GRID))
    fits = _select_best_candidates(
        runs,
        **{
            name: _candidate_fits(index, len(measures))
            for index, name in enumerate(measures)
        },
    )
    param_columns = (
        non_negative_or_zero(f"{name}.{field}").alias(f"{field}_{name}")
        for name in measures
        for field in ("level", "alpha")
    )
    return fits.select(
        ATM_ID,
        *param_columns,
        F.col("n").alias("n_used"),
        F.col(DAY).alias("last_train_dt"),
    )


def ses_level(history: DataFrame, alpha: float = DEFAULT_ALPHA) -> DataFrame:
    """Return each ATM's final amount and count levels for a fixed alpha."""
    levels = (
        non_negative_or_zero(F.col("level")[index]).alias(f"ses_level_{suffix}")
        for index, suffix in enumerate(_MEASURE_SUFFIXES)
    )
    return merge_runs(smooth_runs(history, WITHDRAWALS, [alpha])).select(
        ATM_ID, *levels
    )


def ses_grid_errors(
    history: DataFrame, alphas: Sequence[float] = ALPHA_GRID
) -> DataFrame:
    """Return the SSE and final level for each ATM, measure and alpha."""
    runs = merge_runs(smooth_runs(history, WITHDRAWALS, alphas))
    return runs.select(
        ATM_ID, "n", F.posexplode(_candidate_fits()).alias("lane", "fit")
    ).select(
        ATM_ID,
        F.get(
            F.lit(list(WITHDRAWALS)), (F.col("lane") / len(alphas)).cast("int")
        ).alias("measure"),
        F.rint(F.col("fit.alpha") * 100).cast("int").alias("alpha_percent"),
        zero_below(F.col("fit.sse"), TIE_TOLERANCE).alias("sse"),
        non_negative_or_zero("fit.level").alias("final_level"),
        F.col("n").alias("n_used"),
    )


def smoothed_series(history: DataFrame, alpha: float = DEFAULT_ALPHA) -> DataFrame:
    """Return each observed amount with its one-step-ahead forecast and updated level."""
    forecast_df = one_step_forecasts(
        history.select(SEQ, ATM_ID, DAY, AMOUNT, F.lit(float(alpha)).alias("alpha")),
        AMOUNT,
    )
    forecast = floor_at_zero("forecast")
    level = F.coalesce(alpha * F.col(AMOUNT) + (1 - alpha) * forecast, F.col(AMOUNT))
    return forecast_df.select(
        SEQ,
        ATM_ID,
        DAY,
        AMOUNT,
        forecast.alias("forecast_kwd"),
        level.alias("level_kwd"),
    )


def refine_alpha(history: DataFrame) -> DataFrame:
    """Refine each ATM's amount alpha by searching around the best grid value in steps of 0.001.

    The SSE curve can have several local minima, so all candidates are evaluated in one extra pass over
    the history. A line search would need a pass per iteration and might converge to the wrong minimum.
    """
    keys = (ATM_ID, "grid_alpha")
    sorted_history = materialize_sorted_history(
        history.select(ATM_ID, DAY, SEQ, AMOUNT)
    )
    grid_alphas = fit_amount(sorted_history).select(
        ATM_ID, F.col("alpha").alias("grid_alpha"), F.col("alpha").alias("centre")
    )
    runs = merge_runs(
        smooth_runs(
            join_slices(sorted_history, grid_alphas),
            [AMOUNT],
            _REFINEMENTS,
            keys,
            around=["centre"],
        ),
        keys,
    )
    valid_candidates = F.filter(
        _candidate_fits(), lambda entry: F.round(entry.alpha, 3).between(*REFINED_RANGE)
    )
    return _select_best_candidates(runs, fit=valid_candidates).select(
        *keys,
        F.round("fit.alpha", 3).alias("alpha"),
        non_negative_or_zero("fit.sse").alias("sse"),
        non_negative_or_zero("fit.level").alias("level_kwd"),
        F.col("n").alias("n_used"),
    )


def update_levels(history: DataFrame, params: DataFrame) -> DataFrame:
    """Incrementally update stored levels with rows dated after ``last_train_dt``, without refitting alpha.

    Returns the parameter table plus ``n_new``. A null or negative level resets to 0, and an invalid
    alpha is treated as ``DEFAULT_ALPHA``.
    """
    alpha_columns = [f"alpha_{suffix}" for suffix in _MEASURE_SUFFIXES]
    valid_alphas = (
        F.when(F.col(name).between(0, 1), F.col(name))
        .otherwise(DEFAULT_ALPHA)
        .alias(name)
        for name in alpha_columns
    )
    joined = join_lookup(
        history,
        params.select(ATM_ID, "last_train_dt", *valid_alphas),
        [ATM_ID],
        (DAY, SEQ),
    )
    new_rows = joined.filter(
        F.col("last_train_dt").isNull() | (F.col(DAY) > F.col("last_train_dt"))
    )
    runs = merge_runs(smooth_runs(new_rows, WITHDRAWALS, [0.0], around=alpha_columns))

    n_new = F.coalesce("n", F.lit(0))
    updates = {"n_new": n_new, "last_train_dt": F.coalesce(DAY, "last_train_dt")}
    for index, suffix in enumerate(_MEASURE_SUFFIXES):
        initial_level = non_negative_or_zero(f"ses_level_{suffix}")
        updated_level = (
            initial_level * F.pow(1 - F.col("alpha")[index], "n") + F.col("rise")[index]
        )
        updates[f"ses_level_{suffix}"] = non_negative_or_zero(
            F.coalesce(updated_level, initial_level)
        )
        updates[f"n_used_{suffix}"] = F.try_add(f"n_used_{suffix}", n_new)
    return (
        params.join(runs, ATM_ID, "left")
        .withColumns(updates)
        .select(*SES.columns, "n_new")
    )


def forecast_intervals(
    history: DataFrame, requests: DataFrame, lower: float = 0.05, upper: float = 0.95
) -> DataFrame:
    """Forecast the amount for deduplicated requests, with prediction intervals from each ATM's residual quantiles."""
    sorted_history = materialize_sorted_history(
        history.select(ATM_ID, DAY, SEQ, AMOUNT)
    )
    fits = checkpoint_dataframe(fit_amount(sorted_history))
    history_with_alpha = join_slices(sorted_history, fits.select(ATM_ID, "alpha"))
    residuals = one_step_forecasts(history_with_alpha, AMOUNT).withColumn(
        "error", F.col(AMOUNT) - F.col("forecast")
    )
    quantiles = exact_quantiles(
        residuals,
        [ATM_ID],
        "error",
        {"low": lower, "high": upper},
        spread_by=(DAY, SEQ),
    )
    return requests.join(fits.join(quantiles, ATM_ID, "left"), ATM_ID, "left").select(
        DAY,
        ATM_ID,
        non_negative_or_zero("level").alias(PREDICTED_AMOUNT),
        floor_at_zero(F.col("level") + F.col("low")).alias("lower_kwd"),
        floor_at_zero(F.col("level") + F.col("high")).alias("upper_kwd"),
        F.coalesce("n_values", F.lit(0)).alias("n_errors"),
    )
