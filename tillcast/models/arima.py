"""Per-machine seasonal ARIMA with automatic order selection.

With ``B`` the one-day backshift operator and ``e`` the one-step errors, the model family is

    (1 - ar B)(1 - weekly_ar B^7)(1 - B^lag) y = (1 - ma B)(1 - weekly_ma B^7) e

Spark imputes missing days and picks the differencing ``lag``, 1 or 7, with the lower variance. Each of the 16
subsets of the four coefficients is then fitted by conditional least squares, and the one with the lowest AICc
is selected (Box and Jenkins, 1970; Hyndman and Khandakar, 2008). A mean-only candidate is scored on the same
days. A subset is skipped only when the series is too short to identify it.
"""

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.columns import AMOUNT, DAY, ATM_ID, PREDICTED_AMOUNT
from tillcast.functions.calendar import atm_date_window, atm_cumulative_window
from tillcast.functions.numbers import finite_or_null, non_negative_or_zero
from tillcast.functions.series import collect_in_date_order
from tillcast.models.seasonal import WEEK

# Coefficients are stored in this order: ar, weekly_ar, ma, weekly_ma.
_LAGS = (1, WEEK, 1, WEEK)
_SIGNS = (-1, -1, 1, 1)
_SUBSETS = np.array(sorted(product((False, True), repeat=4), key=sum))
# Initial values by differencing lag: differencing noise induces a strong moving-average term at that lag.
_INITIAL_COEFFICIENTS = {1: (0.1, 0.1, 0.8, 0.0), WEEK: (0.3, 0.1, 0.1, 0.8)}
# Keeping every coefficient inside this bound keeps the model stationary and invertible.
_COEFFICIENT_BOUND = 0.98
# A candidate has converged once the relative change in its squared error falls below this value.
_CONVERGENCE_TOLERANCE = 2e-4
# The largest lag in the model equation.
_MAX_LAG = 2 * WEEK + 1
_FIT_SCHEMA = {
    "used": "array<boolean>",
    "coefficients": "array<double>",
    "sigma_kwd": "double",
    "last_values": "array<double>",
    "last_errors": "array<double>",
}


def _backshift(series: np.ndarray, lag: int) -> np.ndarray:
    shifted = np.zeros_like(series)
    shifted[lag:] = series[:-lag]
    return shifted


def _apply_inverse_filter(
    series: np.ndarray, weight: np.ndarray, lag: int
) -> np.ndarray:
    """Apply 1 / (1 - weight B^lag), doubling the lag until the remaining terms are negligible."""
    result = series.copy()
    while lag < len(result) and np.abs(weight).max() > 1e-9:
        result[lag:] += weight * result[:-lag]
        weight, lag = weight * weight, 2 * lag
    return result


def _compute_residuals(differences: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    """Return one-step residuals, with one row per day and one column per row of ``coefficients``."""
    residuals = np.repeat(differences[:, None], len(coefficients), axis=1)
    for weight, lag, sign in zip(coefficients.T, _LAGS, _SIGNS):
        residuals = (
            _apply_inverse_filter(residuals, weight, lag)
            if sign > 0
            else residuals - weight * _backshift(residuals, lag)
        )
    return residuals


def _gauss_newton_step(
    coefficients: np.ndarray,
    subsets: np.ndarray,
    residuals: np.ndarray,
    weights: np.ndarray,
    damping: np.ndarray,
) -> np.ndarray:
    """Take one damped step on each candidate's active coefficients to reduce the weighted squared error."""
    jacobian = np.zeros((*subsets.shape, len(residuals)))
    for term, (lag, sign) in enumerate(zip(_LAGS, _SIGNS)):
        if (has_term := subsets[:, term]).any():
            jacobian[has_term, term] = (
                sign
                * weights
                * _backshift(
                    _apply_inverse_filter(
                        residuals[:, has_term], coefficients[has_term, term], lag
                    ),
                    lag,
                ).T
            )
    hessian = jacobian @ jacobian.transpose(0, 2, 1) + (damping + 1e-12)[
        :, None, None
    ] * np.eye(len(_LAGS))
    gradient = np.einsum("ctd,dc->ct", jacobian, residuals)
    return np.clip(
        coefficients - np.linalg.solve(hessian, gradient[:, :, None])[:, :, 0],
        -_COEFFICIENT_BOUND,
        _COEFFICIENT_BOUND,
    )


def _aicc(sse: np.ndarray, n_days: float, n_parameters: np.ndarray | int) -> np.ndarray:
    return n_days * np.log(sse / n_days + 1e-18) + 2 * n_parameters * n_days / (
        n_days - n_parameters - 1
    )


def _fit_series(values: np.ndarray, observed: np.ndarray, lag: int) -> tuple:
    """Fit all subsets to convergence in one vectorized loop and return the best. Imputed days have zero weight."""
    scale = values.max() or 1.0
    has_lag = np.arange(len(values)) >= lag
    differences = (values - _backshift(values, lag)) * has_lag / scale
    weights = 1.0 * (observed & has_lag)
    coefficients = _SUBSETS * _INITIAL_COEFFICIENTS[lag]
    residuals = _compute_residuals(differences, coefficients)
    sse = weights @ np.square(residuals)
    damping = np.full(len(_SUBSETS), 1e-3)
    n, k = weights.sum(), _SUBSETS.sum(axis=1) + 1
    identifiable = (n > k + 1) & (n > (_SUBSETS * _LAGS).max(axis=1))
    active = np.flatnonzero(identifiable & _SUBSETS.any(axis=1))
    while active.size:
        trial = _gauss_newton_step(
            coefficients[active],
            _SUBSETS[active],
            residuals[:, active],
            weights,
            (damping * sse)[active],
        )
        trial_residuals = _compute_residuals(differences, trial)
        sse_reduction = sse[active] - weights @ np.square(trial_residuals)
        improved = sse_reduction > 0
        coefficients[active[improved]], residuals[:, active[improved]] = (
            trial[improved],
            trial_residuals[:, improved],
        )
        sse[active[improved]] -= sse_reduction[improved]
        damping[active] *= np.where(improved, 0.3, 20.0)
        active = active[np.abs(sse_reduction) > _CONVERGENCE_TOLERANCE * sse[active]]

    aicc_scores = np.where(identifiable, _aicc(sse, n, k), np.inf)
    deviations = (values - values[observed].mean()) / scale
    mean_model_aicc = _aicc(weights @ np.square(deviations), n, 2) if n > 3 else -np.inf
    if not aicc_scores[best := aicc_scores.argmin()] < mean_model_aicc:
        return (
            None,
            None,
            scale * np.sqrt(np.square(deviations[observed]).mean()),
            None,
            None,
        )
    # Pad the presample period by repeating the first days of the series with zero residuals.
    presample = values[np.arange(-_MAX_LAG, 0) % lag], np.zeros(_MAX_LAG)
    state = (
        np.append(*parts)[-_MAX_LAG:]
        for parts in zip(presample, (values, scale * residuals[:, best]))
    )
    return _SUBSETS[best], coefficients[best], scale * np.sqrt(sse[best] / n), *state


def _expand_lag_polynomial(*factors: tuple[float, int]) -> np.ndarray:
    """Return the coefficients of B^_MAX_LAG down to B^1 in the product of the factors (1 - weight B^lag)."""
    weights = np.eye(1, _MAX_LAG + 1)[0]
    for weight, lag in factors:
        weights = weights - weight * _backshift(weights, lag)
    return weights[:0:-1]


def _forecast_series(
    lag: int,
    coefficients: np.ndarray,
    values: np.ndarray,
    residuals: np.ndarray,
    horizons: np.ndarray,
) -> np.ndarray:
    """Forecast recursively with future errors set to 0, and return the values at the given ``horizons``."""
    factors = list(zip(coefficients, _LAGS))
    ar_weights = _expand_lag_polynomial(*factors[:2], (1.0, lag))
    ma_weights = _expand_lag_polynomial(*factors[2:])
    series, shocks = (
        np.append(history, np.zeros(horizons.max())) for history in (values, residuals)
    )
    for day in range(_MAX_LAG, len(series)):
        series[day] = (
            ma_weights @ shocks[day - _MAX_LAG : day]
            - ar_weights @ series[day - _MAX_LAG : day]
        )
    return series[_MAX_LAG - 1 + horizons]


def _prepare_series(panel_df: DataFrame) -> DataFrame:
    """Return one row per machine with its imputed series and differencing lag."""
    amount, weekday = F.col(AMOUNT), F.weekday(DAY)

    def forward_fill(value: Column) -> Column:
        return F.last(value, ignorenulls=True).over(atm_cumulative_window())

    # Forward-fill all weekdays in one window; partitioning by weekday would sort another copy of the rows.
    same_weekday_amount = F.array(
        *(forward_fill(F.when(weekday == dow, amount)) for dow in range(WEEK))
    )[weekday]
    imputed_df = panel_df.select(
        ATM_ID,
        DAY,
        AMOUNT,
        amount.isNotNull().alias("observed"),
        F.coalesce(same_weekday_amount, forward_fill(amount)).alias("value"),
        *(
            (amount - F.lag(AMOUNT, lag).over(atm_date_window())).alias(f"change_{lag}")
            for lag in (1, WEEK)
        ),
    )
    return imputed_df.groupBy(ATM_ID).agg(
        F.max(DAY).alias("last_dt"),
        F.count(AMOUNT).alias("n_used"),
        F.avg(AMOUNT).alias("mean_kwd"),
        F.when(F.var_pop("change_1") < F.var_pop(f"change_{WEEK}"), 1)
        .otherwise(WEEK)
        .alias("lag"),
        collect_in_date_order("value", "observed").alias("days"),
    )


def fit_arima(panel_df: DataFrame) -> DataFrame:
    """Return one row per machine with its ``model`` order, coefficients and initial forecast state.

    The model falls back to ``mean`` when no ARIMA order can be shown to outperform it.
    """

    @F.pandas_udf(
        ", ".join(f"{name} {data_type}" for name, data_type in _FIT_SCHEMA.items())
    )
    def fit(values: pd.Series, observed: pd.Series, lag: pd.Series) -> pd.DataFrame:
        with np.errstate(all="ignore"):
            return pd.DataFrame(
                map(_fit_series, values, observed, lag), columns=list(_FIT_SCHEMA)
            )

    p, weekly_p, q, weekly_q = (
        F.col("fit.used")[term].cast("int") for term in range(4)
    )
    d = (F.col("lag") == 1).cast("int")
    order = F.format_string(
        "ARIMA(%d,%d,%d)(%d,%d,%d)[7]", p, d, q, weekly_p, 1 - d, weekly_q
    )
    fitted_df = _prepare_series(panel_df).withColumn(
        "fit", fit("days.value", "days.observed", "lag")
    )
    return fitted_df.select(
        ATM_ID,
        F.when(F.col("fit.used").isNotNull(), order).otherwise("mean").alias("model"),
        "last_dt",
        "n_used",
        "mean_kwd",
        "lag",
        "fit.coefficients",
        "fit.sigma_kwd",
        "fit.last_values",
        "fit.last_errors",
    )


def predict_arima(requests_df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Forecast amounts for distinct requests. ``sigma_kwd`` is the model's one-step RMSE.

    A date on or before the machine's last training date gets the forecast for the first future date with the
    same weekday. A machine without history gets 0, with the model set to ``none``.
    """

    @F.pandas_udf("array<double>")
    def forecast(state: pd.DataFrame) -> pd.Series:
        with np.errstate(all="ignore"):
            return pd.Series(
                [_forecast_series(*row) for row in state.itertuples(index=False)]
            )

    def get_horizon(day: Column) -> Column:
        days_ahead = F.datediff(day, "last_dt")
        return F.when(days_ahead > 0, days_ahead).otherwise(
            F.pmod(days_ahead - 1, F.lit(WEEK)) + 1
        )

    state = F.struct(
        "lag",
        "coefficients",
        "last_values",
        "last_errors",
        F.transform(DAY, get_horizon).alias("ahead"),
    )
    forecasts_df = (
        requests_df.groupBy(ATM_ID)
        .agg(F.collect_list(DAY).alias(DAY))
        .join(models_df.dropna(subset=["coefficients"]), ATM_ID)
        .withColumn("path", forecast(state))
        .select(ATM_ID, F.inline(F.arrays_zip(DAY, "path")))
    )
    return (
        requests_df.join(forecasts_df, [ATM_ID, DAY], "left")
        .join(models_df, ATM_ID, "left")
        .select(
            DAY,
            ATM_ID,
            non_negative_or_zero(finite_or_null(F.coalesce("path", "mean_kwd"))).alias(
                PREDICTED_AMOUNT
            ),
            F.coalesce("model", F.lit("none")).alias("model"),
            "sigma_kwd",
            F.coalesce("n_used", F.lit(0)).alias("n_used"),
        )
    )
