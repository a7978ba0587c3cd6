"""Calendar, lag and rolling-mean features for a panel with one row per ATM and calendar day."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.columns import DAY, MEASURES
from tillcast.functions.calendar import (
    DEFAULT_WEEKEND,
    atm_date_window,
    count_preceding,
    is_weekend,
)
from tillcast.operators.standardize import existing_columns

LAGS = (1, 7, 14)
MEAN_WINDOWS = (7, 14)
CALENDAR_FEATURES = ("dow", "is_weekend", "dom", "month")


def min_periods(window_size: int) -> int:
    """Return the number of non-null values a rolling window requires: 60% rounded down, but at least 3."""
    return max(3, window_size * 3 // 5)


def history_feature_names(
    measure: str, lags: Sequence[int] = LAGS, windows: Sequence[int] = MEAN_WINDOWS
) -> list[str]:
    """Return the lag and rolling-mean feature names for a measure."""
    return [f"{measure}_lag{lag}" for lag in lags] + [
        f"{measure}_ma{window_size}" for window_size in windows
    ]


def calendar_features(df: DataFrame) -> DataFrame:
    """Add ``dow`` (Monday is 0), ``dom`` and ``month``."""
    return df.withColumns(
        {"dow": F.weekday(DAY), "dom": F.dayofmonth(DAY), "month": F.month(DAY)}
    )


def weekend_flag(df: DataFrame, weekend: Iterable[int] = DEFAULT_WEEKEND) -> DataFrame:
    """Add ``is_weekend`` as 0 or 1."""
    return df.withColumn("is_weekend", is_weekend(DAY, weekend))


def lag_features(
    panel: DataFrame, measures: Sequence[str] = MEASURES, lags: Sequence[int] = LAGS
) -> DataFrame:
    """Add ``<measure>_lag<n>``: the ATM's value n days earlier."""
    date_window = atm_date_window()
    return panel.withColumns(
        {
            f"{name}_lag{lag}": F.lag(name, lag).over(date_window)
            for name in existing_columns(panel, measures)
            for lag in lags
        }
    )


def rolling_mean_features(
    panel: DataFrame,
    measures: Sequence[str] = MEASURES,
    windows: Sequence[int] = MEAN_WINDOWS,
) -> DataFrame:
    """Add ``<measure>_ma<n>``: the ATM's mean over the previous n days, or null if ``min_periods`` is not met."""
    date_window = atm_date_window()

    def trailing_mean(name: str, window_size: int) -> Column:
        count = count_preceding(name, date_window, window_size)
        return F.when(
            count >= min_periods(window_size),
            F.sum(name).over(date_window.rowsBetween(-window_size, -1)) / count,
        )

    return panel.withColumns(
        {
            f"{name}_ma{n}": trailing_mean(name, n)
            for name in existing_columns(panel, measures)
            for n in windows
        }
    )


def impute_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Fill missing values in the given feature columns with 0."""
    return df.fillna(0, subset=list(features)) if features else df


def build_features(
    panel: DataFrame,
    weekend: Iterable[int] = DEFAULT_WEEKEND,
    impute: bool = True,
    lags: Sequence[int] = LAGS,
    windows: Sequence[int] = MEAN_WINDOWS,
) -> DataFrame:
    """Build the feature matrix for the measures present in the panel. The measures themselves are not imputed."""
    feature_names = [
        name
        for measure in existing_columns(panel, MEASURES)
        for name in history_feature_names(measure, lags, windows)
    ]
    features_df = (
        panel.transform(lag_features, lags=lags)
        .transform(rolling_mean_features, windows=windows)
        .transform(calendar_features)
        .transform(weekend_flag, weekend)
        .select(*panel.columns, *CALENDAR_FEATURES, *feature_names)
    )
    return impute_features(features_df, feature_names) if impute else features_df
