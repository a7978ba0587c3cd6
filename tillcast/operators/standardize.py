"""Row-level transformations from raw text to typed rows with valid keys. None of them triggers a shuffle.

Every step accepts both raw strings and already typed columns, so the same job runs on a
CSV export, a Parquet feed or a table written by an upstream job.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillcast.columns import (
    DAY,
    DUP_FLAG,
    ATM_ID,
    KEY_COLUMNS,
    MEASURE_ALIASES,
    MEASURES,
    REGION,
    REPORTED_DT,
    SEQ,
    WITHDRAWALS,
)
from tillcast.functions.cells import (
    WHITESPACE,
    BYTE_ORDER_MARK,
    FIRST_YEAR,
    LAST_YEAR,
    is_flagged,
    null_if_missing,
    parse_day,
    parse_number,
    parse_time,
)
from tillcast.functions.numbers import (
    finite_or_null,
    floor_at_zero,
    non_negative_or_zero,
)

REQUIRED_TO_CLEAN = (DAY, ATM_ID)
REQUIRED_TO_TRAIN = (DAY, ATM_ID, *WITHDRAWALS)

KEPT = "kept"
FLAGGED = "flagged"
BAD_KEY = "bad_key"
REPORT_DAY = "report_day"


class MissingColumnsError(ValueError):
    """Raised when inputs lack required columns. ``missing`` maps each such input to its missing columns."""

    def __init__(self, missing: Mapping[str, Sequence[str]]):
        self.missing = dict(missing)
        display_names = {
            short: f"{short} (or {long})" for long, short in MEASURE_ALIASES.items()
        }
        messages = (
            f"{source} lacks required columns: {', '.join(display_names.get(name, name) for name in names)}"
            for source, names in missing.items()
        )
        super().__init__("; ".join(messages))


def existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the ``names`` that are columns of ``df``, in the given order."""
    columns = set(df.columns)
    return [name for name in names if name in columns]


def _normalize_header(name: str) -> str:
    return name.removeprefix(BYTE_ORDER_MARK).strip(WHITESPACE).lower()


def require_columns(**inputs: tuple[DataFrame, Sequence[str]]) -> None:
    """Fail fast if required columns are missing, listing all of them for every input.

    Header case and surrounding whitespace are ignored, and a measure may use its long alias.
    """
    missing = {}
    for source, (df, required) in inputs.items():
        available = {_normalize_header(name) for name in df.columns}
        available |= {
            MEASURE_ALIASES[name] for name in available & MEASURE_ALIASES.keys()
        }
        if missing_cols := [name for name in required if name not in available]:
            missing[source] = missing_cols
    if missing:
        raise MissingColumnsError(missing)


def normalize_headers(df: DataFrame) -> DataFrame:
    """Lowercase and trim column names. If the normalized names collide, keep the first column."""
    names = [_normalize_header(name) for name in df.columns]
    unique_positions = [
        position for position, name in enumerate(names) if name not in names[:position]
    ]
    if names == df.columns and len(unique_positions) == len(names):
        return df
    positional_df = df.toDF(*(f"c{position}" for position in range(len(names))))
    return positional_df.select(
        *(F.col(f"c{position}").alias(names[position]) for position in unique_positions)
    )


def select_required(
    df: DataFrame, required: Sequence[str], optional: Sequence[str] = ()
) -> DataFrame:
    """Select the required columns and any optional ones that exist."""
    if missing_cols := [name for name in required if name not in df.columns]:
        raise MissingColumnsError({"input": missing_cols})
    return df.select(*dict.fromkeys([*required, *existing_columns(df, optional)]))


def _is_text(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, StringType)


def _to_double(df: DataFrame, name: str) -> Column:
    return (
        parse_number(name)
        if _is_text(df, name)
        else finite_or_null(F.col(name).cast("double"))
    )


def _null_out_of_range_date(day: Column) -> Column:
    return F.when(F.year(day).between(FIRST_YEAR, LAST_YEAR), day)


def _to_date(df: DataFrame, name: str, day_format: str | None = None) -> Column:
    if not _is_text(df, name):
        return _null_out_of_range_date(F.col(name).cast("date"))
    return (
        _null_out_of_range_date(F.try_to_date(name, day_format))
        if day_format
        else parse_day(name)
    )


def _to_timestamp(df: DataFrame, name: str) -> Column:
    return parse_time(name) if _is_text(df, name) else F.col(name).cast("timestamp_ntz")


def coerce_numeric(df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Cast the measures to double. Unparseable values, NaN and infinities become null."""
    return df.withColumns(
        {name: _to_double(df, name) for name in existing_columns(df, measures)}
    )


def alias_measures(
    df: DataFrame, mapping: Mapping[str, str] = MEASURE_ALIASES
) -> DataFrame:
    """Copy each measure from its long alias to its short name as a double, overwriting any existing column."""
    return df.withColumns(
        {mapping[name]: _to_double(df, name) for name in existing_columns(df, mapping)}
    )


def null_missing_text(
    df: DataFrame, names: Sequence[str] = (ATM_ID, REGION, DUP_FLAG)
) -> DataFrame:
    """Replace missing-value markers such as ``NA`` and ``null`` with null. Other strings keep their case and whitespace."""
    return df.withColumns(
        {name: null_if_missing(name) for name in existing_columns(df, names)}
    )


def null_missing_cells(df: DataFrame) -> DataFrame:
    """Apply ``null_missing_text`` to every string column."""
    return null_missing_text(
        df, [name for name, dtype in df.dtypes if dtype == "string"]
    )


def parse_dates(
    df: DataFrame,
    dates: Sequence[str] = (DAY,),
    times: Sequence[str] = (REPORTED_DT,),
    day_format: str | None = None,
) -> DataFrame:
    """Parse the ``dates`` columns as dates and the ``times`` columns as ``timestamp_ntz``. Invalid values become null.

    Dates are parsed as ISO unless ``day_format`` gives a Spark pattern such as ``dd/MM/yyyy``.
    """
    for name in existing_columns(df, dates):
        # Exploding a single-element array stops Spark from inlining the parse expression into every downstream date filter.
        df = df.withColumn(name, F.explode(F.array(_to_date(df, name, day_format))))
    return df.withColumns(
        {name: _to_timestamp(df, name) for name in existing_columns(df, times)}
    )


def with_report_day(feed: DataFrame) -> DataFrame:
    """Add ``report_day`` to a raw feed. The date is parsed even if the time part of ``reported_dt`` is invalid."""
    require_columns(feed=(feed, [REPORTED_DT]))
    normalized = normalize_headers(feed)
    return normalized.withColumn(REPORT_DAY, _to_date(normalized, REPORTED_DT))


def has_valid_key() -> Column:
    """Return a predicate for typed rows with a non-null machine ID and date."""
    return F.col(ATM_ID).isNotNull() & F.col(DAY).isNotNull()


def drop_null_keys(df: DataFrame) -> DataFrame:
    """Drop typed rows with a null machine ID or date."""
    return df.filter(has_valid_key())


def drop_flagged(df: DataFrame, flag_col: str = DUP_FLAG) -> DataFrame:
    """Drop rows that the sender flagged as duplicates. Keep all rows if the flag column is missing."""
    return df.filter(~is_flagged(flag_col)) if flag_col in df.columns else df


def _status(df: DataFrame, is_valid_key: Column) -> Column:
    flagged = is_flagged(DUP_FLAG) if DUP_FLAG in df.columns else F.lit(False)
    return F.when(~is_valid_key, BAD_KEY).when(flagged, FLAGGED).otherwise(KEPT)


def report_status(reports: DataFrame) -> Column:
    """Return the validation status of each typed report: ``bad_key``, ``flagged`` or ``kept``."""
    return _status(reports, has_valid_key())


def clip_negative(df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Set negative measures to 0, preserving nulls."""
    return df.withColumns(
        {name: floor_at_zero(name) for name in existing_columns(df, measures)}
    )


def zero_fill_measures(df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Set null and negative measures to 0, the convention for training and daily totals."""
    return df.withColumns(
        {name: non_negative_or_zero(name) for name in existing_columns(df, measures)}
    )


def _with_seq(df: DataFrame) -> DataFrame:
    """Default ``seq`` to 0 for tables without an arrival order, such as a clean panel, so that all rows tie."""
    return df if SEQ in df.columns else df.withColumn(SEQ, F.lit(0).cast("bigint"))


def typed_reports(
    feed: DataFrame, required: Sequence[str] = REQUIRED_TO_CLEAN
) -> DataFrame:
    """Parse a raw feed into typed columns without dropping rows or clipping values. Unknown columns pass through."""
    require_columns(feed=(feed, required))
    coerced = alias_measures(coerce_numeric(normalize_headers(feed))).drop(
        *MEASURE_ALIASES
    )
    return _with_seq(parse_dates(null_missing_text(coerced)))


def keyed_reports(
    feed: DataFrame, required: Sequence[str] = REQUIRED_TO_CLEAN
) -> DataFrame:
    """Return the typed reports with a valid machine ID and date, including flagged duplicates."""
    return drop_null_keys(typed_reports(feed, required))


def usable_reports(
    feed: DataFrame, required: Sequence[str] = REQUIRED_TO_CLEAN
) -> DataFrame:
    """Return the reports that count towards daily totals: those with a valid key and no duplicate flag."""
    return drop_flagged(keyed_reports(feed, required))


def training_history(feed: DataFrame) -> DataFrame:
    """Return the baseline training data: all reports with a valid key, with null and negative measures set to 0."""
    return zero_fill_measures(
        keyed_reports(feed, REQUIRED_TO_TRAIN).select(*KEY_COLUMNS, SEQ, *WITHDRAWALS)
    )


def typed_rows(df: DataFrame, numeric_cols: Sequence[str] = ()) -> DataFrame:
    """Parse requests, actuals or forecasts into machine ID, date, arrival order and ``numeric_cols``."""
    selected = select_required(
        normalize_headers(df), (DAY, ATM_ID, *numeric_cols), optional=(SEQ,)
    )
    return _with_seq(
        coerce_numeric(parse_dates(null_missing_text(selected)), numeric_cols)
    )


def rejected_reports(df: DataFrame) -> DataFrame:
    """Return the rows to quarantine (invalid key or flagged duplicate), with their raw values and a ``reason``."""
    raw = normalize_headers(df)
    is_valid_key = null_if_missing(ATM_ID).isNotNull() & _to_date(raw, DAY).isNotNull()
    return raw.withColumn("reason", _status(raw, is_valid_key)).filter(
        F.col("reason") != KEPT
    )
