"""Column names shared by all tables."""

from pyspark.sql import DataFrame

ATM_ID = "atm_id"
DAY = "dt"
KEY_COLUMNS = (ATM_ID, DAY)

# Arrival order, of any orderable type. Determines which row of a day is "first" or "last".
SEQ = "seq"

REGION = "region"
LOCATION_TYPE = "location_type"
REPORTED_DT = "reported_dt"
DUP_FLAG = "dup_flag"

AMOUNT = "withdrawn_kwd"
COUNT = "withdraw_count"
WITHDRAWALS = (AMOUNT, COUNT)
DEPOSITS = "deposited_kwd"

# Source column names of the four measures, mapped to the short names used downstream.
MEASURE_ALIASES = {
    "total_withdrawn_amount_kwd": "withdrawn_kwd",
    "total_withdraw_txn_count": "withdraw_count",
    "total_deposited_amount_kwd": "deposited_kwd",
    "total_deposit_txn_count": "deposit_count",
}
MEASURES = tuple(MEASURE_ALIASES.values())

PREDICTED_AMOUNT = "predicted_withdrawn_kwd"
PREDICTED_COUNT = "predicted_withdraw_count"
PREDICTIONS = (PREDICTED_AMOUNT, PREDICTED_COUNT)
FORECAST_COLUMNS = (DAY, ATM_ID, *PREDICTIONS)

# Placeholder for a missing region or location type.
UNKNOWN = "unknown"


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name
