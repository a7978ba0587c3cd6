"""Parameter table schemas and prediction settings for the three baseline models."""

from collections.abc import Mapping
from dataclasses import dataclass

from tillcast.columns import ATM_ID


@dataclass(frozen=True)
class Baseline:
    """A model that forecasts one constant amount and count per machine."""

    name: str
    schema: Mapping[str, str]
    amount: str
    count: str
    answers_repeats: bool = False

    @property
    def columns(self) -> list[str]:
        """The columns of the parameter table, in order."""
        return list(self.schema)


NAIVE = Baseline(
    "naive",
    {ATM_ID: "string", "last_withdrawn_kwd": "double", "last_withdraw_count": "double"},
    amount="last_withdrawn_kwd",
    count="last_withdraw_count",
    answers_repeats=True,
)
MOVING_AVERAGE = Baseline(
    "moving_average",
    {
        ATM_ID: "string",
        "ma_kwd": "double",
        "ma_cnt": "double",
        "window_size": "int",
        "n_used": "bigint",
    },
    amount="ma_kwd",
    count="ma_cnt",
)
SES = Baseline(
    "ses",
    {
        ATM_ID: "string",
        "ses_level_kwd": "double",
        "ses_level_cnt": "double",
        "alpha_kwd": "double",
        "alpha_cnt": "double",
        "n_used_kwd": "bigint",
        "n_used_cnt": "bigint",
        "last_train_dt": "date",
    },
    amount="ses_level_kwd",
    count="ses_level_cnt",
)

BASELINES = {model.name: model for model in (NAIVE, MOVING_AVERAGE, SES)}
