"""Column expressions shared by the operators: exact rounding, dates, codes."""

from tradelake.functions.codes import normalized_broker_code
from tradelake.functions.dates import (
    business_date,
    calendar_date,
    date_in_path,
    iso_date,
    month_of,
    period_start_end,
)
from tradelake.functions.numeric import rounded_quotient, to_money

__all__ = [
    "business_date",
    "calendar_date",
    "date_in_path",
    "iso_date",
    "month_of",
    "normalized_broker_code",
    "period_start_end",
    "rounded_quotient",
    "to_money",
]
