"""Column expressions shared by the readers and operators."""

from stationlab.functions.columns import (
    blank_to_null,
    country_code,
    days_in_year,
    observation_date,
    observation_year,
    parse_decimal,
    parse_integer,
    parse_value,
)

__all__ = [
    "blank_to_null",
    "country_code",
    "days_in_year",
    "observation_date",
    "observation_year",
    "parse_decimal",
    "parse_integer",
    "parse_value",
]
