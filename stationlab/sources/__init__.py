"""Readers and writers: daily observations, fixed-width metadata, CSV folders."""

from stationlab.sources.daily import (RAW_DAILY_SCHEMA, parse_daily, read_daily,
                                      read_daily_csv, read_daily_raw, read_daily_years)
from stationlab.sources.fixed_width import (read_countries, read_fixed_width, read_inventory,
                                            read_states, read_stations)

__all__ = [
    "RAW_DAILY_SCHEMA", "parse_daily", "read_countries", "read_daily",
    "read_daily_csv", "read_daily_raw", "read_fixed_width",
    "read_inventory", "read_states", "read_stations",
]
