"""Reference SQL (DuckDB dialect) for the parsed tables.

These statements restate the parsing rules independently of the Spark
code, over tables registered as views under their source names. Query
modules build their own reference SQL on top of them; the tests run both
and compare.
"""

_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def _field(start: int, end: int) -> str:
    return f"nullif(trim(substr(line, {start}, {end - start + 1}), ' '), '')"


def _decimal(expr: str) -> str:
    return f"case when regexp_full_match({expr}, '{_DECIMAL}') then cast({expr} as double) end"


def _integer(expr: str) -> str:
    return f"case when regexp_full_match({expr}, '[+-]?[0-9]+') then cast({expr} as integer) end"


PARSED_DAILY_SQL = f"""
select id, date, element,
       {_decimal("regexp_replace(value, '^\\s+|\\s+$', '', 'g')")} as value,
       measurement_flag, quality_flag, source_flag, observation_time,
       case when regexp_full_match(date, '[0-9]{{8}}') then cast(try_strptime(date, '%Y%m%d') as date) end as obs_date,
       case when regexp_full_match(substr(date, 1, 4), '[0-9]{{4}}') then cast(substr(date, 1, 4) as integer) end as year
from daily
"""

PARSED_STATIONS_SQL = f"""
select {_field(1, 11)} as id,
       {_decimal(_field(13, 20))} as latitude,
       {_decimal(_field(22, 30))} as longitude,
       {_decimal(_field(32, 37))} as elevation,
       {_field(39, 40)} as state,
       {_field(42, 71)} as name,
       {_field(73, 75)} as gsn_flag,
       {_field(77, 79)} as hcn_crn_flag,
       {_field(81, 85)} as wmo_id,
       substr({_field(1, 11)}, 1, 2) as country_code
from station_lines
"""

PARSED_STATES_SQL = f"select {_field(1, 2)} as code, {_field(4, 50)} as name from state_lines"

PARSED_COUNTRIES_SQL = f"select {_field(1, 2)} as code, {_field(4, 50)} as name from country_lines"

PARSED_INVENTORY_SQL = f"""
select {_field(1, 11)} as id,
       {_decimal(_field(13, 20))} as latitude,
       {_decimal(_field(22, 30))} as longitude,
       {_field(32, 35)} as element,
       {_integer(_field(37, 40))} as first_year,
       {_integer(_field(42, 45))} as last_year
from inventory_lines
"""


def with_parsed(body: str, *names: str) -> str:
    """Prefix a query with CTEs of the parsed tables it names."""
    known = {
        "pdaily": PARSED_DAILY_SQL, "pstations": PARSED_STATIONS_SQL,
        "pstates": PARSED_STATES_SQL, "pcountries": PARSED_COUNTRIES_SQL,
        "pinventory": PARSED_INVENTORY_SQL,
    }
    ctes = ",\n".join(f"{n} as ({known[n]})" for n in names)
    return f"with {ctes}\n{body}"


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str, radius: float = 6373.0) -> str:
    """The capped haversine distance in km as a DuckDB expression."""
    h = (f"(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * "
         f"cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))")
    capped = f"(case when {h} > 1 then 1.0 else {h} end)"
    return f"(2 * {radius} * atan2(sqrt({capped}), sqrt(1 - {capped})))"
