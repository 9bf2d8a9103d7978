"""Reference SQL (DuckDB dialect) for the jobs that hand tables on by name."""

from .weather import DAILY_COLUMNS, MONTHLY_COLUMNS
from .weather_sql import DAILY_WEATHER_SQL, MONTHLY_WEATHER_SQL

_NO_NUMBERS = ("formatted_date", "precip type", "wind_strength", "month", "mode_precip_type")


def _profile(table: str, columns: list[str]) -> list[str]:
    return [
        f"""SELECT '{table}' AS table_name, {at} AS position, '{c}' AS column_name, count(*) AS row_count,
                   count("{c}") AS filled, {"NULL" if c in _NO_NUMBERS else f'avg("{c}")'}::DOUBLE AS mean_value FROM {table}"""
        for at, c in enumerate(columns, start=1)
    ]


LOAD_WEATHER_TABLES_SQL = f"""
WITH daily_weather AS ({DAILY_WEATHER_SQL}), monthly_weather AS ({MONTHLY_WEATHER_SQL})
{" UNION ALL ".join(_profile("daily_weather", DAILY_COLUMNS) + _profile("monthly_weather", MONTHLY_COLUMNS))}
"""
