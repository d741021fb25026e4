"""Jobs over whole-building hourly energy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomflow.operators import energy
from roomflow.session import scratch_path
from roomflow.sources.tables import read_table

# Counted hours: exact repeats once, null kWh ignored, hour = start of day + hour of day.
_COUNTED_HOURS = """
WITH h AS (SELECT DISTINCT * FROM energy_hourly),
c AS (SELECT meter_id, building, kwh, start_of_day + hour_of_day * INTERVAL 1 HOUR AS hour_ts
      FROM h WHERE kwh IS NOT NULL)
"""

# Daily kWh per meter and period, as DuckDB SQL over the energy table.
DAILY_ENERGY_BY_PERIOD_SQL = _COUNTED_HOURS + """
SELECT meter_id, CAST(hour_ts AS DATE) AS day_date,
       CASE WHEN isodow(hour_ts) >= 6 THEN 'Weekend'
            WHEN hour(hour_ts) BETWEEN 9 AND 17 THEN 'Working Hours'
            ELSE 'Unoccupied Hours' END AS period,
       SUM(kwh) AS kwh, COUNT(*) AS hours
FROM c GROUP BY ALL
"""

# Trailing 24-hour mean per meter, the window measured in time.
ENERGY_MOVING_AVERAGE_SQL = _COUNTED_HOURS + """
SELECT meter_id, hour_ts, kwh, AVG(kwh) OVER w AS kwh_24h, COUNT(kwh) OVER w AS hours_in_window
FROM c
WINDOW w AS (PARTITION BY meter_id ORDER BY hour_ts
             RANGE BETWEEN INTERVAL 86399999999 MICROSECONDS PRECEDING AND CURRENT ROW)
"""

# Per-meter energy profile; the peak hour is the earliest hour of the largest kWh.
BUILDING_ENERGY_REPORT_SQL = _COUNTED_HOURS + """
, p AS (SELECT meter_id, MAX(kwh) AS peak_kwh FROM c GROUP BY meter_id)
SELECT c.meter_id, MIN(building) AS building, MIN(hour_ts) AS first_hour, MAX(hour_ts) AS last_hour,
       COUNT(*) AS hours, ANY_VALUE(p.peak_kwh) AS peak_kwh,
       MIN(hour_ts) FILTER (WHERE kwh = p.peak_kwh) AS peak_hour,
       AVG(kwh) FILTER (WHERE hour(hour_ts) BETWEEN 6 AND 17) AS work_mean,
       AVG(kwh) FILTER (WHERE hour(hour_ts) NOT BETWEEN 6 AND 17) AS off_mean,
       AVG(kwh) FILTER (WHERE isodow(hour_ts) <= 5) AS weekday_mean,
       AVG(kwh) FILTER (WHERE isodow(hour_ts) >= 6) AS weekend_mean
FROM c JOIN p USING (meter_id) GROUP BY c.meter_id
"""


def daily_energy_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily kWh per meter split into weekend, working and unoccupied hours."""
    return energy.daily_energy_by_period(read_table(spark, data_dir, "energy_hourly"))


def energy_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 24-hour moving average per meter."""
    return energy.energy_moving_average(read_table(spark, data_dir, "energy_hourly"))


def building_energy_report(spark: SparkSession, exports: str, daily: str | None = None) -> DataFrame:
    """Per-meter energy profile of a folder of raw exports.

    Writes each day's kWh by period to `daily`, by default a new folder beside the checkpoints.
    """
    hourly = energy.read_energy_export(spark, exports)
    energy.daily_energy_by_period(hourly).write.parquet(daily or scratch_path(spark, "daily-energy"))
    return energy.building_energy_report(hourly)
