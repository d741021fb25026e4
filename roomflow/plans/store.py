"""Jobs that load device exports into the measurement store and query it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roomflow.operators import store
from roomflow.session import scratch_path
from roomflow.sources.tables import read_table


_TIME = r"(\d{4})/(\d{1,2})/(\d{1,2})\s+(\d{1,2}):(\d{1,2}):(\d{1,2})"
_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _time_sql(c: str) -> str:
    t = rf"regexp_replace({c}, '^\s+|\s+$', '', 'g')"
    parts = " || ".join(f"regexp_extract({t}, '{_TIME}', {i}) || '{sep}'"
                        for i, sep in zip(range(1, 7), ["-", "-", " ", ":", ":", ""]))
    return f"CASE WHEN regexp_full_match({t}, '{_TIME}') THEN try_strptime({parts}, '%Y-%m-%d %H:%M:%S') END"


def _num_sql(c: str) -> str:
    t = rf"regexp_replace({c}, '^\s+|\s+$', '', 'g')"
    return f"CASE WHEN regexp_full_match({t}, '{_NUMBER}') THEN TRY_CAST({t} AS DOUBLE) END"


# Typed wide series per export row, as DuckDB SQL.
READ_WIDE_SERIES_SQL = f"""
WITH e AS (SELECT source_file, file_row, device_id, {_time_sql("time")} AS ts,
                  {_num_sql("co2_value")} AS co2_ppm, {_num_sql("temperature_value")} AS temp_f,
                  {_num_sql("humidity_value")} AS humidity_pct, {_num_sql("voc_value")} AS voc
           FROM device_export)
SELECT * FROM e WHERE ts IS NOT NULL
"""

_SENSORS = [("co2", "co2_value", "co2_status"), ("temperature", "temperature_value", "temperature_status"),
            ("humidity", "humidity_value", "humidity_status"), ("voc", "voc_value", None),
            ("pm2_5", "pm2_5_value", None), ("occupancy", None, "occupancy_status")]

# Measurements after last-write-wins upsert of the whole export, as DuckDB SQL.
LOAD_DEVICE_EXPORTS_SQL = rf"""
WITH e AS (SELECT *, {_time_sql("time")} AS ts FROM device_export),
c AS ({" UNION ALL ".join(
    f"SELECT device_id, source_file, file_row, ts, '{n}' AS sensor_name, "
    f"{'CAST(' + v + ' AS VARCHAR)' if v else 'CAST(NULL AS VARCHAR)'} AS raw, "
    f"{'CAST(' + st + ' AS VARCHAR)' if st else 'CAST(NULL AS VARCHAR)'} AS st FROM e WHERE ts IS NOT NULL"
    for n, v, st in _SENSORS)}),
t AS (SELECT *, regexp_replace(raw, '^\s+|\s+$', '', 'g') AS r FROM c),
p AS (SELECT device_id, source_file, file_row, ts, sensor_name,
             CASE WHEN r IS NULL OR r = '' OR lower(r) = 'nan' THEN NULL
                  WHEN regexp_full_match(r, '{_NUMBER}') THEN TRY_CAST(r AS DOUBLE) END AS value_double,
             CASE WHEN r IS NULL OR r = '' OR lower(r) = 'nan' THEN NULL
                  WHEN regexp_full_match(r, '{_NUMBER}') THEN NULL ELSE left(r, 255) END AS value_text,
             left(st, 50) AS status
      FROM t),
k AS (SELECT * FROM p WHERE value_double IS NOT NULL OR value_text IS NOT NULL OR status IS NOT NULL),
l AS (SELECT *, row_number() OVER (PARTITION BY device_id, sensor_name, ts
                                   ORDER BY source_file DESC, file_row DESC) AS rn FROM k),
d AS (SELECT device_id, arg_max(device_name, (source_file, file_row)) AS device_name
      FROM device_export GROUP BY device_id)
SELECT l.device_id, d.device_name, l.sensor_name, l.ts, l.value_double, l.value_text, l.status
FROM l LEFT JOIN d USING (device_id) WHERE rn = 1
"""


# One sensor's stored readings for all devices in the default week, as DuckDB SQL.
MEASUREMENT_LOOKUP_SQL = f"""
SELECT device_id, ts, value_double, value_text, status FROM ({LOAD_DEVICE_EXPORTS_SQL})
WHERE sensor_name = 'co2' AND ts BETWEEN TIMESTAMP '2026-01-12 00:00:00' AND TIMESTAMP '2026-01-18 23:59:59'
"""


def load_device_exports(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load the device exports into the measurement store at `root` and return its measurements.

    The last write per device, sensor and time wins. By default a new store is made beside the checkpoints.
    """
    target = store.MeasurementStore(spark, root or scratch_path(spark, "measurement-store"))
    target.load(read_table(spark, data_dir, "device_export"))
    return target.measurements()


def measurement_lookup(spark: SparkSession, data_dir: str, sensor_name: str = "co2", device_ids=None,
                       from_ts: str = "2026-01-12 00:00:00", to_ts: str = "2026-01-18 23:59:59") -> DataFrame:
    """One sensor's readings for a set of devices within a closed time range."""
    return store.measurement_lookup(spark, load_device_exports(spark, data_dir), sensor_name, device_ids, from_ts,
                                    to_ts)


def read_wide_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide device export read as a typed series per row."""
    return store.read_wide_series(read_table(spark, data_dir, "device_export"))
