"""Fixed schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, DT, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.DateType(), T.BooleanType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


STATIONS = _schema(("code", S), ("zone", S), ("division", S), ("stn_name", S), ("opened_on", DT))

HEADER = _schema(
    ("demand_id", S), ("rake_type", S), ("consignor", S), ("consignee", S),
    ("raised_at", TS), ("expected_load_at", TS), ("met_at", TS), ("status", S),
    ("origin_code", S), ("serving_code", S), ("commodity", S), ("qty", L),
    ("gauge", I), ("expires_at", TS),
)

LEGS = _schema(("demand_id", S), ("leg_no", I), ("dest_code", S), ("dist_km", I))

# The flat demand table: one row per demand header and leg.
DEMAND = _schema(
    ("demand_id", S), ("rake_type", S), ("consignor", S), ("consignee", S),
    ("raised_at", TS), ("expected_load_at", TS), ("met_at", TS), ("status", S),
    ("station", S), ("commodity", S), ("qty", L), ("leg_no", I), ("destination", S),
)
DEMAND_COLUMNS = [f.name for f in DEMAND.fields]

# The flat demand file as text: every column a string.
DEMAND_TEXT = _schema(*[(n, S) for n in DEMAND_COLUMNS])

FEATURES = _schema(
    ("station", S), ("day", DT), ("demand", L), ("met", L), ("close", L),
    ("total", L), ("max_total", L), ("min_total", L),
)

REPORT = _schema(
    ("run_date", DT), ("station", S), ("prev_forecast", D), ("ape", D),
    ("t0", D), ("t1", D), ("t2", D), ("t3", D), ("t4", D),
)
REPORT_COLUMNS = [f.name for f in REPORT.fields]
FORECAST_STEPS = ["t0", "t1", "t2", "t3", "t4"]

SAMPLES = T.StructType([
    T.StructField("station", S), T.StructField("day", DT),
    T.StructField("x", T.ArrayType(T.ArrayType(D))), T.StructField("y", T.ArrayType(D)),
])

FORECASTS = T.StructType([T.StructField("station", S), T.StructField("yhat", T.ArrayType(D))])
