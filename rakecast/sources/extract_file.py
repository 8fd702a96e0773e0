"""The flat demand file: reading it as text, validating, typing and quarantining.

Rules for a row (all columns arrive as text):

* ``raised_at`` must be ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd`` (midnight) and
  a real date.
* ``qty`` is optional spaces around an optional sign, digits and an optional
  fraction of zeros (``45``, `` 45``, ``45.0`` give 45); null, empty or ``N/A``
  is a valid null; anything else is invalid.
* ``leg_no`` is optional spaces around an optional sign and digits.
* ``met_at`` that is null, empty or ``NaT`` means not met; otherwise it must
  parse like ``raised_at``.
* ``expected_load_at`` that does not parse becomes null.

Invalid rows keep their text unchanged and carry the first failing check as
``reason``, in the order ``raised_at``, ``qty``, ``leg_no``, ``met_at``. All
checks are column expressions, so validation runs inside whole-stage code
generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rakecast import schemas

TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
QTY_PATTERN = r"^ *[+-]?[0-9]+(\.0+)? *\z"
LEG_PATTERN = r"^ *[+-]?[0-9]+ *\z"
#: Text comes back as it was written: with quotes, line breaks and outer spaces, and empty text apart from null.
TEXT_CSV = {"multiLine": True, "escape": '"', "nullValue": "\0", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
NULL_QTY_TEXT = ("", "N/A")
NOT_MET_TEXT = ("", "NaT")
REASONS = ("raised_at", "qty", "leg_no", "met_at")


def parse_timestamp(text: Column) -> Column:
    """Text in one of the two accepted layouts to ``timestamp_ntz``; anything else null."""
    return F.when(text.rlike(TIMESTAMP_PATTERN), text).try_cast("timestamp_ntz")


def _leading_integer(text: Column) -> Column:
    return F.regexp_extract(text, r"^ *([+-]?[0-9]+)", 1).try_cast("long")


def read_demand_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read flat demand CSV files with a header line, every column as text."""
    return (spark.read.schema(schemas.DEMAND_TEXT).option("header", True).options(**TEXT_CSV).csv(path))


def as_text_table(df: DataFrame) -> DataFrame:
    """Select the thirteen flat-file columns as text, in order."""
    return df.select([F.col(c).cast("string").alias(c) for c in schemas.DEMAND_COLUMNS])


def with_checks(text: DataFrame) -> DataFrame:
    """Add parsed values and ``reason`` (null for a valid row) to the text table."""
    raised = parse_timestamp(F.col("raised_at"))
    met = parse_timestamp(F.col("met_at"))
    qty_null = F.col("qty").isNull() | F.col("qty").isin(*NULL_QTY_TEXT)
    qty_val = _leading_integer(F.col("qty"))
    qty_ok = qty_null | (F.col("qty").rlike(QTY_PATTERN) & qty_val.isNotNull())
    leg_val = _leading_integer(F.col("leg_no")).try_cast("int")
    leg_ok = F.col("leg_no").isNotNull() & F.col("leg_no").rlike(LEG_PATTERN) & leg_val.isNotNull()
    not_met = F.col("met_at").isNull() | F.col("met_at").isin(*NOT_MET_TEXT)
    met_ok = not_met | met.isNotNull()
    reason = (F.when(raised.isNull(), F.lit("raised_at"))
              .when(~qty_ok, F.lit("qty"))
              .when(~leg_ok, F.lit("leg_no"))
              .when(~met_ok, F.lit("met_at")))
    return text.select(
        "*",
        raised.alias("_raised_at"), met.alias("_met_at"),
        parse_timestamp(F.col("expected_load_at")).alias("_expected_load_at"),
        F.when(qty_null, F.lit(None).cast("long")).otherwise(qty_val).alias("_qty"),
        leg_val.alias("_leg_no"),
        reason.alias("reason"),
    )


def typed_rows(checked: DataFrame) -> DataFrame:
    """Valid rows with the flat table's types; text columns unchanged."""
    typed = {"raised_at": "_raised_at", "met_at": "_met_at", "expected_load_at": "_expected_load_at",
             "qty": "_qty", "leg_no": "_leg_no"}
    return checked.where(F.col("reason").isNull()).select(
        [F.col(typed.get(f.name, f.name)).cast(f.dataType).alias(f.name) for f in schemas.DEMAND.fields])


def quarantined_rows(checked: DataFrame) -> DataFrame:
    """Invalid rows as text, with the reason they were rejected."""
    return checked.where(F.col("reason").isNotNull()).select(*schemas.DEMAND_COLUMNS, "reason")


def validate(text: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the text table into typed valid rows and a quarantine with reasons."""
    checked = with_checks(as_text_table(text))
    return typed_rows(checked), quarantined_rows(checked)


def quarantine_summary(quarantine: DataFrame) -> DataFrame:
    """Rejected rows per reason with the smallest demand id as an example."""
    return quarantine.groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows"), F.min("demand_id").alias("example"))
