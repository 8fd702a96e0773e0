"""Station label expressions.

A label is ``zone/division/[serving/]code``. Missing parts count as empty text,
as a database concatenation treats null, so a null zone gives ``/D/A`` and a
null serving station gives ``Z/D//A``; the label itself is never null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _text(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def origin_label(zone: Column, division: Column, code: Column, serving: Column) -> Column:
    """``zone/division/code`` when the serving station is the origin itself,
    else ``zone/division/serving/code`` (serving may be empty)."""
    serving_part = F.when(serving.eqNullSafe(code), F.lit("")).otherwise(F.concat(_text(serving), F.lit("/")))
    return F.concat(_text(zone), F.lit("/"), _text(division), F.lit("/"), serving_part, _text(code))


def destination_label(zone: Column, division: Column, code: Column) -> Column:
    """``zone/division/code``."""
    return F.concat(_text(zone), F.lit("/"), _text(division), F.lit("/"), _text(code))
