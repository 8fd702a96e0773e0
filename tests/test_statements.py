"""Every job that has an SQL statement of its result returns exactly those rows."""

import os

import pytest

from rakecast.plans import extract_jobs, feature_jobs, ingest_jobs, network_jobs, report_jobs, sample_jobs
from tests.helpers import duck, rows_of, sql_rows

MODULES = [extract_jobs, feature_jobs, ingest_jobs, sample_jobs, report_jobs, network_jobs]


def _pairs():
    out = []
    for m in MODULES:
        for name in dir(m):
            if name.endswith("_SQL") and name.isupper():
                fn = getattr(m, name[:-4].lower(), None)
                if fn is not None:
                    out.append(pytest.param(fn, getattr(m, name), id=name[:-4].lower()))
    return out


@pytest.fixture(scope="module")
def con(small_dir):
    return duck(small_dir)


@pytest.mark.parametrize("fn,statement", _pairs())
def test_job_matches_statement(spark, small_dir, con, fn, statement):
    df = fn(spark, small_dir)
    cols, expected = sql_rows(con, statement)
    assert df.columns == cols
    assert rows_of(df) == expected


ODD = ["extract_demand", "features_floored", "features_signed", "ingest_demand_extract", "duplicate_extract_rows",
       "archive_live_conflicts", "score_previous_forecast", "history_duplicate_keys", "worst_forecast_days",
       "open_demand_by_day", "waiting_time_curve", "wagon_balance"]


@pytest.mark.parametrize("name", ODD)
def test_odd_rows(spark, data_root, name):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows tables next to the scale folders")
    for m in MODULES:
        if hasattr(m, name):
            fn, statement = getattr(m, name), getattr(m, name.upper() + "_SQL")
    df = fn(spark, folder)
    cols, expected = sql_rows(duck(folder), statement)
    assert df.columns == cols
    assert rows_of(df) == expected
