"""Every report with a SQL statement returns the statement's rows, columns and order."""

import pytest

from storefront import jobs
from storefront.plans import sql
from tests.compare import duckdb_result, rows_of, same_rows
from tests.conftest import data_dir

ORDERED = {
    "quarterly_efficiency",
    "monthly_efficiency",
    "monthly_channel_conversion",
    "monthly_primary_product_sales",
    "monthly_landing_page_conversion",
    "landing_page_bounce_rates",
    "repeat_session_conversion",
    "device_landing_conversion",
}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sql.names())
def test_report_matches_sql(spark, name, dataset):
    folder = data_dir(dataset)
    df = getattr(jobs, name)(spark, folder)
    want = duckdb_result(folder, sql.statement(name))
    assert list(df.columns) == list(want.columns)
    got = [tuple(r) for r in df.collect()]
    problem = same_rows([tuple(_py(v) for v in r) for r in got], rows_of(want), ordered=name in ORDERED)
    assert problem is None, f"{name} on {dataset}: {problem}"


def _py(v):
    from tests.compare import _norm

    return _norm(v)
