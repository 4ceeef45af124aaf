"""Compare jobs with their reference SQL, where defined, on sample, edge-case and empty tables."""

import pytest

from arpent.catalogue import get_all_jobs
from arpent.sql_statements import has_statement
from tests.awkward import TABLES
from tests.support import (
    NO_BROADCAST_SETTINGS,
    assert_matches_sql,
    get_test_data_dir,
    deliver,
)

JOBS = {name: job for name, job in get_all_jobs().items() if has_statement(name)}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "percentile",
)


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def tables(request, tmp_path_factory) -> str:
    if request.param == "sample":
        return get_test_data_dir("sf0.01")
    data_dir = tmp_path_factory.mktemp(request.param)
    for table_name, rows in TABLES.items():
        deliver(data_dir, table_name, rows if request.param == "awkward" else [])
    return str(data_dir)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_its_statement(spark, tables, name):
    result_df = JOBS[name](spark, tables)
    assert_matches_sql(result_df, name, tables)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.mark.parametrize(
    "name",
    [
        "accounts_register",
        "sale_records_numeric_summary",
        "sales_summary",
        "user_histories",
    ],
)
def test_job_matches_sql_with_broadcast_disabled(spark, configure, tables, name):
    configure(NO_BROADCAST_SETTINGS)
    test_job_matches_its_statement(spark, tables, name)
