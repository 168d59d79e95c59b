"""Check that every job with a reference SQL query returns exactly the same rows as that query in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from noticemart.cli import JOBS
from noticemart.plans.statements import load_statement, statement_files
from tests.comparison import assert_matches_sql
from tests.hostile_tables import EdgeCaseTables
from tests.tables import TableFolder

JOBS_WITH_SQL = [name for name in JOBS if name in statement_files()]
TABLE_SETS = ["sample", "hostile", pytest.param("empty", marks=pytest.mark.thorough)]


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, tmp_path_factory):
    """Yield a row count future per selected case. Cases run concurrently because a small job leaves most cores idle."""
    data_dirs = {
        "sample": sample_dir,
        "hostile": EdgeCaseTables(seed=1).write(
            TableFolder(tmp_path_factory.mktemp("hostile"))
        ),
        "empty": TableFolder(tmp_path_factory.mktemp("empty")).path,
    }

    def compare_with_sql(name: str, table_set: str) -> int:
        return assert_matches_sql(
            JOBS[name](spark, data_dirs[table_set]),
            load_statement(name),
            data_dirs[table_set],
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["table_set"]): pool.submit(compare_with_sql, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_job_matches_reference_sql(comparisons, table_set, name):
    row_count = comparisons[name, table_set].result()
    assert row_count > 0 or table_set == "empty"
