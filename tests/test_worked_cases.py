"""Test each plan against hand-computed results."""

import pyarrow.parquet as pq
import pytest

from tests.builders import make_arrow_table
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.worked_cases import STREAM_CASES, TABLE_CASES
from txnrisk.plans.catalog import PLANS
from txnrisk.sources.dataset import TABLE_SCHEMAS

CASES = STREAM_CASES | TABLE_CASES


@pytest.mark.parametrize("name", CASES)
def test_plan_returns_expected_rows(side_by_side, spark, tmp_path, name):
    def run_plan(plan: str) -> list[tuple]:
        case, data_dir = CASES[plan], tmp_path / plan
        data_dir.mkdir()
        for table_name, schema in TABLE_SCHEMAS.items():
            arrow_table = make_arrow_table(case.tables.get(table_name, []), schema)
            pq.write_table(arrow_table, data_dir / f"{table_name}.parquet")
        return collect_sorted_rows(
            PLANS[plan](spark, str(data_dir)).select(case.columns.split())
        )

    assert_same_rows(side_by_side(run_plan), CASES[name].expected)
