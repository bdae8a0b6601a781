"""Check that each query with a SQL definition matches the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest

from forecourt.definitions import load_definitions
from forecourt.plans.registry import discover_queries
from forecourt.settings import DEFAULT_SETTINGS
from forecourt.sources.catalog import INVOICES
from tests.support.compare import assert_matches_sql
from tests.support.plans import assert_scalable

DEFINITIONS = load_definitions()
QUERIES = discover_queries()
DEFINED_QUERIES = sorted(QUERIES.keys() & DEFINITIONS.keys())

# Together, these reports cover every materialized fact table and mart used by any report.
STORED_MART_QUERIES = (
    "advisor_days annual_kpis availability_matrix branch_target_attainment charges_by_bucket contract_extras "
    "contract_report_export contract_statement contract_summary_local invoice_history live_charges "
    "scorecard_capacity segment_kpis split_statement top_models utilization_heatmap"
).split()


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir):
    """Run the selected comparisons in a thread pool, since a single small query leaves most cores idle."""

    def compare(name: str, data_dir: str, extracts_dir: str) -> None:
        result_df = QUERIES[name](spark, data_dir)
        assert_scalable(result_df)
        assert_matches_sql(result_df, extracts_dir, DEFINITIONS[name])

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    dirs = {
        case["data_set"]: request.getfixturevalue(f"{case['data_set']}_dir")
        for case in cases
    }
    pool = ThreadPoolExecutor(5)
    yield {
        (name, dataset): pool.submit(
            compare,
            name,
            dirs[dataset],
            awkward_dir if dataset == "built" else dirs[dataset],
        )
        for name, dataset in ((case["name"], case["data_set"]) for case in cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data_set", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", DEFINED_QUERIES)
def test_query_on_extracts_matches_sql_definition(comparisons, name, data_set):
    comparisons[name, data_set].result()
