"""Tests that every query with a SQL spec returns exactly the same result as that spec."""

import inspect

import pytest

from coldlane.catalog import QUERIES
from coldlane.sources.schemas import INPUT_SCHEMAS
from coldlane.sql_specs import SqlSpecs
from tests.builders import write_inputs
from tests.comparison import assert_same_table, run_in_background, run_sql

SPECS = SqlSpecs()
QUERIES_WITH_SQL = [name for name in QUERIES if name in SPECS.statements]

# Together, these queries cover every operator that uses a different plan for large inputs. The
# end-to-end pipeline tests cover the large-input plans for the warehouse tables.
SIZE_DEPENDENT = [
    "contract_match_tiered",
    "contract_match_dated",
    "contract_overlap_audit",
    "contract_match_rate",
    "hq_pallets_per_load",
    "shared_load_groups",
    "orphan_key_audit",
]
# These queries return rows even when all inputs are empty.
NEVER_EMPTY = [
    "build_staging_layer",
    "build_dimension_layer",
    "build_calculation_layer",
    "export_reports",
    "reconciliation_report",
    "dim_date",
]

CASES = [
    *((name, "messy", "spark") for name in QUERIES_WITH_SQL),
    *((name, "sample", "spark") for name in QUERIES_WITH_SQL),
    *((name, "messy", "spark_at_scale") for name in SIZE_DEPENDENT),
    *((name, "empty", "spark") for name in NEVER_EMPTY),
]


@pytest.fixture(scope="module")
def folders(messy_dir, sample_dir, tmp_path_factory):
    empty_dir = write_inputs(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(INPUT_SCHEMAS, ())
    )
    return {"messy": messy_dir, "sample": sample_dir(0.001), "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, folders, spark, spark_at_scale):
    sessions = {"spark": spark, "spark_at_scale": spark_at_scale}
    yield from run_in_background(
        request,
        lambda name, inputs, session: QUERIES[name](sessions[session], folders[inputs]),
    )


@pytest.mark.parametrize(("name", "inputs", "session"), CASES)
def test_query_matches_sql_spec(name, inputs, session, results, folders):
    expected = run_sql(SPECS.standalone(name), folders[inputs])
    assert expected.num_rows > 0
    assert_same_table(results[name, inputs, session].result(), expected)


def test_every_query_has_docstring():
    assert all(inspect.getdoc(query) for query in QUERIES.values())
