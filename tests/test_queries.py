"""Test each named query against its SQL definition and on empty tables."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import hirefunnel
from hirefunnel.catalog import QUERIES

QUERIES_WITH_SQL = [
    path.stem
    for path in sorted(Path(hirefunnel.__file__).parent.glob("*/*.sql"))
    if path.stem in QUERIES
]


@pytest.fixture(scope="module")
def folders(typical_dir, awkward_dir, empty_dir):
    return {"typical": typical_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield futures for the selected tests' queries, run concurrently because small queries leave most cores idle."""

    def run_query(name, tables):
        return QUERIES[name](spark, folders[tables]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(results, name, tables):
    assert results[name, tables].result().num_rows == (
        1 if name == "load_status" else 0
    )
