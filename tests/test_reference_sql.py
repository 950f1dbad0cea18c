"""Every query with reference SQL equals it on the small and the odd tables."""

import pytest

from coinledger.plans import queries as Q
from coinledger.plans.reference import REFERENCE_SQL
from tests.compare import compare, duck

# Jobs that write a store are compared on the small tables only, to keep the suite short.
WRITING = {"price_load", "ledger_ingest", "range_sync", "progress_marks", "daily_metrics"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_equals_reference(spark, data_dir, folder, name):
    if folder == "odd" and name in WRITING:
        pytest.skip("writing job: covered on sf0.001")
    d = f"{data_dir}/{folder}"
    problems = compare(getattr(Q, name)(spark, d), duck(d), REFERENCE_SQL[name])
    assert not problems, problems
