"""Every job with reference SQL gives the same rows as DuckDB running that SQL."""

import pytest

from compare import assert_same_rows, duckdb_rows
from talentgrid.jobs import demand, eventlog, maps, supply, zones
from talentgrid.reference_sql import load_reference_sql

SQL = load_reference_sql()
MODULES = (zones, demand, supply, eventlog, maps)


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(n for n in SQL if any(hasattr(m, n) for m in MODULES)))
def test_matches_reference_sql(spark, mid_root, name):
    df = job(name)(spark, mid_root)
    got = [tuple(r) for r in df.collect()]
    cols, want = duckdb_rows(mid_root, SQL[name])
    assert df.columns == cols, f"{name}: columns {df.columns} != {cols}"
    assert_same_rows(got, want, name)
