"""Pages and quartiles against a full sort in plain Python."""

import random
import statistics

from talentgrid.operators.table_ops import metric_profile, table_page


def test_pages_at_any_depth(spark):
    rng = random.Random(1)
    rows = [(f"k{i:04}", rng.choice([None, *range(40)])) for i in range(1000)]
    table = spark.createDataFrame(rows, "name string, score int").repartition(5)
    for descending in (True, False):
        order = sorted(rows, key=lambda r: (r[1] is None, (-r[1] if descending else r[1]) if r[1] is not None else 0, r[0]))
        for start, length in ((0, 10), (495, 7), (990, 20), (2000, 5)):
            page = table_page(table, "score", descending, start, length, tiebreak="name").orderBy("position").collect()
            assert [tuple(r) for r in page] == [(i + 1, *r) for i, r in enumerate(order)][start:start + length]
    assert table_page(table.limit(0), "score", True, 0, 5, tiebreak="name").count() == 0


def test_quartiles_are_exact(spark):
    rng = random.Random(2)
    rows = [(rng.choice([None, rng.gauss(0, 1), 0.5]), rng.random() if i < 6 else None, None) for i in range(701)]
    got = {r.metric: r for r in metric_profile(spark.createDataFrame(rows, "b double, a double, c double"), ["b", "a", "c"]).collect()}
    for metric, i in (("b", 0), ("a", 1)):
        values = [r[i] for r in rows if r[i] is not None]
        want = [min(values), *statistics.quantiles(values, n=4, method="inclusive"), max(values)]
        r = got[metric]
        assert all(abs(x - y) < 1e-12 for x, y in zip((r.min, r.q1, r.median, r.q3, r.max), want, strict=True))
        assert (r.n_values, r.n_missing) == (len(values), len(rows) - len(values))
    assert (got["c"].n_values, got["c"].n_missing, got["c"].median) == (0, 701, None)
