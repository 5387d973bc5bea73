"""Jobs on the small copy of the tables with NULLs, repeated rows and repeated keys.

Checks laws rather than values: row counts are kept, labels are unique,
canonical names are idempotent, rollups conserve totals.
"""

import os

import pytest
from pyspark.sql import functions as F

from talentgrid.jobs import demand, eventlog, maps, supply, zones
from talentgrid.jobs.context import Inputs
from talentgrid.plans import supply as supply_plans


@pytest.fixture(scope="module")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_labels_unique_per_zone_and_zone_per_label(spark, odd):
    labels = zones.label_zones(spark, odd)
    assert labels.groupBy("cz").agg(F.countDistinct("cz_label").alias("n")).filter("n > 1").count() == 0
    assert labels.groupBy("cz_label").agg(F.countDistinct("cz").alias("n")).filter("n > 1").count() == 0
    assert labels.count() == labels.select("county").distinct().count()


def test_supply_keeps_rows_and_names_are_idempotent(spark, odd):
    inputs = Inputs(spark, odd)
    s = inputs.supply
    assert s.count() == inputs.table("completions").count()
    assert supply_plans.name_conflicts(s).count() == 0
    again = supply_plans.canonical_institution_names(s.withColumn("ord", F.lit(0)))
    first = inputs.canonical_names
    assert again.exceptAll(first).count() == 0


def test_demand_rollups_conserve_totals(spark, odd):
    inputs = Inputs(spark, odd)
    d = inputs.demand
    total = d.agg(F.sum("total_job_postings")).first()[0]
    table = inputs.demand_table
    assert table.agg(F.sum("posts_total")).first()[0] == total
    assert d.groupBy("cz_label", "year", "soc").count().filter("count > 1").count() == 0


@pytest.mark.parametrize("job", [
    zones.label_zones_map, zones.zone_label_resolution, demand.zone_year_metrics, demand.top_occupations,
    demand.occupation_group_last_point, demand.zone_metric_profile, demand.table_page, supply.supply_table,
    supply.programme_mix, supply.institution_year_summary, supply.zone_supply_demand_comparison,
    eventlog.latency_summary_by_step, eventlog.concurrent_sessions, maps.zone_layer_features,
    maps.institution_popup_fields,
])
def test_jobs_run_on_odd_tables(spark, odd, job):
    rows = job(spark, odd)
    assert rows.count() > 0 and len(set(rows.columns)) == len(rows.columns)


def test_no_python_udfs_in_relational_plans(spark, odd):
    for job in (demand.zone_year_metrics, supply.supply_table, eventlog.step_durations, maps.clean_rings):
        plan = job(spark, odd)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_postings_scan_prunes_columns_and_pushes_filters(spark, odd):
    from talentgrid.plans import demand as demand_plans

    inputs = Inputs(spark, odd)
    fact = demand_plans.build_demand(inputs.table("postings"), inputs.labels, inputs.table("occupations"),
                                     inputs.population)
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<county:int,county_name:string,year:int,soc_code:string,job_posting_count:bigint>" \
        in plan
    assert "IsNotNull(county_name)" in plan
