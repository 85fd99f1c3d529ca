"""Physical plans have the shape the jobs are designed for."""

import os
import re

from rentgrid.operators import kpis, listings
from rentgrid.plans import consolidation, reports
from rentgrid.plans.inputs import Inputs


def _formatted_plan(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_formatted_zone_shuffles_listings_once(spark, data_root):
    plan = _formatted_plan(Inputs(spark, os.path.join(data_root, "sf0.001")).formatted)
    listing_shuffles = re.findall(r"Exchange\s*\nInput \[\d+\]: \[[^\]]*\]\nArguments: hashpartitioning\(propertyCode", plan)
    assert len(listing_shuffles) == 1
    assert "hashpartitioning(neighborhood" not in plan
    assert "SortMergeJoin" not in plan and "CartesianProduct" not in plan
    assert plan.count("WindowGroupLimit") >= 2


def test_whole_listings_are_sorted_and_counted_only_once_dealt_out(spark, data_root):
    raw = Inputs(spark, os.path.join(data_root, "sf0.001")).raw_listings
    latest = listings.latest_per_code(listings.flatten_listings(raw, keep_snapshot=True))
    for df, work in ((latest, "WindowGroupLimit"), (listings.counted_rows(raw), "HashAggregate")):
        plan = df._jdf.queryExecution().executedPlan().toString()
        after, before = plan.split("Exchange hashpartitioning(")
        assert work in after and work not in before and "Sort" not in before


def test_incident_code_filter_reaches_the_scan(spark, data_root):
    plan = _formatted_plan(Inputs(spark, os.path.join(data_root, "sf0.001")).theft)
    assert "EqualTo(Codi_Incident,610)" in plan and "EqualTo(CodiIncident,610)" in plan


def test_reporting_reads_only_the_columns_it_uses(spark, data_root, scratch):
    zone = os.path.join(scratch, "zone")
    consolidation.run_consolidation(spark, os.path.join(data_root, "sf0.001"), zone)
    formatted = spark.read.parquet(zone).select(*reports.KPI_COLUMNS)
    plan = _formatted_plan(kpis.avg_sqm_price(formatted))
    schemas = re.findall(r"ReadSchema: struct<([^\n]*)>", plan)
    assert schemas and all(set(re.findall(r"(\w+):", s)) <= {"price", "size", "neighborhood_id"} for s in schemas)


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def test_consolidation_is_the_same_through_salted_joins(spark, data_root):
    from rentgrid.operators import joins
    base = os.path.join(data_root, "sf0.001")
    broadcast = Inputs(spark, base).formatted
    expected = sorted(_key(r) for r in broadcast.collect())
    spark.conf.set(joins.MAX_BROADCAST_ROWS_CONF, "0")
    spark.conf.set(joins.SALTS_CONF, "7")
    try:
        salted = Inputs(spark, base).formatted
        plan = _formatted_plan(salted)
        got = sorted(_key(r) for r in salted.collect())
    finally:
        spark.conf.unset(joins.MAX_BROADCAST_ROWS_CONF)
        spark.conf.unset(joins.SALTS_CONF)
    assert "__salt" in plan
    assert got == expected


def test_results_do_not_depend_on_the_number_of_partitions(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("2", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            formatted = Inputs(spark, base).formatted
            results.append((sorted(_key(r) for r in formatted.collect()),
                            sorted(_key(r) for r in kpis.all_reports(formatted).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0][0] == results[1][0]
    assert [(k[0], k[1]) for k in results[0][1]] == [(k[0], k[1]) for k in results[1][1]]
    for a, b in zip(results[0][1], results[1][1]):
        va, vb = a[2][1], b[2][1]
        assert va == vb or abs(float(va) - float(vb)) <= 1e-9 * max(1.0, abs(float(va)))


def test_kpi_reads_only_the_listing_columns_it_uses(spark, data_root):
    plan = reports.kpi_incidents_by_neighborhood(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "propertyCode" in plan and "url#" not in plan and "address#" not in plan
