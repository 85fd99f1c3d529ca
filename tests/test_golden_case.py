"""A hand-sized consolidation case with known answers, built from small rows.

Names, ids and figures are made up for the test.
"""

import math
import os

import pytest
from pyspark.sql import Row

from rentgrid import schemas
from rentgrid.operators import incidents, kpis
from rentgrid.plans import consolidation
from rentgrid.plans.inputs import Inputs


def _listing(code, snapshot, hood, district, ptype, rooms, baths, size, price):
    values = {f.name: None for f in schemas.LISTINGS.fields}
    values.update(propertyCode=code, snapshot=snapshot, neighborhood=hood, district=district,
                  propertyType=ptype, rooms=rooms, bathrooms=baths, size=size, price=price)
    return Row(**values)


def _incident(layout, code, name, year, n):
    values = {f.name: None for f in schemas.INCIDENTS.fields}
    values["source_file"] = f"incidents_{year}.json"
    if layout == "underscored":
        values.update(Codi_Incident=code, Nom_barri=name, NK_Any=year, Numero_incidents_GUB=n)
    else:
        values.update(CodiIncident=code, NomBarri=name, NKAny=year, NombreDIncidentsGUB=n)
    return Row(**values)


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("golden"))
    s1, s2 = "2020_01_01_portal", "2020_02_01_portal"
    listings = [
        _listing("p1", s1, "Alpha", "North", "flat", 2, 1, 60.0, 150000.0),
        _listing("p1", s2, "Alpha", "North", "flat", 2, 1, 60.0, 120000.0),
        _listing("p2", s1, "Alpha", "North", "flat", 3, 2, 150.0, 600000.0),
        _listing("p3", s1, "Beta", "North", "duplex", 4, 2, 180.0, 900000.0),
        _listing("p4", s2, "Gamma", "South", "studio", 0, 0, 30.0, 90000.0),
        _listing("p5", s1, "Delta", "South", "flat", 1, 1, 40.0, 100000.0),
        _listing("p6", s1, "alpha", "North", "flat", 1, 1, 40.0, 100000.0),
        _listing("p7", s2, None, "North", "flat", 1, 1, 40.0, 100000.0),
    ]
    rent = [Row(_id=i, ne=n, ne_n=None, di=None, di_n=None)
            for i, n in [("Q1", "Alpha"), ("Q2", "Beta"), ("Q3", "Gamma"), ("Q4", "Delta")]]
    income_lookup = [Row(_id=i, neighborhood=n, neighborhood_n=None, district=None, district_n=None)
                     for i, n in [("Q1", "el Alpha"), ("Q2", "la Beta"), ("Q3", "Gàmma"), ("Q4", "el Delta")]]
    entries = {"el Alpha": [(2016, 1000, 90.0), (2017, 3000, 110.0)], "la Beta": [(2017, 500, 150.0)],
               "Gàmma": [(2017, 800, 70.0)], "el Delta": [(2017, 900, 60.0)], "Omega": [(2017, 1, 1.0)],
               "Empty": []}
    docs = [Row(_id=f"d{k}", neigh_name=name, district_id=1, district_name="x",
                info=[Row(year=y, pop=p, RFD=r) for y, p, r in e])
            for k, (name, e) in enumerate(entries.items())]
    theft = [
        _incident("underscored", "610", "el Alpha", 2016, 4),
        _incident("underscored", "610", "el Alpha", 2016, 6),
        _incident("spaced", "610", "el Alpha", 2018, 20),
        _incident("spaced", "610", "la Beta", 2018, 6),
        _incident("underscored", "610", "Gàmma", 2016, 3),
        _incident("underscored", "0610", "el Delta", 2016, 50),
        _incident("spaced", "21M", "el Alpha", 2018, 99),
        _incident("spaced", "610", "Nowhere", 2018, 2),
    ]
    for name, rows in [("listings", listings), ("rent_lookup", rent), ("income_lookup", income_lookup),
                       ("income_opendata", docs), ("incidents", theft)]:
        spark.createDataFrame(rows, schemas.TABLE_SCHEMAS[name]).write.parquet(os.path.join(base, f"{name}.parquet"))
    return base


def _as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_income_and_incident_averages(spark, golden):
    i = Inputs(spark, golden)
    income = {r["name"]: (r["population"], r["rfd"]) for r in i.income_by_name.collect()}
    assert income["el Alpha"] == (2000.0, 100.0)
    assert "Empty" not in income
    assert _as_dict(i.incidents_by_name, "name", "incidents") == {
        "el Alpha": 15.0, "la Beta": 6.0, "Gàmma": 3.0, "Nowhere": 2.0}
    assert incidents.guarded_total(i.incidents_by_name).first()[0] == 26.0


def test_formatted_zone_and_audit(spark, golden, scratch):
    out = os.path.join(scratch, "zone")
    audit = consolidation.run_consolidation(spark, golden, out)
    counts = _as_dict(audit, "stage", "rows")
    assert counts == {"raw_listings": 8, "latest_listings": 7, "resolved_listings": 5,
                      "income_by_name": 5, "income_by_id": 4, "incidents_by_name": 4,
                      "incidents_by_id": 3, "profiles": 3, "formatted": 4}
    zone = spark.read.parquet(out)
    assert zone.columns == schemas.FORMATTED_COLUMNS
    assert _as_dict(zone, "propertyCode", "price") == {"p1": 120000.0, "p2": 600000.0,
                                                       "p3": 900000.0, "p4": 90000.0}


def test_reported_kpis(spark, golden):
    f = Inputs(spark, golden).formatted
    assert _as_dict(kpis.incidents_per_listing_reported(f), "district", "incidents_per_listing") == {
        "North": 5.0, "South": 3.0}
    assert _as_dict(kpis.incidents_per_listing_summed(f), "district", "incidents_per_listing") == {
        "North": 7.0, "South": 3.0}
    assert _as_dict(kpis.avg_rooms_and_bathrooms(f), "propertyType", "avg_rooms_and_bathrooms") == {
        "flat": 4.0, "duplex": 6.0, "studio": 0.0}
    assert _as_dict(kpis.avg_sqm_price(f), "neighborhood_id", "avg_sqm_price") == {
        "Q1": 3000.0, "Q2": 5000.0, "Q3": 3000.0}
    assert _as_dict(kpis.incidents_by_neighborhood(f), "neighborhood_id", "incidents") == {
        "Q1": 15.0, "Q2": 6.0, "Q3": 3.0}
    sizes = _as_dict(kpis.avg_room_size(f), "propertyType", "avg_room_size")
    assert sizes["flat"] == 25.0 and sizes["duplex"] == 30.0 and math.isinf(sizes["studio"])


def test_zero_over_zero_is_nan(spark):
    rows = [Row(neighborhood_id="Q1", price=0.0, size=0.0), Row(neighborhood_id="Q1", price=5.0, size=0.0),
            Row(neighborhood_id="Q2", price=None, size=1.0)]
    out = _as_dict(kpis.avg_sqm_price(spark.createDataFrame(rows)), "neighborhood_id", "avg_sqm_price")
    assert math.isnan(out["Q1"]) and out["Q2"] is None


def test_reporting_stage_writes_five_single_file_csv_reports(spark, golden, scratch):
    from rentgrid.plans import reports
    zone, out = os.path.join(scratch, "zone"), os.path.join(scratch, "reports")
    consolidation.run_consolidation(spark, golden, zone)
    union = reports.run_reports(spark, zone, out)
    reports.run_reports(spark, zone, out)
    for name in kpis.REPORTED:
        parts = [f for f in os.listdir(os.path.join(out, name)) if f.endswith(".csv")]
        assert len(parts) == 1
        written = spark.read.schema("k string, v double").csv(os.path.join(out, name)).collect()
        expected = union.where(f"kpi = '{name}'").collect()
        assert sorted((r.k, r.v) for r in written) == sorted((r.group_key, r.value) for r in expected)
    text = open(os.path.join(out, "kpi5", [f for f in os.listdir(os.path.join(out, "kpi5")) if f.endswith(".csv")][0])).read()
    assert "studio,Infinity" in text and "propertyType" not in text


def test_one_pass_reports_scan_the_zone_once(spark, golden, scratch):
    zone = os.path.join(scratch, "zone")
    consolidation.run_consolidation(spark, golden, zone)
    df = kpis.group_sums(spark.read.parquet(zone))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Scan parquet") == 1
    assert "SortAggregate" not in plan and "Expand" not in plan and "HashAggregate" in plan


def test_second_run_replaces_the_existing_zone(spark, golden, scratch):
    out = os.path.join(scratch, "zone")
    consolidation.run_consolidation(spark, golden, out)
    first = sorted(r.propertyCode for r in spark.read.parquet(out).collect())
    consolidation.run_consolidation(spark, golden, out)
    assert sorted(r.propertyCode for r in spark.read.parquet(out).collect()) == first == ["p1", "p2", "p3", "p4"]
