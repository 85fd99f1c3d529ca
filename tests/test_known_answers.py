"""Results worked out by hand for a tiny market, which is made up for the test.

It has a listing that skips a snapshot and repeats a row, a name under two ids, a
listing without a neighborhood, a size of 0, unknown names and missing years.
"""

import datetime

import pytest

from rentgrid import schemas
from rentgrid.operators import listings, lookups
from rentgrid.plans import incident_jobs, income_jobs, listing_jobs, neighborhood_jobs, reports

RAVAL = {"propertyCode": "1", "neighborhood": "Raval", "district": "Center", "size": 50.0, "rooms": 2, "bathrooms": 1}
MARKET = {
    "rent_lookup": [{"_id": "Q1", "ne": "Raval"}, {"_id": "Q2", "ne": "Gothic"}, {"_id": "Q3", "ne": "Gothic"}, {"_id": "Q4"}],
    "income_lookup": [{"_id": "Q1", "neighborhood": "el Raval"}, {"_id": "Q2", "neighborhood": "el Gothic"},
                      {"_id": "Q5", "neighborhood": "Sants"}],
    "income_opendata": [{"_id": "d1", "neigh_name": "el Raval", "info": [(2016, 1000, 70.0), (2018, 3000, 90.0)]},
                        {"_id": "d2", "neigh_name": "el Gothic", "info": [(2016, None, 50.0)]},
                        {"_id": "d3", "neigh_name": "Atlantis", "info": [(2016, 5, 5.0)]}],
    "incidents": 2 * [{"source_file": "2018.json", "Codi_Incident": "610", "Nom_barri": "el Raval", "NK_Any": 2018, "Numero_incidents_GUB": 4}] + [
        {"source_file": "2020.json", "CodiIncident": code, "NomBarri": name, "NKAny": year, "NumeroDIncidentsGUB": n}
        for code, name, year, n in (("610", "el Raval", 2020, 2), ("610", "el Gothic", 2019, 6), ("610", "Nowhere", 2020, 1),
                                    ("0610", "el Raval", 2020, 50))],
    "listings": [RAVAL | {"snapshot": "2020_01_01_p", "price": 900.0}] + 2 * [RAVAL | {"snapshot": "2020_03_01_p", "price": 1000.0}] + [
        {"propertyCode": "2", "snapshot": "2020_01_01_p", "neighborhood": "Gothic", "district": "Center", "price": 600.0,
         "size": 0.0, "rooms": 1, "bathrooms": 1},
        {"propertyCode": "3", "snapshot": "2020_02_01_p", "district": "North", "price": 500.0, "size": 25.0, "rooms": 0, "bathrooms": 1},
        {"propertyCode": "4", "snapshot": "2020_02_01_p", "neighborhood": "Unknown", "district": "North", "size": 25.0}],
}
JAN, FEB, MAR = "2020-01-01", "2020-02-01", "2020-03-01"


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("market"))
    for name, rows in MARKET.items():
        schema = schemas.TABLE_SCHEMAS[name]
        df = spark.createDataFrame([tuple(row.get(c) for c in schema.fieldNames()) for row in rows], schema)
        df.coalesce(1).write.parquet(f"{base}/{name}.parquet")
    return base


@pytest.mark.parametrize("job, expected", [
    (listing_jobs.listing_snapshot_quality, [("2020_01_01_p", 2, 2, 0, 0, 1), ("2020_02_01_p", 2, 2, 0, 1, 1), ("2020_03_01_p", 2, 1, 1, 0, 0)]),
    (listing_jobs.listing_price_changes, [("1", JAN, MAR, 900.0, 1000.0, 100.0)]),
    (listing_jobs.listing_price_history, [("1", JAN, MAR, 2, 900.0, 1000.0, 900.0, 1000.0), ("2", JAN, JAN, 1, 600.0, 600.0, 600.0, 600.0),
                                          ("3", FEB, FEB, 1, 500.0, 500.0, 500.0, 500.0), ("4", FEB, FEB, 1, None, None, None, None)]),
    (listing_jobs.new_and_withdrawn_listings, [(JAN, 2, 2, 0), (FEB, 2, 2, 1), (MAR, 1, 0, 2)]),
    (listing_jobs.active_listings_by_neighborhood_snapshot, [("Q1", JAN, 1, 900.0), ("Q1", MAR, 1, 1000.0), ("Q2", JAN, 1, 600.0),
                                                             ("Q3", JAN, 1, 600.0), ("Q4", FEB, 1, 500.0)]),
    (listing_jobs.district_rent_trend, [("Center", JAN, 2, 750.0, 18.0), ("Center", MAR, 1, 1000.0, 20.0), ("North", FEB, 2, 500.0, 20.0)]),
    (listing_jobs.district_rent_index, [("Center", MAR, JAN, 1, 111.111111)]),
    (neighborhood_jobs.unresolved_neighborhood_names, [("incidents", "Nowhere", 1), ("income", "Atlantis", 1), ("listings", "Unknown", 1)]),
    (neighborhood_jobs.neighborhood_source_coverage, [("Q1", True, True, 1, 2, 3, 1), ("Q2", True, True, 1, 1, 1, 1), ("Q3", True, False, 1, 0, 0, 0),
                                                      ("Q4", True, False, 1, 0, 0, 0), ("Q5", False, True, 0, 0, 0, 0)]),
    (income_jobs.income_by_neighborhood_year, [("Q1", 2016, 1000.0, 70.0), ("Q1", 2018, 3000.0, 90.0), ("Q2", 2016, None, 50.0)]),
    (incident_jobs.yearly_incidents_by_neighborhood, [("Q1", 2018, 8), ("Q1", 2020, 2), ("Q2", 2019, 6)]),
    (incident_jobs.incident_code_summary, [("0610", 2020, 1, 50, 1), ("610", 2018, 2, 8, 1), ("610", 2019, 1, 6, 1), ("610", 2020, 2, 3, 2)]),
    (incident_jobs.incident_file_quality, [("2018.json", 2, 1, 0, 0, 0), ("2020.json", 4, 0, 0, 0, 1)]),
    (incident_jobs.incident_rate_per_1000_residents, [("Q1", 5.0, 2000.0, 2.5, 1), ("Q2", 6.0, None, None, 2)]),
    (reports.kpi_avg_room_size_by_district, [("Center", 8.333333)]),
    (reports.neighborhood_market_summary, [("Q1", 1, 1000.0, 1000.0, 20.0, 2000.0, 80.0, 5.0), ("Q2", 1, 600.0, 600.0, None, None, 50.0, 6.0)]),
    (reports.top_neighborhoods_by_sqm_price, [(1, "Q1", 20.0)]),
    (reports.rent_vs_income_by_neighborhood, [("Q1", 1000.0, 80.0, 12.5), ("Q2", 600.0, 50.0, 12.0)]),
    (reports.district_profile, [("Center", 2, 2, 800.0, 2000.0, 11.0, 80.0)]),
], ids=lambda value: getattr(value, "__name__", ""))
def test_hand_made_market(spark, market, job, expected):
    def plain(value):
        return value.isoformat() if isinstance(value, datetime.date) else round(value, 6) if isinstance(value, float) else value

    assert sorted((tuple(map(plain, row)) for row in job(spark, market).collect()), key=str) == sorted(expected, key=str)


def test_survival_counts_listings_still_on_offer(spark):
    # Made up: "gone" ends in February, "back" skips a snapshot, "moved" names two districts at first, "new" has just come.
    rows = [("gone", "North", 1), ("back", "North", 1), ("back", "North", 3), ("back", "South", 3), ("moved", "North", 2), ("moved", None, 2),
            ("moved", "South", 3), ("new", "North", 4), ("stays", "North", 1), ("stays", "North", 4)]
    flat = spark.createDataFrame([(c, d, datetime.date(2020, m, 1)) for c, d, m in [*rows, *rows[:4]]] + [("undated", "North", None)],
                                 "propertyCode string, district string, snapshot_date date")
    got = {(r.district, r.days): (r.at_risk, r.ended, r.still_listed) for r in listings.survival_by_district(flat).collect()}
    assert got == {("North", 31): (4, 1, 0.75), ("North", 60): (3, 1, pytest.approx(0.5)), ("North", 91): (2, 1, pytest.approx(0.25)),
                   (None, 60): (1, 1, 0.0)}


def test_names_are_recovered_by_their_folded_form(spark):
    lookup = spark.createDataFrame([("Sants", "Q1"), ("el Clot", "Q2"), ("EL CLOT", "Q3"), ("Montjuïc", "Q4"), (None, "Q5")],
                                   "name string, neighborhood_id string")
    names = spark.createDataFrame([("Sants", 9), (" sants\t", 1), ("El Clot", 2), ("Montjuïc", 3), ("Montjuic", 4), (None, 5)],
                                  "name string, rows long")
    got = {r.name: (r.rows, r.candidates, r.neighborhood_id, r.status) for r in lookups.recovered(names, lookup).collect()}
    assert got == {" sants\t": (1, ["Q1"], "Q1", "recovered"), "El Clot": (2, ["Q2", "Q3"], None, "ambiguous"),
                   "Montjuïc": (3, ["Q4"], "Q4", "recovered"), "Montjuic": (4, [], None, "unknown")}


def test_panel_keeps_years_that_one_source_knows(spark, market):
    got = {(r.neighborhood_id, r.year): tuple(r)[2:] for r in neighborhood_jobs.neighborhood_year_panel(spark, market).collect()}
    assert got["Q1", 2016] == (None, None, 1000.0, 70.0, None)
    assert got["Q1", 2018] == (None, None, 3000.0, 90.0, 8)
    assert got["Q1", 2020] == (1, 950.0, None, None, 2)
    assert got["Q3", 2020] == (1, 600.0, None, None, None)
    assert got["Q2", 2019] == (None, None, None, None, 6)
    assert set(got) == {("Q1", 2016), ("Q1", 2018), ("Q1", 2020), ("Q2", 2016), ("Q2", 2019), ("Q2", 2020), ("Q3", 2020), ("Q4", 2020)}
