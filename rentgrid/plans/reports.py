"""The reporting stage and the market views over the formatted zone.

``run_reports`` is the reporting stage: it reads a written formatted zone
(only the columns the indicators use reach the scan) and writes the five
reported KPIs as headerless single-file CSV folders. The other jobs build
the formatted zone in-plan from the raw tables and aggregate it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgrid.operators import kpis, market, usual_rent
from rentgrid.plans.consolidation import run_consolidation
from rentgrid.plans.inputs import FORMATTED_SQL, Inputs
from rentgrid.session import fresh_run_dir, shared_work_dir
from rentgrid.sources.sinks import write_headerless_csv

# Key and value column names of each report, as the single-KPI jobs name them.
REPORT_KEYS = {"kpi1": "district", "kpi2": "propertyType", "kpi3": "neighborhood_id",
               "kpi4": "neighborhood_id", "kpi5": "propertyType"}
REPORT_VALUES = {"kpi1": "incidents_per_listing", "kpi2": "avg_rooms_and_bathrooms",
                 "kpi3": "avg_sqm_price", "kpi4": "incidents", "kpi5": "avg_room_size"}

# Columns of the formatted zone that the reported indicators read.
KPI_COLUMNS = ["district", "neighborhood", "neighborhood_id", "propertyType", "price", "size",
               "rooms", "bathrooms", "incidents"]


def run_reports(spark: SparkSession, formatted_path: str, out: str) -> DataFrame:
    """Writes kpi1..kpi5 under ``out`` (one folder each) from the formatted zone at
    ``formatted_path``; returns their union as (kpi, group_key, value).

    The five reports come from one aggregation pass over the zone, whose small
    result is checkpointed, so the five writes do not rescan the zone."""
    formatted = spark.read.parquet(formatted_path).select(*KPI_COLUMNS)
    shared_work_dir(spark)
    reports = kpis.reports_from_sums(kpis.group_sums(formatted).checkpoint(eager=True))
    for name in kpis.REPORTED:
        one = reports.where(F.col("kpi") == name).select(
            F.col("group_key").alias(REPORT_KEYS[name]), F.col("value").alias(REPORT_VALUES[name]))
        write_headerless_csv(one, os.path.join(out, name))
    return reports


def build_kpi_reports(spark: SparkSession, base: str) -> DataFrame:
    """Consolidates, then writes the five reports into the work folder; returns their union."""
    zone = fresh_run_dir(spark, "formatted-zone")
    run_consolidation(spark, base, zone)
    return run_reports(spark, zone, fresh_run_dir(spark, "kpi-reports"))


_SQM = "CASE WHEN size = 0 THEN price * 'inf'::DOUBLE ELSE price / size END"
_ROOM = ("CASE WHEN rooms + bathrooms = 0 THEN size * 'inf'::DOUBLE "
         "ELSE size / (rooms + bathrooms) END")

KPI_INCIDENTS_PER_LISTING_BY_DISTRICT_SQL = f"""
WITH {FORMATTED_SQL}
SELECT district, arg_min(incidents, neighborhood_id) / count(*) AS incidents_per_listing
FROM formatted GROUP BY district"""

KPI_DISTRICT_INCIDENTS_PER_LISTING_SQL = f"""
WITH {FORMATTED_SQL},
d AS (SELECT district, neighborhood_id, count(*) AS n, min(incidents) AS inc FROM formatted GROUP BY 1, 2)
SELECT district, sum(inc) / sum(n) AS incidents_per_listing FROM d GROUP BY district"""

KPI_AVG_ROOMS_BATHROOMS_BY_TYPE_SQL = f"""
WITH {FORMATTED_SQL}
SELECT propertyType, avg(rooms + bathrooms) AS avg_rooms_and_bathrooms FROM formatted GROUP BY 1"""

KPI_AVG_SQM_PRICE_BY_NEIGHBORHOOD_SQL = f"""
WITH {FORMATTED_SQL}
SELECT neighborhood_id, avg({_SQM}) AS avg_sqm_price FROM formatted GROUP BY 1"""

KPI_AVG_SQM_PRICE_BY_DISTRICT_SQL = f"""
WITH {FORMATTED_SQL}
SELECT district, avg({_SQM}) AS avg_sqm_price FROM formatted GROUP BY 1"""

KPI_INCIDENTS_BY_NEIGHBORHOOD_SQL = f"""
WITH {FORMATTED_SQL}
SELECT neighborhood_id, min(incidents) AS incidents FROM formatted GROUP BY 1"""

KPI_AVG_ROOM_SIZE_BY_TYPE_SQL = f"""
WITH {FORMATTED_SQL}
SELECT propertyType, avg({_ROOM}) AS avg_room_size FROM formatted GROUP BY 1"""

KPI_AVG_ROOM_SIZE_BY_DISTRICT_SQL = f"""
WITH {FORMATTED_SQL}
SELECT district, avg({_ROOM}) AS avg_room_size FROM formatted GROUP BY 1"""

BUILD_KPI_REPORTS_SQL = f"""
WITH {FORMATTED_SQL}
SELECT 'kpi1' AS kpi, district AS group_key, arg_min(incidents, neighborhood_id) / count(*) AS value
FROM formatted GROUP BY 2
UNION ALL SELECT 'kpi2', propertyType, avg(rooms + bathrooms) FROM formatted GROUP BY 2
UNION ALL SELECT 'kpi3', neighborhood_id, avg({_SQM}) FROM formatted GROUP BY 2
UNION ALL SELECT 'kpi4', neighborhood_id, min(incidents) FROM formatted GROUP BY 2
UNION ALL SELECT 'kpi5', propertyType, avg({_ROOM}) FROM formatted GROUP BY 2"""


def kpi_incidents_per_listing_by_district(spark: SparkSession, base: str) -> DataFrame:
    """Reported KPI 1 (one neighborhood's incidents per district listing)."""
    return kpis.incidents_per_listing_reported(Inputs(spark, base).formatted)


def kpi_district_incidents_per_listing(spark: SparkSession, base: str) -> DataFrame:
    """All the district's neighborhood incidents, each once, per district listing."""
    return kpis.incidents_per_listing_summed(Inputs(spark, base).formatted)


def kpi_avg_rooms_bathrooms_by_type(spark: SparkSession, base: str) -> DataFrame:
    """Reported KPI 2: mean rooms + bathrooms per property type."""
    return kpis.avg_rooms_and_bathrooms(Inputs(spark, base).formatted)


def kpi_avg_sqm_price_by_neighborhood(spark: SparkSession, base: str) -> DataFrame:
    """Reported KPI 3: mean per-listing rent per square metre per neighborhood id."""
    return kpis.avg_sqm_price(Inputs(spark, base).formatted)


def kpi_avg_sqm_price_by_district(spark: SparkSession, base: str) -> DataFrame:
    """Mean per-listing rent per square metre per district."""
    return kpis.avg_sqm_price(Inputs(spark, base).formatted, by="district")


def kpi_incidents_by_neighborhood(spark: SparkSession, base: str) -> DataFrame:
    """Reported KPI 4: yearly incident average of each neighborhood id with listings."""
    return kpis.incidents_by_neighborhood(Inputs(spark, base).formatted)


def kpi_avg_room_size_by_type(spark: SparkSession, base: str) -> DataFrame:
    """Reported KPI 5: mean square metres per room or bathroom per property type."""
    return kpis.avg_room_size(Inputs(spark, base).formatted)


def kpi_avg_room_size_by_district(spark: SparkSession, base: str) -> DataFrame:
    """Mean square metres per room or bathroom per district."""
    return kpis.avg_room_size(Inputs(spark, base).formatted, by="district")


def neighborhood_market_summary(spark: SparkSession, base: str) -> DataFrame:
    """One dashboard row per neighborhood id."""
    return market.market_summary(Inputs(spark, base).formatted)


NEIGHBORHOOD_MARKET_SUMMARY_SQL = f"""
WITH {FORMATTED_SQL}
SELECT neighborhood_id, count(*) AS listings, avg(price) AS avg_price,
       quantile_cont(price, 0.5) AS median_price,
       avg(CASE WHEN price IS NOT NULL AND size > 0 THEN price / size END) AS avg_sqm_price,
       min(population) AS population, min(rfd) AS rfd, min(incidents) AS incidents
FROM formatted GROUP BY 1"""


def median_rent_by_neighborhood(spark: SparkSession, base: str) -> DataFrame:
    """Exact rent quartiles per neighborhood id."""
    return market.rent_quartiles(Inputs(spark, base).formatted)


MEDIAN_RENT_BY_NEIGHBORHOOD_SQL = f"""
WITH {FORMATTED_SQL}
SELECT neighborhood_id, count(price) AS priced, quantile_cont(price, 0.25) AS p25,
       quantile_cont(price, 0.5) AS median, quantile_cont(price, 0.75) AS p75
FROM formatted GROUP BY 1"""


def approx_median_rent_by_neighborhood(spark: SparkSession, base: str) -> DataFrame:
    """Sketch-based median rent per neighborhood id, rank error at most 0.01%."""
    return market.approx_median_rent(Inputs(spark, base).formatted)


def top_neighborhoods_by_sqm_price(spark: SparkSession, base: str) -> DataFrame:
    """The ten neighborhood ids with the highest finite mean rent per square metre."""
    return market.top_by_sqm_price(kpis.avg_sqm_price(Inputs(spark, base).formatted))


TOP_NEIGHBORHOODS_BY_SQM_PRICE_SQL = f"""
WITH {FORMATTED_SQL},
k AS (SELECT neighborhood_id, avg({_SQM}) AS avg_sqm_price FROM formatted GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY avg_sqm_price DESC, neighborhood_id) AS INTEGER) AS rank,
       neighborhood_id, avg_sqm_price
FROM k WHERE isfinite(avg_sqm_price)
ORDER BY avg_sqm_price DESC, neighborhood_id LIMIT 10"""


def rent_vs_income_by_neighborhood(spark: SparkSession, base: str) -> DataFrame:
    """Mean rent against the income index per neighborhood id."""
    return market.rent_vs_income(Inputs(spark, base).formatted)


RENT_VS_INCOME_BY_NEIGHBORHOOD_SQL = f"""
WITH {FORMATTED_SQL},
r AS (SELECT neighborhood_id, avg(price) AS avg_price, min(rfd) AS rfd FROM formatted GROUP BY 1)
SELECT *, CASE WHEN rfd = 0 THEN NULL ELSE avg_price / rfd END AS price_to_income FROM r"""


def district_profile(spark: SparkSession, base: str) -> DataFrame:
    """Neighborhoods rolled up to districts."""
    return market.district_profile(Inputs(spark, base).formatted)


DISTRICT_PROFILE_SQL = f"""
WITH {FORMATTED_SQL},
d AS (SELECT district, neighborhood_id, count(*) AS n, min(population) AS population,
             min(rfd) AS rfd, min(incidents) AS incidents FROM formatted GROUP BY 1, 2),
p AS (SELECT district, avg(price) AS avg_price FROM formatted GROUP BY 1)
SELECT d.district, CAST(sum(n) AS BIGINT) AS listings, count(neighborhood_id) AS neighborhoods, any_value(p.avg_price) AS avg_price,
       sum(population) AS population, sum(incidents) AS incidents,
       sum(population * rfd) FILTER (WHERE population IS NOT NULL AND rfd IS NOT NULL)
         / nullif(sum(population) FILTER (WHERE population IS NOT NULL AND rfd IS NOT NULL), 0) AS rfd
FROM d JOIN p ON d.district IS NOT DISTINCT FROM p.district GROUP BY d.district"""



def estimate_usual_rent(spark: SparkSession, base: str) -> DataFrame:
    """Each listing's rent against the usual one of homes like it in its neighborhood."""
    shared_work_dir(spark)
    listings = usual_rent.comparable_listings(Inputs(spark, base).formatted).checkpoint(eager=True)
    return usual_rent.usual_rents(listings)
