"""Jobs about neighborhood name resolution and where neighborhoods get lost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgrid.operators import lookups, market, places
from rentgrid.plans.incident_jobs import YEARLY_INCIDENTS_BY_NEIGHBORHOOD_SQL, yearly_incidents_by_neighborhood
from rentgrid.plans.income_jobs import INCOME_BY_NEIGHBORHOOD_YEAR_SQL, income_by_neighborhood_year
from rentgrid.plans.inputs import (FLAT_LISTINGS_SQL, FORMATTED_SQL, LATEST_LISTINGS_SQL, RESOLVED_LISTINGS_SQL, THEFT_SQL,
                                   Inputs)


def neighborhood_crosswalk(spark: SparkSession, base: str) -> DataFrame:
    """(source, name, neighborhood_id) for every row of both lookups."""
    t = Inputs(spark, base).tables
    return lookups.crosswalk(t.rent_lookup, t.income_lookup)


NEIGHBORHOOD_CROSSWALK_SQL = """
SELECT 'rent' AS source, ne AS name, _id AS neighborhood_id FROM rent_lookup
UNION ALL
SELECT 'income' AS source, neighborhood AS name, _id AS neighborhood_id FROM income_lookup"""


def ambiguous_lookup_names(spark: SparkSession, base: str) -> DataFrame:
    """Lookup names that reach two or more ids once case, outer spaces and accent encoding are ignored."""
    t = Inputs(spark, base).tables
    return lookups.ambiguous_names(t.rent_lookup, t.income_lookup)


AMBIGUOUS_LOOKUP_NAMES_SQL = """
WITH names AS (
  SELECT 'rent' AS source, ne AS name, _id FROM rent_lookup WHERE ne IS NOT NULL
  UNION ALL
  SELECT 'income', neighborhood, _id FROM income_lookup WHERE neighborhood IS NOT NULL),
folded AS (SELECT source, lower(trim(nfc_normalize(name), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))
                  AS normalized_name, name, _id FROM names)
SELECT source, normalized_name, list_sort(list(DISTINCT _id)) AS ids, list_sort(list(DISTINCT name)) AS spellings
FROM folded GROUP BY source, normalized_name HAVING count(DISTINCT _id) >= 2"""


def resolve_listing_neighborhoods(spark: SparkSession, base: str) -> DataFrame:
    """Each latest listing with the shared id of every rent-lookup row naming its neighborhood."""
    return Inputs(spark, base).resolved_listings


RESOLVE_LISTING_NEIGHBORHOODS_SQL = f"WITH {RESOLVED_LISTINGS_SQL} SELECT * FROM resolved"


def unresolved_neighborhood_names(spark: SparkSession, base: str) -> DataFrame:
    """Spellings in latest listings, income documents and theft rows that no lookup resolves."""
    i = Inputs(spark, base)

    def lost(source: str, df: DataFrame, col: str, names: DataFrame) -> DataFrame:
        # Counted before the join, so a frequent name is one row in it.
        rows = df.groupBy(F.col(col).alias("name")).agg(F.count(F.lit(1)).alias("rows"))
        return lookups.unresolved(rows, "name", names).select(F.lit(source).alias("source"), "name", "rows")

    docs = i.tables.income_opendata
    return (lost("listings", i.latest_listings, "neighborhood", i.rent_names)
            .unionByName(lost("income", docs, "neigh_name", i.income_names))
            .unionByName(lost("incidents", i.theft, "name", i.income_names)))


UNRESOLVED_NEIGHBORHOOD_NAMES_SQL = f"""
WITH {LATEST_LISTINGS_SQL},{THEFT_SQL}
SELECT 'listings' AS source, neighborhood AS name, count(*) AS rows FROM latest l
WHERE NOT EXISTS (SELECT 1 FROM rent_lookup r WHERE r.ne IS NOT DISTINCT FROM l.neighborhood) GROUP BY 2
UNION ALL
SELECT 'income', neigh_name, count(*) FROM income_opendata d
WHERE NOT EXISTS (SELECT 1 FROM income_lookup r WHERE r.neighborhood IS NOT DISTINCT FROM d.neigh_name) GROUP BY 2
UNION ALL
SELECT 'incidents', name, count(*) FROM theft t
WHERE NOT EXISTS (SELECT 1 FROM income_lookup r WHERE r.neighborhood IS NOT DISTINCT FROM t.name) GROUP BY 2"""


def recover_unmatched_names(spark: SparkSession, base: str) -> DataFrame:
    """The ids of spellings that miss a lookup only by case, outer spaces or accent encoding."""
    i = Inputs(spark, base)

    def found(source: str, df: DataFrame, col: str, names: DataFrame) -> DataFrame:
        rows = df.groupBy(F.col(col).alias("name")).agg(F.count(F.lit(1)).alias("rows"))
        return lookups.recovered(rows, names).select(F.lit(source).alias("source"), "*")

    return (found("listings", i.raw_listings, "neighborhood", i.rent_names)
            .unionByName(found("income", i.tables.income_opendata, "neigh_name", i.income_names))
            .unionByName(found("incidents", i.theft, "name", i.income_names)))


RECOVER_UNMATCHED_NAMES_SQL = f"""
WITH {THEFT_SQL},
names AS (SELECT 'listings' AS source, neighborhood AS name, count(*) AS rows FROM listings GROUP BY 2
          UNION ALL SELECT 'income', neigh_name, count(*) FROM income_opendata GROUP BY 2
          UNION ALL SELECT 'incidents', name, count(*) FROM theft GROUP BY 2),
known AS (SELECT unnest(['listings']) AS source, ne AS name, _id FROM rent_lookup
          UNION ALL SELECT unnest(['income', 'incidents']), neighborhood, _id FROM income_lookup),
folded_names AS (SELECT *, lower(trim(nfc_normalize(name), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS folded
                 FROM names n WHERE name IS NOT NULL
                 AND NOT EXISTS (SELECT 1 FROM known k WHERE k.source = n.source AND k.name = n.name)),
alike AS (SELECT source, lower(trim(nfc_normalize(name), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS folded,
                 list_sort(list(DISTINCT _id)) AS ids FROM known WHERE name IS NOT NULL GROUP BY 1, 2)
SELECT n.source, n.name, n.rows, coalesce(a.ids, []) AS candidates, CASE WHEN len(a.ids) = 1 THEN a.ids[1] END AS neighborhood_id,
       CASE WHEN len(a.ids) = 1 THEN 'recovered' WHEN len(a.ids) > 1 THEN 'ambiguous' ELSE 'unknown' END AS status
FROM folded_names n LEFT JOIN alike a ON n.source = a.source AND n.folded = a.folded"""


def neighborhood_year_panel(spark: SparkSession, base: str) -> DataFrame:
    """Rents, income, population and incidents side by side per neighborhood id and year."""
    i = Inputs(spark, base)
    return market.year_panel(market.yearly_rents(i.flat_listings, i.rent_names), income_by_neighborhood_year(spark, base),
                             yearly_incidents_by_neighborhood(spark, base))


NEIGHBORHOOD_YEAR_PANEL_SQL = f"""
WITH {FLAT_LISTINGS_SQL},
days AS (SELECT k._id AS neighborhood_id, propertyCode, snapshot_date, min(price) AS price
         FROM flat JOIN rent_lookup k ON flat.neighborhood IS NOT DISTINCT FROM k.ne GROUP BY 1, 2, 3),
rents AS (SELECT neighborhood_id, CAST(year(snapshot_date) AS INTEGER) AS year, count(DISTINCT propertyCode) AS listings,
                 avg(price) AS avg_price FROM days GROUP BY 1, 2),
incomes AS ({INCOME_BY_NEIGHBORHOOD_YEAR_SQL}),
thefts AS ({YEARLY_INCIDENTS_BY_NEIGHBORHOOD_SQL})
SELECT neighborhood_id, year, listings, avg_price, population, rfd, incidents
FROM rents FULL JOIN incomes USING (neighborhood_id, year) FULL JOIN thefts USING (neighborhood_id, year)
WHERE year IS NOT NULL"""


def neighborhood_source_coverage(spark: SparkSession, base: str) -> DataFrame:
    """For every known id: which lookups hold it and how many rows of each source reach it."""
    i = Inputs(spark, base)
    return market.source_coverage(i.tables.rent_lookup, i.tables.income_lookup, i.income_names,
                                  i.resolved_listings, i.income_series, i.theft, i.formatted)


NEIGHBORHOOD_SOURCE_COVERAGE_SQL = f"""
WITH {FORMATTED_SQL},
ids AS (SELECT _id AS neighborhood_id FROM rent_lookup UNION SELECT _id FROM income_lookup),
l AS (SELECT neighborhood_id, count(*) AS n FROM resolved GROUP BY 1),
e AS (SELECT k._id AS neighborhood_id, count(*) AS n FROM series s
      JOIN income_lookup k ON s.name IS NOT DISTINCT FROM k.neighborhood GROUP BY 1),
t AS (SELECT k._id AS neighborhood_id, count(*) AS n FROM theft s
      JOIN income_lookup k ON s.name IS NOT DISTINCT FROM k.neighborhood GROUP BY 1),
f AS (SELECT neighborhood_id, count(*) AS n FROM formatted GROUP BY 1)
SELECT ids.neighborhood_id,
       ids.neighborhood_id IN (SELECT _id FROM rent_lookup) AS in_rent,
       ids.neighborhood_id IN (SELECT _id FROM income_lookup) AS in_income,
       coalesce(l.n, 0) AS listings, coalesce(e.n, 0) AS income_entries,
       coalesce(t.n, 0) AS incident_rows, coalesce(f.n, 0) AS formatted
FROM ids LEFT JOIN l USING (neighborhood_id) LEFT JOIN e USING (neighborhood_id)
LEFT JOIN t USING (neighborhood_id) LEFT JOIN f USING (neighborhood_id)"""


def locate_unmatched_listings(spark: SparkSession, base: str) -> DataFrame:
    """The neighborhood id of the nearest known listing, for listings that no lookup name matches."""
    inputs = Inputs(spark, base)
    return places.located_listings(inputs.raw_listings, inputs.rent_names)


LOCATE_UNMATCHED_LISTINGS_SQL = """
WITH placed AS (SELECT DISTINCT propertyCode, neighborhood, latitude, longitude, r._id AS id
                FROM listings l LEFT JOIN rent_lookup r ON l.neighborhood = r.ne
                WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
known AS (SELECT latitude AS lat, longitude AS lon, min(id) AS id FROM placed WHERE id IS NOT NULL GROUP BY 1, 2),
spots AS (SELECT DISTINCT latitude, longitude FROM placed WHERE id IS NULL),
pairs AS (SELECT latitude, longitude, id, 2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(lat - latitude) / 2), 2)
            + cos(radians(latitude)) * cos(radians(lat)) * pow(sin(radians(lon - longitude) / 2), 2)))) AS metres
          FROM spots CROSS JOIN known),
nearest AS (SELECT latitude, longitude, min(metres) AS distance_m FROM pairs GROUP BY 1, 2),
found AS (SELECT n.latitude, n.longitude, n.distance_m, min(p.id) AS neighborhood_id FROM nearest n
          JOIN pairs p ON p.latitude = n.latitude AND p.longitude = n.longitude AND p.metres <= n.distance_m + 0.001
          GROUP BY 1, 2, 3)
SELECT propertyCode, neighborhood, p.latitude, p.longitude, neighborhood_id, distance_m
FROM placed p LEFT JOIN found f ON p.latitude = f.latitude AND p.longitude = f.longitude WHERE p.id IS NULL"""
