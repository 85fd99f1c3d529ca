"""Jobs over the listing snapshots: flattening, latest rows and market history.

Each job takes a session and the folder holding the input tables and returns
its result as a DataFrame plan. The ``*_SQL`` constants state the same result
in DuckDB SQL over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgrid.functions.columns import snapshot_date
from rentgrid.operators import history, homes, listings
from rentgrid.operators.lookups import resolve
from rentgrid.plans.inputs import FLAT_LISTINGS_SQL, LATEST_LISTINGS_SQL, Inputs, _flat_select
from rentgrid.session import fresh_run_dir
from rentgrid.sources.history import read_history, write_history


def flatten_listings(spark: SparkSession, base: str) -> DataFrame:
    """Every snapshot row with its two structs flattened and its snapshot date."""
    return Inputs(spark, base).flat_listings


FLATTEN_LISTINGS_SQL = f"WITH {FLAT_LISTINGS_SQL} SELECT * FROM flat"


def latest_listing_per_code(spark: SparkSession, base: str) -> DataFrame:
    """One row per listing code, from its most recent snapshot date."""
    return Inputs(spark, base).latest_listings


LATEST_LISTING_PER_CODE_SQL = f"WITH {LATEST_LISTINGS_SQL} SELECT * FROM latest"


def listing_snapshot_quality(spark: SparkSession, base: str) -> DataFrame:
    """Per snapshot: rows, codes, exact repeats and rows unusable for pricing or location."""
    return listings.snapshot_quality(Inputs(spark, base).raw_listings)


LISTING_SNAPSHOT_QUALITY_SQL = """
WITH d AS (SELECT snapshot, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM listings) GROUP BY snapshot)
SELECT l.snapshot, count(*) AS rows, count(DISTINCT l.propertyCode) AS codes,
       count(*) - any_value(d.distinct_rows) AS repeated_rows,
       count(*) FILTER (WHERE l.neighborhood IS NULL) AS no_neighborhood,
       count(*) FILTER (WHERE l.price IS NULL OR l.size IS NULL OR l.size = 0) AS no_price
FROM listings l JOIN d ON l.snapshot = d.snapshot GROUP BY l.snapshot"""


def listing_price_changes(spark: SparkSession, base: str) -> DataFrame:
    """Every rent change between consecutive priced snapshot dates of a listing."""
    return listings.price_changes(Inputs(spark, base).flat_listings)


LISTING_PRICE_CHANGES_SQL = f"""
WITH {FLAT_LISTINGS_SQL},
days AS (SELECT propertyCode, snapshot_date, min(price) AS price FROM flat
         GROUP BY ALL HAVING min(price) IS NOT NULL),
seq AS (SELECT *, lag(snapshot_date) OVER w AS previous_date, lag(price) OVER w AS previous_price
        FROM days WINDOW w AS (PARTITION BY propertyCode ORDER BY snapshot_date))
SELECT propertyCode, previous_date, snapshot_date, previous_price, price, price - previous_price AS change
FROM seq WHERE previous_date IS NOT NULL AND price <> previous_price"""


def listing_price_history(spark: SparkSession, base: str) -> DataFrame:
    """Each listing's first and last snapshot, snapshot count and rent range."""
    return listings.price_history(Inputs(spark, base).flat_listings)


LISTING_PRICE_HISTORY_SQL = f"""
WITH {FLAT_LISTINGS_SQL},
days AS (SELECT propertyCode, snapshot_date, min(price) AS p, max(price) AS pmax FROM flat GROUP BY ALL)
SELECT propertyCode, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
       count(snapshot_date) AS snapshots,
       arg_min(p, snapshot_date) FILTER (WHERE p IS NOT NULL) AS first_price,
       arg_max(p, snapshot_date) FILTER (WHERE p IS NOT NULL) AS last_price,
       min(p) AS min_price, max(pmax) AS max_price
FROM days GROUP BY propertyCode"""


def new_and_withdrawn_listings(spark: SparkSession, base: str) -> DataFrame:
    """Per snapshot date: listings on offer, new ones and withdrawn ones."""
    return listings.new_and_withdrawn(Inputs(spark, base).flat_listings)


NEW_AND_WITHDRAWN_LISTINGS_SQL = f"""
WITH {FLAT_LISTINGS_SQL},
cd AS (SELECT DISTINCT propertyCode, snapshot_date FROM flat),
dates AS (SELECT snapshot_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
          FROM (SELECT DISTINCT snapshot_date FROM cd)),
spans AS (SELECT propertyCode, min(snapshot_date) AS f, max(snapshot_date) AS l FROM cd GROUP BY 1),
listed AS (SELECT snapshot_date, count(*) AS listed FROM cd GROUP BY 1),
new AS (SELECT f AS snapshot_date, count(*) AS n FROM spans GROUP BY 1),
gone AS (SELECT d.next_date AS snapshot_date, count(*) AS n FROM spans s JOIN dates d ON s.l = d.snapshot_date
         WHERE d.next_date IS NOT NULL GROUP BY 1)
SELECT l.snapshot_date, l.listed, coalesce(n.n, 0) AS new_codes, coalesce(g.n, 0) AS withdrawn_codes
FROM listed l LEFT JOIN new n USING (snapshot_date) LEFT JOIN gone g USING (snapshot_date)"""


def active_listings_by_neighborhood_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Distinct offered listings and mean rent per resolved neighborhood and snapshot date."""
    inputs = Inputs(spark, base)
    rows = listings.counted_rows(inputs.raw_listings).select(
        "propertyCode", "neighborhood", "price", snapshot_date("snapshot").alias("snapshot_date"))
    return (resolve(rows, "neighborhood", inputs.rent_names)
            .groupBy("neighborhood_id", "snapshot_date")
            .agg(F.countDistinct("propertyCode").alias("listings"), F.avg("price").alias("avg_price")))


ACTIVE_LISTINGS_BY_NEIGHBORHOOD_SNAPSHOT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM listings),
r AS (SELECT {_flat_select()} FROM d)
SELECT k._id AS neighborhood_id, r.snapshot_date, count(DISTINCT r.propertyCode) AS listings,
       avg(r.price) AS avg_price
FROM r JOIN rent_lookup k ON r.neighborhood IS NOT DISTINCT FROM k.ne
GROUP BY 1, 2"""


def approx_distinct_listings_by_neighborhood(spark: SparkSession, base: str) -> DataFrame:
    """Rows and estimated distinct codes per raw neighborhood spelling, all snapshots."""
    return listings.distinct_codes_by_spelling(Inputs(spark, base).raw_listings)


def district_rent_trend(spark: SparkSession, base: str) -> DataFrame:
    """Rent level per district and snapshot date, for market trend dashboards."""
    return listings.district_rent_trend(Inputs(spark, base).flat_listings)


DISTRICT_RENT_TREND_SQL = f"""
WITH {FLAT_LISTINGS_SQL},
d AS (SELECT DISTINCT * FROM flat)
SELECT district, snapshot_date, count(DISTINCT propertyCode) AS listings, avg(price) AS avg_price,
       avg(CASE WHEN price IS NOT NULL AND size > 0 THEN price / size END) AS avg_sqm_price
FROM d GROUP BY 1, 2"""


def district_rent_index(spark: SparkSession, base: str) -> DataFrame:
    """A chained matched-listing rent index per district and snapshot date (base 100)."""
    return listings.district_rent_index(Inputs(spark, base).flat_listings)


DISTRICT_RENT_INDEX_SQL = f"""
WITH {FLAT_LISTINGS_SQL},
priced AS (SELECT * FROM flat WHERE price > 0 AND snapshot_date IS NOT NULL),
prev AS (SELECT district, snapshot_date, lag(snapshot_date) OVER (PARTITION BY district ORDER BY snapshot_date) AS previous_date
         FROM (SELECT DISTINCT district, snapshot_date FROM priced)),
days AS (SELECT propertyCode, snapshot_date, min(price) AS price, min(district) AS district FROM priced GROUP BY 1, 2),
steps AS (SELECT *, lag(snapshot_date) OVER w AS pd, lag(price) OVER w AS pp
          FROM days WINDOW w AS (PARTITION BY propertyCode ORDER BY snapshot_date)),
per_day AS (SELECT s.district, s.snapshot_date, previous_date, count(*) AS matched_listings, avg(ln(s.price / s.pp)) AS step
            FROM steps s JOIN prev p ON s.snapshot_date = p.snapshot_date AND s.district IS NOT DISTINCT FROM p.district
            WHERE s.pd = previous_date GROUP BY 1, 2, 3)
SELECT district, snapshot_date, previous_date, matched_listings,
       100.0 * exp(sum(step) OVER (PARTITION BY district ORDER BY snapshot_date
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS rent_index
FROM per_day"""


def listing_survival_by_district(spark: SparkSession, base: str) -> DataFrame:
    """How long listings stay on the market, per district, counting those still on offer correctly."""
    return listings.survival_by_district(Inputs(spark, base).flat_listings)


LISTING_SURVIVAL_BY_DISTRICT_SQL = f"""
WITH {FLAT_LISTINGS_SQL},
dated AS (SELECT DISTINCT propertyCode, district, snapshot_date AS d FROM flat WHERE snapshot_date IS NOT NULL),
dates AS (SELECT d, lead(d) OVER (ORDER BY d) AS following FROM (SELECT DISTINCT d FROM dated)),
spans AS (SELECT propertyCode, min(d) AS first_d, max(d) AS last_d FROM dated GROUP BY 1),
lives AS (SELECT x.district, CAST(coalesce(n.following, s.last_d) - s.first_d AS INTEGER) AS days, n.following IS NOT NULL AS gone
          FROM spans s JOIN dates n ON s.last_d = n.d JOIN dated x ON x.propertyCode = s.propertyCode AND x.d = s.first_d),
steps AS (SELECT a.district, a.days, count(*) FILTER (WHERE gone) AS ended,
                 (SELECT count(*) FROM lives b WHERE b.district IS NOT DISTINCT FROM a.district AND b.days >= a.days) AS at_risk
          FROM lives a GROUP BY 1, 2)
SELECT district, days, at_risk, ended,
       (SELECT product(1 - b.ended / b.at_risk) FROM steps b WHERE b.district IS NOT DISTINCT FROM a.district AND b.days <= a.days) AS still_listed
FROM steps a WHERE ended > 0"""


def build_listing_history(spark: SparkSession, base: str) -> DataFrame:
    """Every state that each listing was offered in, with the dates it held, as stored in a history table."""
    path = fresh_run_dir(spark, "history")
    write_history(Inputs(spark, base).raw_listings, path)
    return read_history(spark, path).select(*history.HISTORY_COLUMNS)


_STATE = ", ".join(history.STATE)
BUILD_LISTING_HISTORY_SQL = f"""
WITH days AS (SELECT DISTINCT {_STATE}, CAST(try_strptime(left(snapshot, 10), '%Y_%m_%d') AS DATE) AS date FROM listings),
dates AS (SELECT date, row_number() OVER (ORDER BY date) AS place, lead(date) OVER (ORDER BY date) AS next
          FROM (SELECT DISTINCT date FROM days WHERE date IS NOT NULL)),
runs AS (SELECT days.*, place, next, place - row_number() OVER (PARTITION BY {_STATE} ORDER BY place) AS run
         FROM days JOIN dates ON days.date = dates.date)
SELECT {_STATE}, min(date) AS valid_from, arg_max(struct_pack(n := next), place).n AS valid_to
FROM runs GROUP BY {_STATE}, run"""


def group_relisted_homes(spark: SparkSession, base: str) -> DataFrame:
    """Each listing code with the home that it offers, which may have had other codes before."""
    return homes.relisted_homes(Inputs(spark, base).raw_listings)


GROUP_RELISTED_HOMES_SQL = r"""
WITH RECURSIVE marks AS (
  SELECT DISTINCT propertyCode AS code, thumbnail AS mark, CAST(NULL AS DOUBLE) AS size FROM listings WHERE regexp_matches(thumbnail, '\S')
  UNION SELECT DISTINCT propertyCode, externalReference, size FROM listings
  WHERE regexp_matches(externalReference, '\S') AND size <> 0),
links AS (SELECT DISTINCT a.code AS a, b.code AS b FROM marks a JOIN marks b
          ON a.mark = b.mark AND a.size IS NOT DISTINCT FROM b.size AND a.code <> b.code),
reach AS (SELECT a AS code, b AS other FROM links UNION SELECT r.code, l.b FROM reach r JOIN links l ON r.other = l.a),
codes AS (SELECT propertyCode AS code, min(CAST(try_strptime(left(snapshot, 10), '%Y_%m_%d') AS DATE)) AS first_seen,
                 max(CAST(try_strptime(left(snapshot, 10), '%Y_%m_%d') AS DATE)) AS last_seen FROM listings GROUP BY 1),
home AS (SELECT c.*, least(code, coalesce((SELECT min(other) FROM reach r WHERE r.code = c.code), code)) AS home_code FROM codes c)
SELECT code AS propertyCode, home_code, count(*) OVER w AS codes, min(first_seen) OVER w AS first_seen,
       max(last_seen) OVER w AS last_seen
FROM home WINDOW w AS (PARTITION BY home_code)"""
