"""The approximate jobs stay inside their stated error against exact answers."""

import os

import pytest

from pyspark.sql import functions as F

from rentgrid.plans import listing_jobs, reports
from rentgrid.plans.inputs import Inputs


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_distinct_codes_within_five_percent(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    approx = {r.neighborhood: (r.rows, r.approx_codes)
              for r in listing_jobs.approx_distinct_listings_by_neighborhood(spark, base).collect()}
    exact = {r.neighborhood: (r.rows, r.codes) for r in Inputs(spark, base).raw_listings.groupBy("neighborhood")
             .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("propertyCode").alias("codes")).collect()}
    assert approx.keys() == exact.keys()
    for k, (rows, codes) in exact.items():
        assert approx[k][0] == rows
        allowed = 1 if codes < 20 else 0.05 * codes
        assert abs(approx[k][1] - codes) <= allowed, k


def test_approx_median_rank_error(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    got = {r.neighborhood_id: (r.priced, r.approx_median)
           for r in reports.approx_median_rent_by_neighborhood(spark, base).collect()}
    prices = {}
    for r in Inputs(spark, base).formatted.select("neighborhood_id", "price").collect():
        prices.setdefault(r.neighborhood_id, [])
        if r.price is not None:
            prices[r.neighborhood_id].append(r.price)
    assert got.keys() == prices.keys()
    for k, vals in prices.items():
        n, med = got[k]
        assert n == len(vals)
        if not vals:
            assert med is None
            continue
        vals.sort()
        positions = [i for i, v in enumerate(vals) if v == med]
        assert positions, k
        tolerance = max(1, 0.01 * n)
        assert min(abs(p - n / 2) for p in positions) <= tolerance + 0.5, k
