"""Homes behind made-up listing codes: chains of links, shared pictures, blank marks."""

import datetime
import random

from rentgrid import schemas
from rentgrid.operators.homes import relisted_homes


def listings(spark, rows):
    blank = dict.fromkeys(schemas.LISTINGS.fieldNames())
    names = ("propertyCode", "snapshot", "thumbnail", "externalReference", "size")
    return spark.createDataFrame([tuple((blank | dict(zip(names, r, strict=True))).values()) for r in rows], schemas.LISTINGS)


def test_links_chains_and_blank_marks(spark):
    rows = [("5", "2021_01_01", "pic1", "r", 50.0), ("7", "2021_01_02", "pic1", None, 50.0), ("7", "2021_01_09", "pic2", "q", 60.0),
            ("10", "2021_01_05", None, "q", 60.0), ("8", "2021_01_05", None, "q", 61.0),
            ("a", "2021_01_03", " ", "z", 0.0), ("b", "2021_01_03", " ", "z", 0.0), ("c", "2021_01_03", "", "z", None),
            ("d", "2021_01_03", " ", "\t", 9.0), ("e", "2021_01_04", " ", "\t", 9.0), ("f", "2021_01_04", "q", None, 60.0)]
    def day(n):
        return datetime.date(2021, 1, n)

    want = {("5", "10", 3, day(1), day(9)), ("7", "10", 3, day(1), day(9)), ("10", "10", 3, day(1), day(9)), ("8", "8", 1, day(5), day(5)),
            *((c, c, 1, day(3), day(3)) for c in "abcd"), *((c, c, 1, day(4), day(4)) for c in "ef")}
    for order in (rows, random.Random(2).sample(rows * 2, len(rows) * 2)):
        got = relisted_homes(listings(spark, order)).collect()
        assert len(got) == 10 and {tuple(r) for r in got} == want


def test_one_picture_for_many_codes_and_a_long_chain(spark):
    star = [(f"s{k:03}", "2021_01_01", "agency logo", None, None) for k in range(300)]
    chain = [(f"t{k + step:03}", "2021_01_01", f"pic{k}", None, None) for k in range(60) for step in (0, 1)]
    got = relisted_homes(listings(spark, star + chain)).groupBy("home_code", "codes").count().collect()
    assert {tuple(r) for r in got} == {("s000", 300, 300), ("t000", 61, 61)}


def test_no_listings(spark):
    assert relisted_homes(listings(spark, [])).count() == 0
