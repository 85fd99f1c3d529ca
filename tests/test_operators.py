"""Single-operator behaviour on small rows built here, checked against brute force."""

import random

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from rentgrid.operators import incidents, joins, listings, lookups, market, messages


def _sorted(df):
    return sorted((tuple((v is None, v) for v in r) for r in df.collect()))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_broadcast_join(spark, how):
    rng = random.Random(7)
    names = ["hot"] * 300 + [rng.choice(["a", "b", "c", None]) for _ in range(200)]
    big = spark.createDataFrame([Row(id=i, name=n) for i, n in enumerate(names)], "id int, name string")
    small = spark.createDataFrame([Row(k="hot", v=1), Row(k="hot", v=2), Row(k="a", v=3),
                                   Row(k=None, v=4)], "k string, v int")
    broadcast = joins.join_small(big, small, "name", "k", how)
    salted = joins.join_small(big, small, "name", "k", how, max_broadcast_rows=0, salts=5)
    assert _sorted(broadcast) == _sorted(salted)
    if how == "inner":
        assert broadcast.count() == 600 + names.count("a") + names.count(None)


def test_resolve_matches_null_and_repeats_names(spark):
    df = spark.createDataFrame([Row(n="x"), Row(n=None), Row(n="X"), Row(n=" x")], "n string")
    names = spark.createDataFrame([Row(name="x", neighborhood_id="Q1"), Row(name="x", neighborhood_id="Q2"),
                                   Row(name=None, neighborhood_id="Q9")], "name string, neighborhood_id string")
    got = sorted((r.n or "", r.neighborhood_id) for r in lookups.resolve(df, "n", names).collect())
    assert got == [("", "Q9"), ("x", "Q1"), ("x", "Q2")]


def test_ambiguous_names_fold_case_space_and_accent_form(spark):
    composed, decomposed = "Gr\u00e0cia", "Gra\u0300cia"
    rent = spark.createDataFrame([Row(_id="Q1", ne=composed), Row(_id="Q2", ne=" " + decomposed.upper()),
                                  Row(_id="Q3", ne="Other"), Row(_id="Q4", ne=None)],
                                 "_id string, ne string")
    income = spark.createDataFrame([Row(_id="Q1", neighborhood="la X")], "_id string, neighborhood string")
    rows = lookups.ambiguous_names(rent, income).collect()
    assert len(rows) == 1
    assert rows[0].source == "rent" and rows[0].normalized_name == "gr\u00e0cia" and rows[0].ids == ["Q1", "Q2"]


def test_latest_row_wins_whatever_the_arrival_order(spark):
    rows = [Row(propertyCode="c1", snapshot_date=d, snapshot=s, price=p)
            for d, s, p in [("2020-01-01", "2020_01_01_a", 1.0), ("2021-01-01", "2021_01_01_a", 3.0),
                            ("2020-06-01", "2020_06_01_a", 2.0)]]
    df = spark.createDataFrame(rows).withColumn("snapshot_date", F.to_date("snapshot_date"))
    for parts in (1, 3):
        got = listings.latest_per_code(df.repartition(parts)).collect()
        assert [r.price for r in got] == [3.0]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_quantiles_match_brute_force(spark, seed):
    rng = np.random.default_rng(seed)
    groups = ["g1"] * 101 + ["g2"] * 4 + ["g3"] * 1 + ["g4"] * 2
    values = [float(v) for v in rng.integers(0, 50, len(groups))]
    values[-1] = None
    df = spark.createDataFrame([Row(g=g, v=v) for g, v in zip(groups, values)], "g string, v double")
    got = {r.g: r for r in market.exact_quantiles(df, "g", "v", {"p25": 0.25, "med": 0.5, "p75": 0.75}).collect()}
    for g in set(groups):
        vals = [v for gg, v in zip(groups, values) if gg == g and v is not None]
        assert got[g].priced == len(vals)
        for name, q in (("p25", 0.25), ("med", 0.5), ("p75", 0.75)):
            want = float(np.quantile(vals, q)) if vals else None
            assert (got[g][name] is None and want is None) or abs(got[g][name] - want) < 1e-9


def test_message_parsing_rules(spark):
    # Made-up offer records.
    values = ["t,Q1,500", "t,Q1,+500", "t,Q1,500,3", "t,Q1", "t,Q1, 500", "t,Q1,5.0",
              "t,Q1,2147483648", "t,Q1,-2147483648", ",,7", "t;Q1;5", "t,Q1,５０", None, ""]
    records = spark.createDataFrame(
        [Row(partition=0, offset=i, timestamp=None, value=None if v is None else bytearray(v.encode()))
         for i, v in enumerate(values)], "partition int, offset bigint, timestamp timestamp, value binary")
    ok = {r.offset: (r.tag, r.neighborhood_id, r.price) for r in messages.parse_messages(records).collect()}
    assert ok == {0: ("t", "Q1", 500), 1: ("t", "Q1", 500), 2: ("t", "Q1", 500),
                  7: ("t", "Q1", -2147483648), 8: ("", "", 7)}
    bad = {r.offset: r.reason for r in messages.quarantine_messages(records).collect()}
    assert bad == {3: "too_few_fields", 4: "bad_price", 5: "bad_price", 6: "bad_price",
                   9: "too_few_fields", 10: "bad_price", 11: "missing_value", 12: "too_few_fields"}


def test_plans_contain_no_python_udf(spark, data_root):
    import os
    from rentgrid.plans.inputs import Inputs
    plan = Inputs(spark, os.path.join(data_root, "sf0.001")).formatted._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan


def test_zero_divisor_policies(spark):
    from rentgrid.operators import kpis
    rows = spark.createDataFrame([Row(neighborhood_id="Q1", price=10.0, size=0.0),
                                  Row(neighborhood_id="Q1", price=10.0, size=5.0)])
    ieee = kpis.avg_sqm_price(rows).first().avg_sqm_price
    skip = kpis.avg_sqm_price(rows, on_zero="skip").first().avg_sqm_price
    assert ieee == float("inf") and skip == 2.0


def test_fail_mode_stops_on_a_malformed_record(spark):
    # Made-up offer records, the second malformed.
    records = spark.createDataFrame(
        [Row(partition=0, offset=i, timestamp=None, value=bytearray(v.encode())) for i, v in enumerate(["t,Q1,5", "t,Q1"])],
        "partition int, offset bigint, timestamp timestamp, value binary")
    assert messages.parse_messages(records).count() == 1
    with pytest.raises(Exception, match="malformed record"):
        messages.parse_messages(records, on_malformed="fail").collect()


def test_latest_with_explicit_order(spark):
    df = spark.createDataFrame([Row(propertyCode="c", snapshot_date=None, seen=1, price=1.0),
                                Row(propertyCode="c", snapshot_date=None, seen=2, price=2.0)],
                               "propertyCode string, snapshot_date date, seen int, price double")
    assert listings.latest_per_code(df, order_by=[F.col("seen").desc()]).first().price == 2.0


def test_session_setting_switches_to_the_salted_join(spark):
    big = spark.createDataFrame([Row(id=i, name="hot") for i in range(50)], "id int, name string")
    small = spark.createDataFrame([Row(k="hot", v=1)], "k string, v int")
    spark.conf.set(joins.MAX_BROADCAST_ROWS_CONF, "0")
    spark.conf.set(joins.SALTS_CONF, "3")
    try:
        out = joins.join_small(big, small, "name", "k")
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert out.count() == 50
        assert "__salt" in plan
    finally:
        spark.conf.unset(joins.MAX_BROADCAST_ROWS_CONF)
        spark.conf.unset(joins.SALTS_CONF)


def test_yearly_changes_skip_years_without_data(spark):
    rows = [("Q1", 2015, 10), ("Q1", 2016, None), ("Q1", 2018, 0), ("Q1", 2019, 4), ("Q1", None, 9), ("Q2", 2018, 3)]
    yearly = spark.createDataFrame(rows, "neighborhood_id string, year int, incidents bigint")
    got = sorted(tuple(r) for r in incidents.yearly_changes(yearly).collect())
    assert got == [("Q1", 2015, 10, None, None, None), ("Q1", 2018, 0, 2015, 10, -10), ("Q1", 2019, 4, 2018, 0, 4), ("Q2", 2018, 3, None, None, None)]
