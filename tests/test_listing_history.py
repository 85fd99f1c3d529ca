"""The stored history of made-up snapshots: any past date, and snapshots added one by one."""

import datetime
import os

import pytest

from rentgrid import schemas
from rentgrid.operators.history import HISTORY_COLUMNS, STATE, offered_on
from rentgrid.sources import history

DATES = ["2021_01_01", "2021_01_05", "2021_01_09", "2021_02_01"]
# (code, price, snapshots): B leaves and returns, C changes its rent, D has two states on one date.
OFFERS = [("A", 500.0, DATES), ("B", 600.0, [DATES[0], DATES[2]]), ("C", 700.0, DATES[:2]), ("C", 710.0, DATES[2:]),
          ("D", None, DATES[1:2]), ("D", 5.0, DATES[1:]), ("E", 1.0, ["undated"])]


def rows(spark, dates):
    blank = dict.fromkeys(schemas.LISTINGS.fieldNames())
    found = [blank | {"propertyCode": code, "price": price, "snapshot": d + "_1"}
             for code, price, seen in OFFERS for d in seen if d in dates] * 2
    return spark.createDataFrame([tuple(r.values()) for r in found], schemas.LISTINGS)


def stored(spark, path):
    return sorted(map(repr, history.read_history(spark, path).select(*HISTORY_COLUMNS, "last_seen").collect()))


def test_runs_and_past_dates(spark, scratch):
    path = os.path.join(scratch, "history")
    history.write_history(rows(spark, [*DATES, "undated"]), path)
    table = history.read_history(spark, path)
    day = [datetime.date(2021, 1, 1), datetime.date(2021, 1, 5), datetime.date(2021, 1, 9), datetime.date(2021, 2, 1)]
    assert {(r.propertyCode, r.price, r.valid_from, r.valid_to) for r in table.collect()} == {
        ("A", 500.0, day[0], None), ("B", 600.0, day[0], day[1]), ("B", 600.0, day[2], day[3]), ("C", 700.0, day[0], day[2]),
        ("C", 710.0, day[2], None), ("D", None, day[1], day[2]), ("D", 5.0, day[1], None)}
    for name, date in zip(DATES, day, strict=True):
        want = rows(spark, [name]).select(*STATE).distinct()
        got = offered_on(table, date)
        assert got.count() == want.count() and got.exceptAll(want).isEmpty()
    assert offered_on(table, datetime.date(2020, 12, 31)).isEmpty()
    assert offered_on(table, datetime.date(2021, 1, 20)).count() == 4


@pytest.mark.parametrize("steps", [[DATES[:1], DATES[1:2], DATES[2:3], DATES[3:]], [DATES[:2], DATES[2:]], [[], DATES]])
def test_adding_snapshots_equals_a_full_run(spark, scratch, steps):
    full, grown = os.path.join(scratch, "full"), os.path.join(scratch, "grown")
    history.write_history(rows(spark, DATES), full)
    history.write_history(rows(spark, steps[0]), grown)
    for dates in steps[1:]:
        history.add_snapshots(rows(spark, dates), grown)
        history.add_snapshots(rows(spark, dates), grown)
    assert stored(spark, grown) == stored(spark, full)
    history.write_history(rows(spark, DATES[:1]), grown)
    assert len(stored(spark, grown)) == 3


def test_an_interrupted_step_can_be_repeated(spark, scratch, monkeypatch):
    full, grown = os.path.join(scratch, "full"), os.path.join(scratch, "grown")
    history.write_history(rows(spark, DATES), full)
    history.write_history(rows(spark, DATES[:2]), grown)
    write, calls = history._write, []

    def dies_before_the_open_rows(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("lost")
        write(*args)

    monkeypatch.setattr(history, "_write", dies_before_the_open_rows)
    with pytest.raises(RuntimeError):
        history.add_snapshots(rows(spark, DATES[2:]), grown)
    monkeypatch.setattr(history, "_write", write)
    history.add_snapshots(rows(spark, DATES[2:]), grown)
    assert stored(spark, grown) == stored(spark, full)
