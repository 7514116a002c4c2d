"""The consolidated table's history: day by day or all at once, and days recorded again."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

from ledgerflow.plans import history
from ledgerflow.plans.refined import CONSOLIDATED, REFINED_LAYER
from ledgerflow.sources.layers import LayerStore

DAYS = [dt.date(2023, 1, d) for d in (1, 2, 3, 4)]


def daily_totals(spark):
    one, two, three, four = DAYS
    spent = [
        (one, "1", "roads", Decimal(5)), (one, "2", "roads", None), (two, "1", "roads", Decimal(0)),
        (three, "1", "roads", Decimal(2)), (four, None, "parks", Decimal(1)), (one, "3", None, Decimal(9)),
    ]
    collected = [(two, "roads", Decimal(7)), (one, "parks", None), (three, "roads", Decimal(0)), (one, None, Decimal(4))]
    return (
        spark.createDataFrame(spent, history.SCHEMAS["expenses_by_day"]),
        spark.createDataFrame(collected, history.SCHEMAS["revenues_by_day"]),
    )


def tables(store):
    rows = history.stored(store, history.HISTORY), store.read(REFINED_LAYER, CONSOLIDATED)
    return [Counter(tuple(r) for r in x.collect()) for x in rows]


def test_days_in_turn_equal_all_days_at_once_and_repeat_safely(spark):
    one, two, three, four = DAYS
    spent, collected = daily_totals(spark)
    at_once, in_turn = LayerStore.fresh(spark, "at-once"), LayerStore.fresh(spark, "in-turn")
    history.record_every_day(at_once, spent, collected)
    for day in DAYS:
        history.record_day(in_turn, spent, collected, day)
    expected = [
        Counter([
            (two, "1", "roads", Decimal(5), Decimal(7)), (two, "2", "roads", None, Decimal(7)),
            (three, "1", "roads", Decimal(7), Decimal(7)), (four, None, "parks", Decimal(1), None),
        ]),
        Counter([("1", "roads", Decimal(7), Decimal(7)), ("2", "roads", None, Decimal(7)), (None, "parks", Decimal(1), None)]),
    ]
    assert tables(at_once) == tables(in_turn) == expected
    history.record_day(in_turn, spent, collected, two)
    history.record_day(at_once, spent, collected, four)
    assert tables(at_once) == tables(in_turn) == expected
