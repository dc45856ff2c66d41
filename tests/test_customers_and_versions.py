"""Jobs over customers and versions against plain versions on small rows."""

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerscope.operators.running import with_running_totals
from ledgerscope.plans import confidence, payers
from ledgerscope.plans.sql import reference_sql
from ledgerscope.plans.versions import PROJECT_VALUES, deliver_projects, with_delivery
from tests.support import duckdb_rows, sf_dir


def edits(a, b):
    """Levenshtein distance."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def made_up_names(rng, count):
    """Short names of few letters, many of them a few edits apart."""
    names = ["".join(rng.choices("abé", k=rng.randrange(9))) for _ in range(count // 2)]
    for name in list(names):
        letters = list(name)
        for _ in range(rng.randrange(4)):
            place = rng.randrange(len(letters) + 1)
            letters[place:place + rng.randrange(2)] = rng.choice(["", "a", "ñ"])
        names.append("".join(letters))
    return names


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_payers_of_any_period_are_within_five_percent(spark, folder):
    paid = reference_sql()["customer_retention"].split(", started")[0] + " SELECT month, source_customer_key FROM paid"
    by_month = defaultdict(set)
    for month, customer in duckdb_rows(sf_dir(folder), paid)[1]:
        by_month[month].add(customer)
    periods = payers.payers_in_any_period(spark, sf_dir(folder)).collect()
    months = len({r.first_month for r in periods})
    assert len(periods) == months * (months + 1) // 2 and {r.first_month for r in periods} >= set(by_month)
    for r in periods:
        exact = len(set().union(*(names for month, names in by_month.items() if r.first_month <= month <= r.last_month)))
        assert abs(r.payers - exact) <= max(1, 0.05 * exact)


def test_running_totals_over_several_ranges(spark):
    rows = [(i, i * 7 % 11 if i % 5 else None) for i in range(500)]
    table = spark.createDataFrame(rows, "id long, amount int").repartition(7)
    got = with_running_totals(table, [F.col("amount").desc_nulls_last(), F.col("id")], "amount").orderBy("place").collect()
    total = 0
    for place, (row, (key, amount)) in enumerate(zip(got, sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))), 1):
        total += amount or 0
        assert (row.id, row.place, row.running, row.total) == (key, place, total, sum(r[1] or 0 for r in rows))
    assert with_running_totals(table.limit(0), [F.col("id")], "amount").count() == 0


def test_bounds_of_resampled_margins(spark):
    rng = np.random.default_rng(7)
    months = {1: rng.lognormal(8, 2, 300), 2: rng.normal(0, 100, 40), 3: np.array([5.0])}
    rows = [(month, i, round(float(margin), 2)) for month, margins in months.items() for i, margin in enumerate(margins)]
    weights = spark.createDataFrame(rows, "month int, payment_key long, margin double")
    first = {r.month: r for r in confidence.resampled_bounds(weights).collect()}
    assert first == {r.month: r for r in confidence.resampled_bounds(weights.orderBy(F.rand(3)).repartition(5)).collect()}
    for month in months:
        margins = np.array([margin for m, _, margin in rows if m == month])
        sums = rng.poisson(1, (20_000, len(margins))) @ margins
        lower, upper = first[month].lower_bound, first[month].upper_bound
        assert (sums < lower).mean() <= 0.04 and (sums <= lower).mean() >= 0.01
        assert (sums < upper).mean() <= 0.99 and (sums <= upper).mean() >= 0.96


def test_a_delivery_closes_and_opens_versions_once(spark):
    old, new = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)
    columns = "project_key long, source_project_key string, project_name string, project_state string, project_profit_margin decimal(18,2)"
    dimension = spark.createDataFrame(
        [(1, "a", "A", "open", None, old, None), (2, "b", "B", "open", None, old, None), (3, "b", "B", None, None, old, None),
         (4, "c", "C", "done", None, old, new), (5, "d", "D", "open", None, old, None)],
        columns + ", valid_from timestamp_ntz, valid_to timestamp_ntz")
    delivery = spark.createDataFrame([("a", "A", "open", None), ("b", "B", "open", None), ("c", "C", "done", None), ("e", None, None, None)],
                                     columns.split(", ", 1)[1])
    updated = deliver_projects(dimension, delivery, new)
    got = {(r.project_key, r.source_project_key, r.valid_from, r.valid_to, r.change) for r in updated.where("change != 'new'").collect()}
    assert got == {(1, "a", old, None, "kept"), (2, "b", old, new, "closed"), (3, "b", old, new, "closed"),
                   (4, "c", old, new, "kept"), (5, "d", old, None, "kept")}
    added = updated.where("change = 'new'").collect()
    assert {r.source_project_key for r in added} == {"b", "c", "e"} and len({r.project_key for r in added} - {1, 2, 3, 4, 5}) == 3
    again = with_delivery(updated, delivery, dt.datetime(2022, 1, 1), "project_key", "source_project_key", PROJECT_VALUES)
    assert [r.change for r in again.select("change").distinct().collect()] == ["kept"] and again.count() == updated.count()
