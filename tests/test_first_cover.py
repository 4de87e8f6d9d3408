"""The sweep over coverage gives each day the first load that covers it."""

import random

import numpy as np

from coverlake.operators.first_cover import _first_loads, _last_started


def test_each_day_has_its_least_load_in_the_longest_runs():
    rng = random.Random(5)
    for _ in range(300):
        rows = sorted((s := rng.randrange(60), s + rng.randrange(25), rng.randrange(5)) for _ in range(rng.randrange(1, 9)))
        runs = _first_loads(*np.array(rows).T)
        days = {day: load for s, e, load in runs for day in range(s, e + 1)}
        assert days == {day: min(n for s, e, n in rows if s <= day <= e) for day in range(90) if any(s <= day <= e for s, e, _ in rows)}
        assert all(b[0] > a[1] + 1 or b[0] == a[1] + 1 and a[2] != b[2] for a, b in zip(runs, runs[1:]))


def test_an_open_end_costs_no_calendar():
    assert _first_loads(np.array([0, 3]), np.array([2**40, 9]), np.array([7, 2])) == [(0, 2, 7), (3, 9, 2), (10, 2**40, 7)]


def test_each_day_has_the_interval_that_started_last():
    rng = random.Random(6)
    for _ in range(300):
        rows = sorted((s := rng.randrange(60), s + rng.randrange(25), rng.choice("abc")) for _ in range(rng.randrange(1, 9)))
        s, e, label = zip(*rows)
        runs = _last_started(np.array(s), np.array(e), np.array(label, dtype=object))
        days = {day: name for first, last, name in runs for day in range(first, last + 1)}
        assert days == {day: min((-s, name) for s, e, name in rows if s <= day <= e)[1] for day in range(90) if any(s <= day <= e for s, e, _ in rows)}


def test_intervals_that_all_overlap_make_few_runs():
    start = np.arange(1000)
    assert len(_last_started(start, start + 1000, np.array(["a", "b"] * 500, dtype=object))) <= 2000
