"""Disputes and the accuracy of live boards against plain loops, on rows made up for the test."""

import datetime as dt
import itertools
import random

import pytest

from wikipulse.operators import disputes
from wikipulse.operators.board_accuracy import live_board_accuracy
from wikipulse.operators.disputes import DAY, edit_wars
from wikipulse.operators.trends import trending_titles

EVENT = "wiki string, title string, user string, type string, timestamp long"


def _stretches(edits):
    """Every window of a page's edits that holds two users and can't grow."""
    def fits(a, b):
        part = edits[a:b]
        return len({u for _, u in part}) <= 2 and all(y[0] - x[0] <= DAY for x, y in itertools.pairwise(part))
    n = len(edits)
    for a, b in itertools.combinations(range(n + 1), 2):
        part = edits[a:b]
        if len({u for _, u in part}) == 2 and fits(a, b) and not (a and fits(a - 1, b)) and not (b < n and fits(a, b + 1)):
            turns = [u for u, _ in itertools.groupby(u for _, u in part)]
            if len(turns) >= 4:
                yield part[0][0], part[-1][0], turns[0], turns[1], len(turns), len(part)


def test_edit_wars_equal_all_windows(spark):
    rng = random.Random(5)
    rows, want = [], set()
    for page in range(60):
        time, edits = rng.randrange(1, 10 * DAY), set()
        for _ in range(rng.randrange(2, 25)):
            time += rng.choice([0, 1, 700, 40_000, DAY, DAY + 1] if page % 2 else [0, 1, 9_000])
            edits.add((time, rng.choice("abc" if page % 3 else "aab")))
        rows += [("w", f"p{page}", u, "edit", t) for t, u in edits for _ in range(rng.randrange(1, 3))]
        want |= {("w", f"p{page}", *s) for s in _stretches(sorted(edits))}
    rows += [("w", "odd", u, kind, t) for t, u, kind in [(1, "a", "edit"), (2, "b", "log"), (3, "a", "edit"), (4, "", "edit"), (5, None, "edit"), (0, "b", "edit")]]
    got = [tuple(r) for r in edit_wars(spark.createDataFrame(rows, EVENT)).collect()]
    assert len(want) > 20 and len(got) == len(want) and set(got) == want


def test_disputes_on_busy_pages(spark):
    """Most turns of a busy day belong to no dispute and are gone before a page is put in order."""
    rng, rows, want = random.Random(8), [], set()
    for page in range(12):
        time, edits = DAY - 3000, set()
        while len(edits) < 90:
            users = rng.choice(["ab", "bc", "abcdef", "abcdef", "abcdef"])
            for i in range(rng.randrange(1, 9)):
                time += rng.randrange(1, 90)
                edits.add((time, rng.choice(users) if len(users) > 2 else users[i % 2]))
        rows += [("w", f"p{page}", u, "edit", t) for t, u in edits]
        want |= {("w", f"p{page}", *s) for s in _stretches(sorted(edits))}
    got = [tuple(r) for r in edit_wars(spark.createDataFrame(rows, EVENT)).collect()]
    assert len(want) > 20 and len(got) == len(want) and set(got) == want

    crowd = [("p", i, i, f"user{i % 7}", 1, False) for i in range(1, 500)]
    runs = spark.createDataFrame(crowd, "title string, started_at long, ended_at long, user string, edits long, cut boolean")
    assert disputes._near_disputes(runs, ["title"], 4).count() == 8


@pytest.mark.parametrize("k", [1, 3])
def test_live_boards_equal_boards_of_what_had_arrived(spark, k):
    rng, start = random.Random(3), 1_772_409_600
    rows = []
    for i in range(80):
        time = start + rng.randrange(600)
        arrived = time + rng.choice([-70, 0, 0.5, 20, 60, 200, 900])
        rows.append((rng.choice(["w", None]), rng.choice(["a", "b", "c", "", None]), time, dt.datetime.fromtimestamp(arrived, dt.timezone.utc)))
    rows.append(("w", "a", start, dt.datetime.fromtimestamp(start + 60, dt.timezone.utc)))  # arrives just as a board is made
    events = spark.createDataFrame(rows, "wiki string, title string, timestamp long, arrived_at timestamp").cache()
    want = {}
    for as_of in range(start + 60, start + 960, 60):
        there = events.where(f"arrived_at < timestamp_seconds({as_of})")
        final, live = ({(r.wiki, r.title) for r in trending_titles(e, as_of, k=k).collect()} for e in (events, there))
        inside = [r for r in rows if as_of - 300 <= r[2] < as_of]
        if inside:
            want[as_of] = (len(inside), sum(r[3].timestamp() < as_of for r in inside), len(final), len(final - live))
    assert {r.as_of: tuple(r)[1:] for r in live_board_accuracy(events, k=k).collect()} == want
    assert any(missed for *_, missed in want.values())
