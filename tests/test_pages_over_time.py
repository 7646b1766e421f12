"""Renamed pages, related pages and replayed boards, on rows made up for the test."""

import collections

import pytest

from wikipulse.operators.boards import minute_boards, trending_history
from wikipulse.operators.related import related_pages
from wikipulse.operators.renames import first_move_away, title_renames
from wikipulse.operators.trends import trending_titles

LOG = "entry_id long, wiki string, title string, user string, log_type string, log_action string, target string, timestamp long"
DAY = 86400


def _renames(spark, moves, events):
    log = spark.createDataFrame([(i, "w", a, "u", "move", "move", b, t) for i, a, b, t in moves], LOG)
    rows = spark.createDataFrame([("w", title, t) for title, t in events], "wiki string, title string, timestamp long")
    return {r.entry_id: (r.current_title, r.edits, r.page_edits) for r in title_renames(log, rows).collect()}


def test_swapped_titles_end_at_the_right_page(spark):
    """A and B change places by way of a third title within one second."""
    moves = [(1, "A", "tmp", 100), (2, "B", "A", 100), (3, "tmp", "B", 100)]
    events = [("A", 50), ("A", 90), ("B", 60), ("A", 200), ("B", 100), ("B", 101)]
    assert _renames(spark, moves, events) == {1: ("B", 2, 3), 2: ("A", 2, 3), 3: ("B", 0, 3)}


def test_reused_titles_and_a_long_chain(spark):
    """One page moves every day; its first title is then taken by another page, which moves on too."""
    chain = [(k, f"t{k}", f"t{k + 1}", 10 + k * DAY) for k in range(20)]
    moves = [*chain, (50, "new", "t0", 3 * DAY), (51, "t0", "kept", 9 * DAY)]
    events = [("t0", 5), ("t0", 4 * DAY), ("t0", 30 * DAY), ("t7", 5), ("t20", 40 * DAY), ("kept", 1)]
    got = _renames(spark, moves, events)
    assert all(got[k][0] == "t20" for k in range(20))
    assert got[0] == ("t20", 1, 3) and got[7] == ("t20", 1, 3)
    assert got[50] == ("kept", 0, 2) and got[51] == ("kept", 1, 2)


def test_later_moves_are_not_searched_for_each_event(spark):
    """A frame that ends with the last row is read anew for every row of a hot title."""
    places = spark.createDataFrame([("w", "A", 5, 0)], "wiki string, title string, seconds long, entry long")
    moves = spark.createDataFrame([(1, "w", "A", "B", 9)], "entry_id long, wiki string, old_title string, new_title string, moved_at long")
    found = first_move_away(places, moves)
    assert [r.next_move for r in found.collect()] == [1]
    assert "unboundedfollowing" not in found._jdf.queryExecution().optimizedPlan().toString().lower()


def test_no_moves_give_no_rows(spark):
    assert _renames(spark, [(1, "A", "A", 5), (2, "A", "", 5), (3, "A", "B", 0)], [("A", 1)]) == {}


def test_related_pages_share_editors(spark):
    rows = [("w", "hot", u, False) for u in "abcd"] + [("w", "near", u, False) for u in "abcx"] + [("v", "far", u, None) for u in "dyz"]
    rows += [("w", "botted", u, True) for u in "abcd"] + [(None, None, "a", False), ("w", "hot", "a", False), ("w", "alone", "q", False), ("w", "near", "", False)]
    events = spark.createDataFrame(rows, "wiki string, title string, user string, bot boolean")
    trending = spark.createDataFrame([("w", "hot"), ("w", "alone")], "wiki string, title string")
    got = sorted(tuple(r) for r in related_pages(events, trending).select("title", "rank", "related_wiki", "related_title", "shared_editors", "related_editors").collect())
    assert got == [("hot", 1, "w", "near", 3, 4), ("hot", 2, "v", "far", 1, 3), ("hot", 3, None, None, 1, 1)]


def test_rows_of_overlapping_windows_are_not_shuffled(spark):
    """Events are shuffled once, and each task's first pages of a minute once."""
    events = spark.createDataFrame([("w", "p", 1_772_409_600)], "wiki string, title string, timestamp long")
    assert minute_boards(events)._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 2


@pytest.mark.parametrize("k", [1, 2])
def test_boards_equal_the_trending_board_of_each_minute(spark, k):
    start = 1_772_409_600
    rows = [("w", f"p{(i * i) % 5}", start + (i * 37) % 900 + 1200 * (i % 2)) for i in range(60)] + [(None, "", start), ("w", "p0", 0)]
    events = spark.createDataFrame(rows, "wiki string, title string, timestamp long")
    places = collections.defaultdict(list)
    for as_of in range(start, start + 2700, 60):
        for rank, r in enumerate(trending_titles(events, as_of, k=k).collect(), 1):
            places[r.wiki, r.title].append((as_of, rank, r.recent_edits))
    want = {}
    for page, on in places.items():
        times, longest, run = {t for t, _, _ in on}, 0, 0
        for t in range(start, start + 2760, 60):
            run = run + 1 if t in times else 0
            longest = max(longest, run)
        want[page] = (len(on), min(r for _, r, _ in on), max(n for _, _, n in on), min(times), max(times), longest)
    assert {(r.wiki, r.title): tuple(r)[2:] for r in trending_history(events, k=k).collect()} == want
