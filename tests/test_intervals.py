"""Test month slicing and interval containment."""

import random
from datetime import UTC, datetime, timedelta

import pytest

from plumbline.operators.intervals import month_slices, slice_start, uncovered_points
from tests.helpers import multiset, evaluate, frame, collect_rows

START, NEW_YEAR, FEBRUARY, END = (
    datetime(*day, tzinfo=UTC)
    for day in ((2023, 12, 15), (2024, 1, 1), (2024, 2, 1), (2024, 2, 23))
)


def test_month_slices_are_clipped_and_contiguous():
    assert month_slices(START, END) == [
        (START, NEW_YEAR),
        (NEW_YEAR, FEBRUARY),
        (FEBRUARY, END),
    ]
    assert month_slices(NEW_YEAR, FEBRUARY) == [(NEW_YEAR, FEBRUARY)]
    with pytest.raises(ValueError, match="empty"):
        month_slices(END, START)


def test_slice_includes_start_and_excludes_end(spark):
    microsecond = timedelta(microseconds=1)
    expected_starts = {
        START - microsecond: None,
        START: START,
        FEBRUARY - microsecond: NEW_YEAR,
        FEBRUARY: FEBRUARY,
        END: None,
        None: None,
    }
    assert evaluate(
        spark, slice_start("at", START, END), "at timestamp", list(zip(expected_starts))
    ) == list(expected_starts.values())


@pytest.mark.parametrize("width", [1, 7, 1_000])
def test_uncovered_points_match_brute_force(spark, width):
    rng = random.Random(width)
    points = [(rng.choice("abc"), rng.randint(-60, 60)) for _ in range(200)]
    lower_bounds = [rng.randint(-60, 60) for _ in range(25)]
    intervals = [
        (rng.choice("abz"), low, low + rng.randint(-3, 16)) for low in lower_bounds
    ]
    expected = {
        (key, point)
        for key, point in points
        if not any(
            key == interval_key and low <= point <= high
            for interval_key, low, high in intervals
        )
    }
    uncovered_df = uncovered_points(
        frame(spark, "key string, at bigint", points),
        frame(
            spark,
            "key string, low bigint, high bigint",
            [*intervals, ("a", None, 5), ("a", 5, None)],
        ),
        ["key"],
        width,
    )
    assert collect_rows(uncovered_df) == multiset(*expected)
