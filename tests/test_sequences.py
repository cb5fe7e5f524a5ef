"""Compare the time-sliced sequence operators with plain Python implementations over whole sessions."""

import random
from collections import defaultdict
from itertools import groupby

import pytest

from shoptrail.operators.sequences import (
    SLICE_SECONDS,
    fill_as_of,
    session_steps,
    session_ngrams,
    with_next_step,
)
from tests.support import rows


@pytest.fixture(scope="module")
def events():
    """Generate sparse to dense sessions with timestamp ties, duplicates and events on time slice boundaries."""
    rng = random.Random(3)
    offsets = [0, 1, 2, 3, 500, 900, SLICE_SECONDS - 1]
    return [
        (
            f"s{session_index}",
            SLICE_SECONDS * rng.randrange(-4, 6) + rng.choice(offsets),
            rng.randrange(1 + session_index % 4),
        )
        for session_index in range(80)
        for _ in range(1 + session_index)
    ]


@pytest.fixture(scope="module")
def steps(spark, events):
    return session_steps(
        spark.createDataFrame(events, "session_id string, second bigint, page bigint"),
        "page",
    )


def build_ordered_sessions(events):
    sessions = defaultdict(list)
    for session_id, second, item in sorted(set(events)):
        sessions[session_id].append((second, item))
    return sessions


def test_with_next_step(steps, events):
    expected = [
        (session_id, *step, *next_step)
        for session_id, ordered_steps in build_ordered_sessions(events).items()
        for step, next_step in zip(ordered_steps, [*ordered_steps[1:], (None, None)])
    ]
    assert (
        rows(
            with_next_step(steps),
            "session_id",
            "second",
            "item",
            "next_second",
            "next_item",
        )
        == expected
    )


@pytest.mark.parametrize("length", [2, 3, 5])
def test_session_ngrams(steps, events, length):
    expected = []
    for session_id, ordered_steps in build_ordered_sessions(events).items():
        collapsed_items = [
            item for item, _ in groupby(item for _, item in ordered_steps)
        ]
        expected += [
            (session_id, *collapsed_items[start : start + length])
            for start in range(len(collapsed_items) - length + 1)
        ]
    assert rows(session_ngrams(steps, length)) == sorted(expected)


@pytest.mark.parametrize("look_ahead", [False, True])
def test_fill_as_of(spark, events, look_ahead):
    events_with_nulls = [
        (session_id, second, item or None) for session_id, second, item in events
    ]
    sign = -1 if look_ahead else 1

    def get_value_as_of(session_id, second):
        candidates = [
            (sign * event_second, value)
            for key, event_second, value in events_with_nulls
            if key == session_id and value
        ]
        candidates = [
            candidate for candidate in candidates if candidate[0] <= sign * second
        ]
        return max(candidates, default=(None, None))[1]

    events_df = spark.createDataFrame(
        events_with_nulls, "session_id string, second bigint, mark bigint"
    )
    actual = rows(fill_as_of(events_df, ["session_id"], "mark", look_ahead=look_ahead))
    assert actual == [
        (session_id, second, get_value_as_of(session_id, second))
        for session_id, second, _ in sorted(events)
    ]


@pytest.mark.parametrize(
    "order", [with_next_step, lambda steps_df: session_ngrams(steps_df, 2)]
)
def test_sort_parallelism_scales_with_input_size_not_shuffle_size(
    spark, monkeypatch, order
):
    monkeypatch.setattr(
        "shoptrail.operators.sequences._INPUT_BYTES_PER_SORT", 1, raising=False
    )
    events_df = spark.range(4000).selectExpr(
        "string(id div 20) as session_id", "id % 20 as second", "id % 7 as page"
    )
    partition_ids_df = order(session_steps(events_df, "page")).selectExpr(
        "spark_partition_id() as task"
    )
    partition_sizes = [
        size for _, size in rows(partition_ids_df.groupBy("task").count())
    ]
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)
