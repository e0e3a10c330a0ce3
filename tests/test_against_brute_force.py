"""Compare the range, graph and outlier operators with brute-force implementations on random data."""

from __future__ import annotations

import random
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction
from itertools import pairwise, product

import pytest

from tests.compare import sort_rows, collect_sorted_rows
from tidemark.errors import TidemarkError
from tidemark.operators.graph import find_root_ancestors, clusters
from tidemark.operators.identity import cluster_by_shared_contacts
from tidemark.operators.intervals import (
    join_covering_ranges,
    compute_daily_balance,
    join_next_event,
    count_overlaps,
)
from tidemark.operators.outliers import compute_sigma_clipped_bounds


def generate_date_ranges(seed, count):
    """Return rows of an id, a key and two nullable dates, each from days to centuries before or after the Unix epoch."""
    rng = random.Random(seed)

    def random_date():
        max_offset = rng.choice([3, 30, 300, 3_000, 100_000])
        return (
            None
            if rng.random() < 0.05
            else date(1970, 1, 1) + timedelta(rng.randint(-max_offset, max_offset))
        )

    return [
        (range_id, rng.choice(["a", "a", "b", None]), random_date(), random_date())
        for range_id in range(count)
    ]


RANGES = generate_date_ranges(1, 300)
VALID_RANGES = [
    (range_id, key, start, end)
    for range_id, key, start, end in RANGES
    if key and start and end and start <= end
]
EVENTS = [row[:3] for row in generate_date_ranges(2, 300)]


def test_overlap_counts(frame):
    result_df = count_overlaps(
        frame("id int, key string, a date, b date", *RANGES), "key", "a", "b"
    )
    assert collect_sorted_rows(result_df, "id", "overlap_count") == [
        (
            range_id,
            sum(k == key and a <= end and start <= b for _, k, a, b in VALID_RANGES)
            - 1,
        )
        for range_id, key, start, end in VALID_RANGES
    ]


def test_covering_ranges(frame):
    boundaries = [
        (key, day + timedelta(offset))
        for _, key, *days in VALID_RANGES
        for day in days
        for offset in (-1, 0, 1)
    ]
    events = EVENTS + [
        (event_id, *boundary)
        for event_id, boundary in enumerate(boundaries, len(EVENTS))
    ]
    ranges_df = frame("id int, key string, a date, b date", *RANGES)
    events_df = frame("event int, key string, day date", *events)
    result_df = join_covering_ranges(
        events_df, "day", ranges_df, "key", "a", "b", ["a", "id"]
    )
    expected = []
    for event_id, key, day in events:
        covering = [
            (a, range_id)
            for range_id, k, a, b in VALID_RANGES
            if k == key and day and a <= day <= b
        ]
        expected.append(
            (event_id, len(covering), max(covering)[1] if covering else None)
        )
    assert collect_sorted_rows(result_df, "event", "covering", "best.id") == expected


def test_next_events(frame):
    candidates_df = frame("id int, key string, a date, b date", *RANGES)
    result_df = join_next_event(
        frame("event int, key string, day date", *EVENTS),
        "day",
        candidates_df,
        "key",
        "a",
        "id",
        5,
    )
    expected = []
    for event_id, key, day in EVENTS:
        gaps = [
            ((a - day).days, candidate_id)
            for candidate_id, k, a, _ in RANGES
            if key and k == key and a and day
        ]
        expected.append(
            (
                event_id,
                *min((gap for gap in gaps if 0 <= gap[0] <= 5), default=(None, None)),
            )
        )
    assert collect_sorted_rows(result_df, "event", "days_until", "id") == expected


def test_daily_balance(frame):
    start_date = date(1969, 12, 20)
    day_offsets = range(25)
    deltas = [
        (key, day, event_id % 3, event_id % 2) for event_id, key, day in EVENTS if day
    ]
    deltas += [
        ("only before", start_date - timedelta(1), 2, 0),
        ("only after", start_date + timedelta(25), 1, 0),
    ]
    deltas_df = frame("key string, day date, opened int, closed int", *deltas)

    expected = []
    for key, offset in product({delta[0] for delta in deltas}, day_offsets):
        day = start_date + timedelta(offset)
        day_deltas = [delta for delta in deltas if delta[:2] == (key, day)]
        balance = sum(
            opened - closed for k, d, opened, closed in deltas if k == key and d <= day
        )
        expected.append(
            (
                key,
                day,
                sum(delta[2] for delta in day_deltas),
                sum(delta[3] for delta in day_deltas),
                balance,
            )
        )
    assert collect_sorted_rows(
        compute_daily_balance(
            deltas_df, "key", start_date, start_date + timedelta(day_offsets[-1])
        )
    ) == sort_rows(expected)


def test_connected_components_of_path_star_and_random_graphs(frame):
    rng = random.Random(4)
    edges = [
        *pairwise(rng.sample(range(300), 300)),
        *((599, leaf) for leaf in range(300, 599)),
        *((rng.randrange(600, 900), rng.randrange(600, 900)) for _ in range(120)),
        (900, 900),
    ]
    components = {node: {node} for node in range(902)}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    result_df = clusters(
        frame("id int", *components),
        "id",
        frame("a int, b int", *edges, *edges[:9], (901, None)),
    )
    assert collect_sorted_rows(result_df) == [
        (node, min(component), len(component)) for node, component in components.items()
    ]


def test_shared_contact_links_records_only_within_placeholder_threshold(frame):
    phone_counts = {
        "pair": 2,
        "at the limit": 3,
        "one more": 4,
        "placeholder": 500,
        None: 2,
    }
    rows = [
        (f"{phone}-{i:03d}", phone)
        for phone, count in phone_counts.items()
        for i in range(count)
    ]
    records_df = frame("id string, phone string", *rows)
    result_df = cluster_by_shared_contacts(
        records_df, "id", {"phone": records_df.phone}, placeholder_holders=3
    )
    expected = [
        (key, f"{phone}-000" if phone in ("pair", "at the limit") else key)
        for key, phone in rows
    ]
    assert collect_sorted_rows(result_df, "id", "cluster_id") == sort_rows(expected)


def test_root_ancestors_of_long_chain_with_branches(frame):
    rng = random.Random(6)
    parents = {node: node - 1 for node in range(1, 65)}
    parents |= {node: rng.randrange(node) for node in range(70, 120)}
    expected = []
    for node in parents:
        root, depth = node, 0
        while root in parents:
            root, depth = parents[root], depth + 1
        expected.append((node, root, depth))
    assert (
        collect_sorted_rows(
            find_root_ancestors(frame("node int, parent int", *parents.items()))
        )
        == expected
    )


def test_find_root_ancestors_raises_on_cycle(frame):
    with pytest.raises(TidemarkError, match="cycle"):
        find_root_ancestors(frame("node int, parent int", (1, 2), (2, 1)))


def test_sigma_clipping(frame):
    rng = random.Random(8)
    groups = {
        "equal": [700] * 30,
        "exactly on the limit": [9_999_999_990] * 9 + [9_999_999_997],
        "just past the limit": [10] * 10 + [17],
        "never settles": [0] * 50 + [4**power for power in range(1, 16)],
        None: [
            round(rng.lognormvariate(8, 1)) * rng.choice([1, 1, 1, -1])
            for _ in range(400)
        ],
    }
    expected = []
    for name, cents in groups.items():
        inliers, iterations = cents, 0
        while iterations < 10:
            mean = Fraction(sum(inliers), len(inliers))
            variance = sum((value - mean) ** 2 for value in inliers) / len(inliers)
            next_inliers = [
                value for value in inliers if (value - mean) ** 2 <= 9 * variance
            ]
            if next_inliers == inliers:
                break
            inliers, iterations = next_inliers, iterations + 1
        low = Decimal(min(inliers)) / 100
        high = Decimal(max(inliers)) / 100
        expected.append(
            (name, iterations, len(inliers), len(cents) - len(inliers), low, high)
        )
    rows = [
        (name, Decimal(value) / 100)
        for name, cents in groups.items()
        for value in cents
    ]
    result_df = compute_sigma_clipped_bounds(
        frame("kind string, cost decimal(10,2)", *rows, ("no costs", None)),
        "kind",
        "cost",
    )
    assert collect_sorted_rows(result_df.drop("mean")) == sort_rows(expected)
