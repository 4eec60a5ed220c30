"""URL filter tests on synthetic data, against hand-written cases and a change log replay."""

import random
from collections import Counter
from datetime import UTC, datetime, timedelta

import pytest

from tests.llm.made_up import get_physical_plan, with_conflicting_columns
from tests.support.compare import sorted_tuples, tuples
from tests.support.datasets import create_df
from tillwise.llm import url_filters

CAPTURE_SCHEMA = "page_id long, url string, fetched_at timestamp"
ENTRY_SCHEMA = "list_name string, pattern string, action string, listed_at timestamp, expires_at timestamp"


def day(offset: float | None) -> datetime | None:
    return (
        None
        if offset is None
        else datetime(1969, 12, 1, tzinfo=UTC) + timedelta(days=offset)
    )


def entries(spark, changes: list[tuple]):
    rows = [(*change[:3], day(change[3]), day(change[4])) for change in changes]
    return create_df(spark, ENTRY_SCHEMA, rows)


def classify_visits(spark, visits: list[tuple], changes: list[tuple]):
    captures_df = create_df(
        spark,
        CAPTURE_SCHEMA,
        [(page_id, url, day(offset)) for page_id, url, offset in visits],
    )
    return url_filters.apply_url_filters(
        with_conflicting_columns(captures_df), entries(spark, changes)
    )


def test_builds_validity_intervals_from_change_log(spark):
    changes = [
        ("spam", "A.test.", "block", 1, None),
        ("spam", "a.test", "block", 1, None),
        ("spam", "a.test", "remove", 1, None),
        ("spam", "a.test", "remove", 1.5, None),
        ("spam", "a.test", "block", 5, 7),
        ("spam", "http://a.test/", "allow", 9, None),
        (None, "a.test", "block", 2, 2),
        (None, "a.test", "block", 3, None),
        ("spam", None, "block", 1, None),
        ("spam", "a.test", "unknown", 6, None),
        ("spam", "a.test", "block", None, None),
    ]
    assert sorted_tuples(
        url_filters.build_validity_intervals(entries(spark, changes))
    ) == [
        (None, "a.test", "block", day(3), None),
        ("spam", "a.test", "allow", day(9), None),
        ("spam", "a.test", "block", day(1), day(1.5)),
        ("spam", "a.test", "block", day(5), day(7)),
    ]


def test_most_specific_active_entry_takes_precedence(spark):
    changes = [
        ("spam", "bad.test", "block", 10, 20),
        ("spam", "bad.test/news", "allow", 10, None),
        ("spam", "ok.test/a b", "block", 0, None),
        ("spam", "[::1]", "block", 0, None),
    ]
    cases = [
        ("http://bad.test", 9.999, False),
        ("http://bad.test", 10, True),
        ("http://bad.test", 20, False),
        (" HTTPS://someone@WWW.Bad.Test.:8080/x?next=/news#top ", 15, True),
        ("http://notbad.test/bad.test", 15, False),
        ("http://bad.test@ok.test/", 15, False),
        ("http://m.bad.test//news/today", 15, False),
        ("http://bad.test/newsletter", 15, True),
        ("http://bad.test/news/../shop", 15, True),
        ("http://bad.test/" + "%zz/" * 50_000, 15, True),
        ("ok.test/a%20b/c", 15, True),
        ("http://[::1]:80/", 15, True),
        ("mailto:bad.test", 15, False),
        ("http://bad.test", None, False),
        ("", 15, False),
        (None, 15, False),
    ]
    visits = [(n, url, fetched_at) for n, (url, fetched_at, _) in enumerate(cases)]
    result_df = classify_visits(
        spark, [*visits, visits[1], (None, *visits[1][1:])], changes
    )
    expected = [*enumerate(blocked for _, _, blocked in cases), (1, True), (None, True)]
    assert Counter(tuples(result_df.select("page_id", "blocked"))) == Counter(expected)
    assert "Python" not in get_physical_plan(
        result_df
    ) and "NestedLoop" not in get_physical_plan(result_df)


def test_filter_results_match_change_log_replay(spark):
    rng = random.Random(7)
    patterns = ["a.test", "a.test/x", "a.test/x/y", "w.a.test", "w.a.test/x"]

    def sample_day_offset() -> float:
        return 31 + rng.uniform(-1, 1) * rng.choice([0.05, 30, 3_000])

    changes = []
    for _ in range(400):
        listed_at, action = sample_day_offset(), rng.choice(url_filters.ACTIONS)
        expires_at = rng.choice([None, listed_at + rng.random()])
        changes.append(
            (rng.choice("pq"), rng.choice(patterns), action, listed_at, expires_at)
        )
    visits = [
        (n, f"{rng.choice(patterns)}/y", sample_day_offset()) for n in range(1_500)
    ]

    def replay_changes(url: str, as_of: float) -> tuple:
        latest = {
            c[:2]: c for c in sorted(changes, key=lambda c: c[3]) if c[3] <= as_of
        }
        active = [
            (patterns.index(pattern), pattern, action)
            for _, pattern, action, _, expires_at in latest.values()
            if action != "remove"
            and as_of < (expires_at or as_of + 1)
            and pattern in url
        ]
        return max(active, default=(0, None, None))[1:]

    result_df = classify_visits(spark, visits, changes).select(
        "page_id", "pattern", "action"
    )
    assert sorted_tuples(result_df) == [
        (n, *replay_changes(url, fetched_at)) for n, url, fetched_at in visits
    ]


@pytest.mark.parametrize("visits", [[], [(1, "http://a.test/", 1)]])
def test_empty_lists_block_nothing(spark, visits):
    result_df = classify_visits(spark, visits, []).select("host", "blocked")
    assert tuples(result_df) == [("a.test", False)] * len(visits)
