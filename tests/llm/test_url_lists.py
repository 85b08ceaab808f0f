"""Tests for time-versioned URL lists against a pure-Python reference implementation. All hosts are synthetic."""

import random
from datetime import datetime, timedelta

import pytest

from tests.llm.support import CONFLICTING_COLUMNS, documents
from tests.support import collect_dicts, create_df, sort_nulls_first, collect_tuples
from tillhouse.llm.url_lists import ACTIONS, apply_url_lists, build_validity_intervals

ENTRIES_SCHEMA = "list_name string, entry string, action string, listed_at timestamp, expires_at timestamp"
CAPTURES_SCHEMA = "page_id bigint, url string, fetched_at timestamp"


def day(offset):
    return datetime(2024, 1, 1) + timedelta(days=offset)


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("l", "A.example", "block", day(1), None),
        ("l", "a.example", "block", day(1), day(2)),
        ("l", "http://a.example/", "remove", day(3), None),
        ("l", "a.example", "remove", day(5), None),
        ("l", "a.example", " Allow", day(5), day(7)),
        ("l", "a.example", "block", day(9), None),
        (None, "a.example/x/", "block", day(2), None),
        ("l", "b.example", "block", day(2), day(2)),
        *[
            ("l", None, "block", day(1), None),
            ("l", "c", "ban", day(1), None),
            ("l", "c", None, day(1), None),
        ],
        ("l", "c", "block", None, None),
    ]
    assert collect_tuples(
        build_validity_intervals(create_df(spark, ENTRIES_SCHEMA, entries))
    ) == [
        (None, "a.example/x", "block", day(2), None),
        ("l", "a.example", "allow", day(5), day(7)),
        ("l", "a.example", "block", day(1), day(3)),
        ("l", "a.example", "block", day(9), None),
    ]


@pytest.mark.usefixtures("like_a_cluster")
def test_verdicts_match_reference_as_of_fetch_time(spark):
    rng = random.Random(12)
    hosts = ["example", "a.example", "b.a.example", "ba.example"]
    paths = ["", "/x", "/x/y", "/xy"]
    targets = [host + path for host in hosts for path in paths]
    entries = [
        (
            rng.choice("lm"),
            rng.choice(targets),
            rng.choice(ACTIONS),
            day(offset),
            day(offset + rng.randrange(25)),
        )
        for offset in rng.choices(range(100), k=200)
    ]
    sorted_entries = sorted(
        entries, key=lambda row: (row[3], ACTIONS.index(row[2]), row[4])
    )
    crawled_hosts = [*hosts, "c.b.a.example", *["a.example"] * 3]
    urls = [
        (rng.choice(crawled_hosts), rng.choice([*paths, "/x/y/z"])) for _ in range(900)
    ]
    fetch_times = [day(rng.randrange(-2, 130)) for _ in urls]

    def get_expected_verdict(host, path, ts):
        active_rules = []
        for _, entry, action, _, expires_at in {
            row[:2]: row for row in sorted_entries if row[3] <= ts
        }.values():
            listed_host, slash, listed_path = entry.partition("/")
            is_match = f".{host}".endswith(f".{listed_host}") and f"{path}/".startswith(
                f"{slash}{listed_path}/"
            )
            if is_match and action != "remove" and ts < expires_at:
                active_rules.append((len(listed_host), len(listed_path), action))
        return max(active_rules)[2] if active_rules else "unlisted"

    captures = [
        (page_id, "https://" + "".join(url), ts)
        for page_id, (url, ts) in enumerate(zip(urls, fetch_times))
    ]
    result_df = apply_url_lists(
        documents(spark, captures, CAPTURES_SCHEMA),
        create_df(spark, ENTRIES_SCHEMA, entries),
    )
    expected = [get_expected_verdict(*url, ts) for url, ts in zip(urls, fetch_times)]
    assert (
        collect_tuples(result_df, "page_id", "verdict") == list(enumerate(expected))
        and len(set(expected)) == 3
    )


def test_normalizes_urls_and_handles_edge_cases(spark):
    blocked_urls = [
        "HTTP://me:pw@WWW.Bad.Example.:8080/Ads?x#y",
        "bad.example/ok/../%61ds/./z",
    ]
    blocked_urls += [" //bad.example//ads ", "[::1]/"]
    unlisted_urls = [
        "http://bad.example@ok.example/ads",
        "http://ok.example/?u=bad.example/ads",
    ]
    unlisted_urls += ["bad.example/%zz", "", "? ", None]
    rows = (
        [(1, url, day(1)) for url in blocked_urls * 2]
        + [(None, url, day(1)) for url in unlisted_urls]
        + [(2, blocked_urls[0], None)]
    )
    entries_df = create_df(
        spark,
        ENTRIES_SCHEMA,
        [
            (None, entry, "block", day(1), None)
            for entry in ("bad.example/ads", "[::1]")
        ],
    )
    captures_df = documents(spark, rows, CAPTURES_SCHEMA)
    result = collect_dicts(apply_url_lists(captures_df, entries_df))
    assert sort_nulls_first(
        (row["page_id"], row["url"], row["kept"]) for row in result
    ) == sort_nulls_first((page_id, url, page_id != 1) for page_id, url, _ in rows)
    assert all(
        row[name] == "mine"
        for row in result
        for name in CONFLICTING_COLUMNS
        if name != "target"
    )
    assert collect_tuples(
        apply_url_lists(captures_df, entries_df.limit(0)).select("verdict").distinct()
    ) == [("unlisted",)]
    assert apply_url_lists(captures_df.limit(0), entries_df).isEmpty()
