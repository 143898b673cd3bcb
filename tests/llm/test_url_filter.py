import random
from datetime import timedelta
from urllib.parse import urlsplit

from tests.llm.corpus import sort_by_id
from tests.support import assert_same_rows, create_df, utc
from tillhouse.llm.url_filter import filter_urls, validity_intervals

URL_RULE_SCHEMA = "list_name string, pattern string, action string, effective_at timestamp, expires_at timestamp"
CAPTURE_SCHEMA = "page_id long, url string, fetched_at timestamp"
FAR_FUTURE = utc(9999, 1, 1)


def day(offset):
    return None if offset is None else utc(2024, 1, 1) + timedelta(days=offset)


def reference_matching_rule(url, as_of, rules):
    """Replay the rule log up to `as_of` and return the highest-priority match's list name, pattern, action and start time."""
    parsed_url = urlsplit(url)
    action_priority = {"allow": 1, "block": 2}
    rule_log = sorted(
        rules,
        key=lambda rule: (
            rule[3],
            action_priority.get(rule[2], 0),
            rule[4] or FAR_FUTURE,
        ),
    )
    matches = []
    for list_name, pattern, action, start, end in {
        rule[:2]: rule for rule in rule_log if rule[3] <= as_of
    }.values():
        domain, *path = pattern.split("/")
        matches_url = (
            f".{parsed_url.hostname}".endswith(f".{domain}")
            and parsed_url.path.split("/")[1 : len(path) + 1] == path
        )
        if matches_url and action in action_priority and as_of < (end or FAR_FUTURE):
            matches.append(
                (domain.count("."), len(path), action, list_name, pattern, start)
            )
    *_, action, list_name, pattern, start = max(matches, default=[None] * 4)
    return list_name, pattern, action, start


def assert_matches_reference(actual, rules):
    for row in actual:
        expected = reference_matching_rule(row["url"], row["fetched_at"], rules)
        assert (
            row["list_name"],
            row["pattern"],
            row["action"],
            row["listed_since"],
        ) == expected
        assert row["blocked"] == (expected[2] == "block")


def test_filter_results_match_rule_log_replay(spark, as_if_large):
    rng = random.Random(15)
    patterns = ["hot.example"] * 6 + [
        "a.hot.example",
        "nothot.example",
        "hot.example/x",
        "hot.example/x/y",
        "example",
    ]

    def generate_rule():
        start = rng.randrange(100)
        action = rng.choice(["block", "allow", "remove", "remove"])
        return (
            rng.choice("pq"),
            rng.choice(patterns),
            action,
            day(start),
            rng.choice([None, day(start + 2)]),
        )

    rules = [generate_rule() for _ in range(300)]
    urls = [
        f"https://{rng.choice(patterns)}{rng.choice(['', '/', '/x', '/xy', '/y?z'])}"
        for _ in range(600)
    ]
    captures = [
        (page_id, url, day(rng.randrange(-5, 110))) for page_id, url in enumerate(urls)
    ]
    actual = sort_by_id(
        filter_urls(
            create_df(spark, captures, CAPTURE_SCHEMA),
            create_df(spark, rules, URL_RULE_SCHEMA),
        ),
        "page_id",
    )
    assert len(actual) == len(captures) and {row["action"] for row in actual} == {
        "block",
        "allow",
        None,
    }
    assert_matches_reference(actual, rules)


def test_converts_rule_log_to_validity_intervals(spark):
    rule_log = [
        ("http://WWW.A.example/", "block", 1, None),
        ("a.example", "remove", 3, None),
        ("a.example", "allow", 5, None),
        ("a.example", "block", 5, 7),
        ("a.example", "allow", 9, None),
        ("b.example", "block", 4, 4),
        ("b.example", "block", None, None),
        (None, "block", 1, None),
    ]
    rules_df = create_df(
        spark,
        [(None, *rule, day(start), day(end)) for *rule, start, end in rule_log * 2],
        URL_RULE_SCHEMA,
    )
    expected = [
        ("block", day(1), day(3)),
        ("block", day(5), day(7)),
        ("allow", day(9), None),
    ]
    assert_same_rows(
        validity_intervals(rules_df),
        [(None, "a.example", *interval) for interval in expected],
    )


def test_handles_edge_case_urls_and_timestamps(spark):
    rules = [
        (None, "bad.example", "block", day(1), None),
        ("old", "old.example", "block", day(0), day(5)),
    ]
    cases = [
        # The username and password are dummy values.
        (" HTTPS://user:word@Sub.Bad.Example.:8080/a?b#c", 1, True),
        ("bad.example:80", 2, True),
        ("http://bad.example", 0, False),
        ("http://bad.example@good.example/bad.example", 2, False),
        ("http://bad.example", None, True),
        ("http://old.example", None, False),
        ("http://[::1]/", 2, False),
        ("///", 2, False),
        ("", 2, False),
        (None, 2, False),
    ]
    captures_df = create_df(
        spark,
        [(page_id, url, day(offset)) for page_id, (url, offset, _) in enumerate(cases)],
        CAPTURE_SCHEMA,
    )
    actual = sort_by_id(
        filter_urls(captures_df, create_df(spark, rules, URL_RULE_SCHEMA)), "page_id"
    )
    assert [row["blocked"] for row in actual] == [blocked for *_, blocked in cases]
    assert not any(
        row["blocked"]
        for row in sort_by_id(
            filter_urls(captures_df, create_df(spark, [], URL_RULE_SCHEMA)), "page_id"
        )
    )
