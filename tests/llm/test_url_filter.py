import itertools
import random
from collections import Counter

import pyarrow as pa
import pytest

from spokecast.llm.queries import URL_POLICY, url_verdicts
from spokecast.llm.url_filter import RuleMiner, classify_urls, label_by_host
from spokecast.sources.tables import create_small_dataframe
from tests.llm.corpora import collect_by_key, write_parquet_parts
from tests.support import get_physical_plan, values

LABEL_SCHEMA = "url string, unwanted boolean"


@pytest.fixture(scope="module")
def policy(spark):
    return create_small_dataframe(
        spark, URL_POLICY, "host string, path string, verdict string"
    )


@pytest.fixture(scope="module")
def mined(spark):
    """Rules mined from synthetic labels: host "casino" is unwanted, as is host "free" with path "pills"."""
    url_parts = itertools.product(
        ["casino", "free", "news", "shop"], ["pills", "maps", "tea"], range(30)
    )
    rows = [
        (
            f"http://{host}.test/{path}/{n}",
            host == "casino" or (host, path) == ("free", "pills"),
        )
        for host, path, n in url_parts
    ]
    rows += [("http://news.test/once", True)] * 200 + [
        (None, True),
        ("http://news.test/", None),
    ]
    return RuleMiner().mine(create_small_dataframe(spark, rows, LABEL_SCHEMA))


def test_mines_only_minimal_high_confidence_rules(mined):
    assert sorted(values(mined.select("tokens", "confidence"))) == [
        (["host:casino"], 1.0),
        (["host:free", "path:pills"], 1.0),
    ]


def test_policy_rules_take_precedence_over_mined_rules(spark, policy, mined):
    cases = {
        "http://A.Example.NET/en/x?q#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?a/b": ("example.net", "", None, "allow"),
        "http://planet/": ("planet", "/", None, "allow"),
        "x://É.example.com/de/://net/": (
            "É.example.com",
            "/de/://net/",
            "example.com/de/",
            "block",
        ),
        "http://casino.org/fr/": ("casino.org", "/fr/", "org/fr/", "allow"),
        "http://new-Casino.org/es/": ("new-casino.org", "/es/", None, "block"),
        "http://free.io/a/pills": ("free.io", "/a/pills", None, "block"),
        "http://pills.io/free": ("pills.io", "/free", None, "allow"),
        "http://" + "a." * 5000 + "net/": ("a." * 5000 + "net", "/", "net/", "block"),
        "casino.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(page_id, url, "other") for url in cases for page_id in (1, 1, None)]
    classified_df = classify_urls(
        create_small_dataframe(spark, rows, "page_id long, url string, host string"),
        policy,
        mined,
    )
    actual = values(classified_df.select("url", "host", "path", "rule", "verdict"))
    assert len(actual) == len(rows) and all(cases[row[0]] == row[1:] for row in actual)
    assert not any(
        operator in get_physical_plan(classified_df)
        for operator in ("Python", "InArrow", "NestedLoop")
    )


def test_long_shared_paths_do_not_cause_combinatorial_explosion(spark):
    path = "/".join(f"word{i}" for i in range(60))
    rows = [(f"http://a.test/{path}/{n}", True) for n in range(20)]
    rows += [(f"http://b.test/{n}", False) for n in range(20)]
    rules_df = RuleMiner().mine(create_small_dataframe(spark, rows, LABEL_SCHEMA))
    tokens = ["host:a", *(f"path:word{i}" for i in range(60))]
    actual = sorted(values(rules_df.select("tokens", "confidence")))
    assert actual == sorted(([token], 1.0) for token in tokens)


def test_rules_for_long_urls_match_brute_force(spark):
    rng = random.Random(0)
    rows = []
    match_counts = Counter()
    unwanted_counts = Counter()
    for n in range(120):
        words = set(rng.sample("abcdefghijkl", 9))
        words |= {f"{word}twin" for word in words & set("ab")}
        is_unwanted = words >= set("abc") or words >= set("defgh") or n < 12
        words |= {"own"} if n < 12 else set()
        rows.append((f"http://site.test/{'/'.join(sorted(words))}/{n}", is_unwanted))
        tokens = ["host:site", "host:test", *sorted(f"path:{word}" for word in words)]
        for size in range(1, len(tokens) + 1):
            match_counts.update(itertools.combinations(tokens, size))
            unwanted_counts.update(
                itertools.combinations(tokens, size) if is_unwanted else ()
            )
    expected = []
    for rule in sorted(unwanted_counts, key=len):
        confidence = unwanted_counts[rule] / match_counts[rule]
        meets_thresholds = unwanted_counts[rule] >= 10 and confidence >= 0.8
        if meets_thresholds and not any(
            set(existing_rule) <= set(rule) for existing_rule, *_ in expected
        ):
            expected.append((list(rule), confidence, unwanted_counts[rule] / len(rows)))
    rules_df = RuleMiner().mine(create_small_dataframe(spark, rows, LABEL_SCHEMA))
    assert sorted(values(rules_df.select("tokens", "confidence", "support"))) == sorted(
        expected
    )
    assert {1, 3, 5} <= {len(rule) for rule, *_ in expected}


def test_mines_separate_rules_for_tokens_that_always_cooccur(spark):
    left, right = ([f"{side}{i}" for i in range(30)] for side in ("left", "right"))
    rows = [
        (f"http://a.test/{'/'.join(words)}/{n}", words == left + right)
        for words in (left, right, left + right)
        for n in range(20)
    ]
    rules_df = RuleMiner().mine(create_small_dataframe(spark, rows, LABEL_SCHEMA))
    expected = [([f"path:{a}", f"path:{b}"], 1.0) for a in left for b in right]
    assert sorted(values(rules_df.select("tokens", "confidence"))) == sorted(expected)


def test_mines_rule_for_small_site_in_large_crawl(spark):
    host_expr = (
        "CASE WHEN id < 10 THEN 'small' WHEN id < 15000 THEN 'large' ELSE 'news' END"
    )
    labelled_df = spark.range(30_000).selectExpr(
        f"concat('http://', {host_expr}, '.test/', id) AS url", "id < 15000 AS unwanted"
    )
    rules_df = RuleMiner().mine(labelled_df)
    assert sorted(values(rules_df.select("tokens"))) == [
        (["host:large"],),
        (["host:small"],),
    ]


def test_empty_input_returns_no_rows(spark, policy):
    rules_df = RuleMiner().mine(create_small_dataframe(spark, [], LABEL_SCHEMA))
    pages_df = create_small_dataframe(spark, [], "page_id long, url string")
    assert rules_df.count() == classify_urls(pages_df, policy, rules_df).count() == 0


def test_label_by_host_matches_only_whole_words_in_host(spark):
    cases = {
        "http://Big-CASINO.test/": True,
        "http://roads.test/": False,
        "http://news.test/casino?q=poker": False,
        "casino": False,
        None: False,
    }
    pages_df = create_small_dataframe(
        spark, [(url, "other") for url in cases], "url string, unwanted string"
    )
    assert dict(values(label_by_host(pages_df))) == cases
    assert not any(dict(values(label_by_host(pages_df, []))).values())


def test_report_blocks_unflagged_host_matching_mined_rule(spark, tmp_path):
    # Synthetic sites. "claim" and "bonus" predict an unwanted URL only when they occur together.
    urls = ["http://harmless.test/claim/bonus"]
    for prefix in ("poker.test/claim/bonus", "bank.test/claim", "jobs.test/bonus"):
        urls += [f"http://{prefix}/{n}" for n in range(20)]
    write_parquet_parts(
        pa.table({"page_id": range(len(urls)), "url": urls}), tmp_path / "pages.parquet"
    )
    actual = collect_by_key(url_verdicts(spark, str(tmp_path)), "page_id")
    assert {
        page_id for page_id, row in actual.items() if row["verdict"] == "block"
    } == set(range(21))
    assert actual[0]["mined_rule"] == "path:bonus path:claim"


def test_report_applies_policy_to_every_page(spark, plain):
    actual = collect_by_key(url_verdicts(spark, plain.path), "page_id")
    assert set(actual) == set(plain["pages"].page_id)
    for row in actual.values():
        matching_rules = [
            (host + path, verdict)
            for host, path, verdict in URL_POLICY
            if f".{row['host']}".endswith(f".{host}") and row["path"].startswith(path)
        ]
        longest_match = max(
            matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")
        )
        assert (row["rule"], row["verdict"]) == longest_match
