"""Tests of URL filtering against a brute-force check of every rule on every URL."""

import re
from collections import Counter
from hashlib import sha256
from itertools import count, product

import pyarrow as pa

from tests.compare import assert_same_rows
from tests.llm.corpus import to_multiset, run_sql, arrow_to_df
from tickbook.llm import queries, queries_sql
from tickbook.llm.urls import PREFIX_BYTES, apply_url_rules, create_rule_table

RULES = [
    *queries.URL_RULES,
    ("block", "Example.ORG", ""),
    ("allow", "example.org", "/op"),
    ("allow", "a.example.net", "/"),
    ("block", "example.net", "/x/"),
    ("allow", "net", "/es/"),
]
HOSTS = [
    "com",
    "WWW.Example.com",
    "a.www.example.com",
    "badexample.com",
    "example.com:80",
    "",
]
HOSTS += [
    "a.example.net",
    "example.org",
    "\xc9.NET",
    "net.",
    "a." * 500 + "net",
    "u@example.com",
]
PATHS = [
    "",
    "/",
    "/en",
    "/en/",
    "/EN/",
    "/en/a?b#c",
    "?/en/",
    "#/en/",
    "/es/\n",
    "/open",
    "/x/",
]
PATHS += ["/fr" + "/a" * 5000, "/to/http://example.com/en/"]


def pages(urls):
    conflicting_columns = {
        name: pa.array([name] * len(urls), "string")
        for name in ("page", "host", "digest")
    }
    return arrow_to_df(
        pa.table({"url": pa.array(urls, "string"), **conflicting_columns})
    )


def brute_force(url: str | None) -> tuple:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        (len(suffix + prefix), verdict, suffix.lower() + prefix)
        for verdict, suffix, prefix in RULES
        if f".{host}".endswith(f".{suffix.lower()}") and path.startswith(prefix)
    ]
    _, verdict, rule = max(matching_rules, default=(0, "allow", None))
    return url, host, path, rule, verdict, "page"


def test_edge_case_urls_match_brute_force(spark, either_join):
    urls = [f"https://{host}{path}" for host, path in product(HOSTS, PATHS)]
    urls += [None, None, "", "example.com/en/", "://", urls[20]]
    invalid_rules = [
        ("block", None, "/"),
        ("block", "", ""),
        (None, "com", "/en"),
        ("block", "co", "m/"),
    ]
    verdicts_df = apply_url_rules(
        pages(urls), create_rule_table(spark, RULES + invalid_rules)
    )
    actual = to_multiset(verdicts_df, "url", "host", "path", "rule", "verdict", "page")
    assert actual == Counter(map(brute_force, urls))


def test_hash_prefix_collision_does_not_match_rule(spark):
    hosts_by_hash_prefix = {}
    for number in count():
        host = f"h{number}.test"
        colliding_host = hosts_by_hash_prefix.setdefault(
            sha256(f"{host}/".encode()).digest()[:PREFIX_BYTES], host
        )
        if colliding_host != host:
            break
    rules_df = create_rule_table(spark, [("block", colliding_host, "/")])
    verdicts_df = apply_url_rules(
        pages([f"x://{host}/", f"x://{colliding_host}/"]), rules_df
    )
    assert to_multiset(verdicts_df, "host", "verdict") == {
        (host, "allow"): 1,
        (colliding_host, "block"): 1,
    }


def test_handles_empty_pages_or_rules(spark):
    assert apply_url_rules(pages([]), create_rule_table(spark, RULES)).count() == 0
    verdicts_df = apply_url_rules(
        pages(["http://a.com/"]), create_rule_table(spark, []), default="block"
    )
    assert to_multiset(verdicts_df, "rule", "verdict") == {(None, "block"): 1}


def test_url_verdicts_match_reference_sql(spark, sample_dir):
    pages_table = queries.read_table(spark, sample_dir, "pages").toArrow()
    expected = run_sql(queries_sql.URL_VERDICTS, pages=pages_table)
    assert set(expected["verdict"].to_pylist()) == {"allow", "block"}
    assert_same_rows(queries.url_verdicts(spark, sample_dir), expected)
