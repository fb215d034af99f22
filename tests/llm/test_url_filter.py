"""Check URL rule mining and matching against brute force, and listed rules against SQL."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import sql_result
from tests.support import row_multiset, index_by_first_column
from wardstar.llm.queries import url_verdicts
from wardstar.llm.statements import LISTED_URL_RULES
from wardstar.llm.url_filter import classify_urls, mine_url_rules

# Expected verdict for each URL, or None if no listed rule matches.
EDGE_CASE_URLS = {
    None: None,
    "": None,
    "example.com/en/": None,
    "http://example.com": None,
    "http://example.com?x=/en/": None,
    "http://example.com:80/en/": None,
    "http://intranet/es/": None,
    "HTTP://Blog.EXAMPLE.com/en/a#b": "block",
    "http://É.example.com/en/\n": "block",
    "://net/fr/?to=http://a.com/": "block",
    "http://notexample.com/en/": "allow",
    "http://example.com/EN/": "allow",
    "http://m.www.example.com/en/" + "long/" * 5000: "allow",
}


def random_urls(seed, count):
    """Generate URLs with 2% label noise, blocking hosts with both `free` and `bets`, or `pills` paths."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        host = rng.sample(["free", "bets", "news", "shop", "wiki"], 2)
        path = rng.choice(["pills", "sport", "free", "about", "blog"])
        should_block = set(host) == {"free", "bets"} or path == "pills"
        verdict = "block" if should_block != (rng.random() < 0.02) else "allow"
        rows.append(
            (f"https://{'-'.join(host)}.test/{path}/{rng.randrange(999)}", verdict)
        )
    return rows


def tokens(url):
    host, path = re.sub(r"\d+", "0", url).removeprefix("https://").split("/", 1)
    parts = {"host": host, "path": path}
    return {
        f"{tag}:{word}"
        for tag, part in parts.items()
        for word in re.findall(r"\w+", part)
    }


def reference_rules(rows, min_count, max_tokens):
    itemset_counts, rule_counts = Counter(), Counter()
    for (url, verdict), count in Counter(rows).items():
        for itemset in (
            frozenset(c)
            for n in range(max_tokens)
            for c in combinations(tokens(url), n + 1)
        ):
            itemset_counts[itemset] += count
            rule_counts[itemset, verdict] += count
    confidences = {
        key: n / itemset_counts[key[0]]
        for key, n in rule_counts.items()
        if n >= min_count
    }

    def improves_on_subsets(itemset, verdict):
        subsets = (
            frozenset(c) for n in range(len(itemset)) for c in combinations(itemset, n)
        )
        return all(
            confidences.get((subset, verdict), 0) < confidences[itemset, verdict]
            for subset in subsets
        )

    selected = (
        key
        for key, confidence in confidences.items()
        if confidence >= 0.9 and improves_on_subsets(*key)
    )
    return {(*key, confidences[key], rule_counts[key]) for key in selected}


def mine_and_collect_rules(spark, rows, **options):
    rules_df = mine_url_rules(
        spark.createDataFrame(rows, "url string, verdict string"), **options
    )
    return rules_df, {
        (frozenset(rule.tokens), *rule[1:]) for rule in rules_df.collect()
    }


def test_rules_and_verdicts_match_brute_force_and_generalize_to_unseen_urls(spark):
    training = random_urls(1, 1000)
    held_out = random_urls(2, 300)
    rules_df, rules = mine_and_collect_rules(
        spark, [*training, (training[0][0], None)], min_support=0.01
    )
    assert rules == reference_rules(training, 10, 3)
    assert ({"host:free", "host:bets"}, "block") in [rule[:2] for rule in rules]

    def expected_verdict(url):
        matches = (
            (confidence, n, -len(s), verdict)
            for s, verdict, confidence, n in rules
            if s <= tokens(url)
        )
        return max(matches, default=["allow"])[-1]

    pages_df = spark.createDataFrame(
        enumerate(url for url, _ in held_out), "page_id long, url string"
    )
    predictions = index_by_first_column(classify_urls(pages_df, rules_df))
    assert [predictions[n].verdict for n in range(300)] == [
        expected_verdict(url) for url, _ in held_out
    ]
    assert (
        sum(
            predictions[n].verdict == verdict for n, (_, verdict) in enumerate(held_out)
        )
        > 0.95 * 300
    )


def test_frequent_url_with_forty_tokens_avoids_combinatorial_explosion(spark):
    long_url = "https://free.test/" + "/".join(
        a + b for a in "abcde" for b in "abcdefgh"
    )
    rows = random_urls(1, 200) + [(long_url, "block")] * 100
    assert mine_and_collect_rules(spark, rows, min_support=0.05, max_tokens=2)[
        1
    ] == reference_rules(rows, 15, 2)


@pytest.mark.parametrize("copies", [0, 4])
def test_handles_edge_case_urls_duplicates_and_empty_input(spark, tmp_path, copies):
    ids = pa.array([None, *range(1, len(EDGE_CASE_URLS))] * copies, pa.int64())
    urls = pa.array([*EDGE_CASE_URLS] * copies, pa.string())
    colliding_columns = dict.fromkeys(
        ("url", "host", "rule", "verdict", "tokens", "copies"), urls
    )
    pq.write_table(
        pa.table({"page_id": ids} | colliding_columns), tmp_path / "pages.parquet"
    )
    columns, expected = sql_result(tmp_path, "pages", LISTED_URL_RULES)
    actual = url_verdicts(spark, str(tmp_path)).select(*columns, "verdict").collect()
    assert row_multiset(row[:-1] for row in actual) == row_multiset(expected)
    for row in actual:
        assert (row.rule and row.verdict) == list(EDGE_CASE_URLS.values())[
            row.page_id or 0
        ]
        assert row.verdict in ("allow", "block")


def test_listed_rules_match_sql_on_shared_pages(spark, data_dir):
    columns, expected = sql_result(data_dir / "sf0.01", "pages", LISTED_URL_RULES)
    assert row_multiset(
        url_verdicts(spark, str(data_dir / "sf0.01")).select(columns)
    ) == row_multiset(expected)
