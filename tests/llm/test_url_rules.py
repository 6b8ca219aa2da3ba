"""Mined URL rules match a brute-force search, and listed rules take precedence over them."""

import random
from collections import Counter, defaultdict
from itertools import combinations, compress

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, sort_array

from pingrid.llm import queries, url_rules
from pingrid.llm.queries_sql import LISTED_URL_VERDICTS
from pingrid.llm.url_rules import ListedRule, MinedRule, MiningConfig
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import make_df

LABELLED_SCHEMA = pa.schema({"url": pa.string(), "blocked": pa.bool_()})
PAGES_SCHEMA = pa.schema({"page_id": pa.int64(), "url": pa.string()})


def generate_labelled_urls(seed, count):
    """Yield (url, blocked) rows, blocked by one token or by a token pair, with 2% label noise."""
    rng = random.Random(seed)
    for _ in range(count):
        host = rng.choice(["news", "shop", "free", "wiki", "casino", "blog"])
        path = rng.sample(["pills", "books", "maps", "help", "cars"], 2)
        blocked = host == "casino" or (host == "free" and "pills" in path)
        url = f"https://{host}.example.{rng.choice(['com', 'org'])}/{'/'.join(path)}"
        yield url, blocked != (rng.random() < 0.02)


def extract_rule_items(rows):
    """Group tokens into the items that rules are built from.

    A token that meets the confidence threshold alone is its own item. Other tokens are grouped
    by the set of blocked URLs that contain them.
    """
    items = defaultdict(set)
    for token in {token for tokens, _ in rows for token in tokens}:
        labels = {n: label for n, (tokens, label) in enumerate(rows) if token in tokens}
        is_confident = sum(labels.values()) / len(labels) >= 0.9
        items[token if is_confident else tuple(compress(labels, labels.values()))].add(
            token
        )
    return list(map(frozenset, items.values()))


def brute_force_rules(labelled_df, least):
    """Return the minimal high-confidence rules whose support count is `least` or more.

    Counts every itemset using a contingency table with one axis per item.
    """
    rows = collect_rows(
        labelled_df.dropna().select(url_rules.url_tokens(col("url")), "blocked")
    )
    items = extract_rule_items(rows)
    total_counts, blocked_counts = np.zeros((2,) * (1 + len(items)), int)
    for tokens, label in rows:
        cell = tuple(int(item.issubset(tokens)) for item in items)
        total_counts[cell] += 1
        blocked_counts[cell] += label
    for axis in range(len(items)):
        total_counts, blocked_counts = (
            np.flip(np.flip(counts).cumsum(axis))
            for counts in (total_counts, blocked_counts)
        )
    confidence = blocked_counts / np.maximum(total_counts, 1)
    is_rule = subset_rule_counts = (blocked_counts >= least) & (confidence >= 0.9)
    is_rule.flat[0] = False
    for axis in range(len(items)):
        subset_rule_counts = subset_rule_counts.cumsum(axis)
    minimal_cells = map(tuple, np.argwhere(is_rule & (subset_rule_counts == 1)))
    return {
        MinedRule(
            frozenset().union(*compress(items, cell)),
            blocked_counts[cell],
            confidence[cell],
        )
        for cell in minimal_cells
    }


def make_url_and_near_misses(length):
    """Return a URL with `length` path words, followed by every variant that omits one word."""
    words = [f"w{n}" for n in range(length)]
    return [
        "http://a/" + "/".join(segments)
        for segments in (words, *combinations(words, length - 1))
    ]


def test_tokens_are_prefixed_with_url_component(spark):
    urls = [
        (1, "https://WWW.Win-big.example.com:81/En/x9.html?q=é+b#not"),
        (2, "plain"),
        (3, None),
    ]
    tokens_df = make_df(spark, PAGES_SCHEMA, urls).select(
        sort_array(url_rules.url_tokens(col("url")))
    )
    host_tokens = ["host:big", "host:example", "host:win", "host:www"]
    other_tokens = [
        "path:en",
        "path:html",
        "path:x9",
        "query:b",
        "query:q",
        "query:é",
        "tld:com",
    ]
    assert_same_rows(tokens_df, [(host_tokens + other_tokens,), ([],), ([],)])


def test_mined_rules_match_brute_force_and_classify_unseen_urls(spark):
    labelled_df = make_df(
        spark,
        LABELLED_SCHEMA,
        [*generate_labelled_urls(0, 1500), (None, True), ("http://a/", None)],
    )
    mined_rules = url_rules.mine_rules(
        labelled_df, MiningConfig(min_support=0, min_count=20)
    )
    assert set(mined_rules) == brute_force_rules(labelled_df, least=20)
    assert set(map(str, mined_rules)) == {"host:casino", "host:free path:pills"}

    classified_df = url_rules.classify_urls(
        make_df(spark, LABELLED_SCHEMA, generate_labelled_urls(1, 500)), mined_rules
    )
    assert classified_df.filter("blocked = (verdict = 'block')").count() >= 0.96 * 500
    assert (
        "Exchange hashpartitioning"
        not in classified_df._jdf.queryExecution().executedPlan().toString()
    )


def test_mining_finds_all_rules_in_long_urls(spark):
    rng, rows = random.Random(0), []
    for _ in range(600):
        word_ids = rng.sample(range(18), rng.randint(1, 16))
        blocked = {0, 1, 2} <= set(word_ids) or {3, 4} <= set(word_ids)
        rows.append(("http://a/" + "/".join(f"w{n}" for n in word_ids), blocked))
    labelled_df = make_df(spark, LABELLED_SCHEMA, rows)
    mined_rules = url_rules.mine_rules(labelled_df, MiningConfig(min_count=20))
    assert set(mined_rules) == brute_force_rules(labelled_df, least=20)
    assert {"path:w0 path:w1 path:w2", "path:w3 path:w4"} <= set(map(str, mined_rules))


@pytest.mark.parametrize("length", [4, 12, 30, 200])
def test_rule_length_is_not_capped(spark, length):
    full_url, *near_misses = make_url_and_near_misses(length)
    labelled_df = make_df(
        spark,
        LABELLED_SCHEMA,
        [(url, url == full_url) for url in (*[full_url] * 5, *near_misses)],
    )
    mined_rules = url_rules.mine_rules(labelled_df)
    tokens = frozenset({"host:a", *(f"path:w{n}" for n in range(length))})
    assert mined_rules == [MinedRule(tokens, 5, 1.0)]
    classified_df = url_rules.classify_urls(labelled_df, mined_rules)
    assert classified_df.filter("blocked != (verdict = 'block')").count() == 0


def test_prunes_itemsets_that_cannot_reach_min_confidence(spark):
    full_url, *near_misses = make_url_and_near_misses(40)
    rows = [(full_url, True), (full_url, False)] * 10 + [
        (url, False) for url in near_misses
    ]
    assert url_rules.mine_rules(make_df(spark, LABELLED_SCHEMA, rows)) == []


def test_hot_url_with_many_tokens_does_not_cause_combinatorial_explosion(spark):
    words = [f"w{n}" for n in range(300)]
    hot_url = "http://spam.example/" + "/".join(words)
    rows = [(hot_url, True)] * 200 + [("http://a.example/", False)] * 400
    mined_rules = url_rules.mine_rules(make_df(spark, LABELLED_SCHEMA, rows))
    assert set(map(str, mined_rules)) == {
        "host:spam",
        *(f"path:{word}" for word in words),
    }
    assert (
        url_rules.mine_rules(
            make_df(spark, LABELLED_SCHEMA, rows + [(hot_url, False)] * 200)
        )
        == []
    )


def test_longest_listed_rule_takes_precedence_and_malformed_urls_are_allowed(spark):
    www_host = "www.example.com"
    long_path = "/" + "a/" * 200_000 + "spam"
    cases = {
        "http://WWW.Example.COM/en/spam?x#y": (
            www_host,
            "/en/spam",
            f"{www_host}/en/",
            "allow",
        ),
        "http://awww.example.com/en/": (
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "ftp://net/es/x": ("net", "/es/x", "net/es/", "block"),
        "http://a.com?next=http://b.net/es/": ("a.com", "", None, "allow"),
        "http://É.com:80/spam": ("É.com:80", "/spam", None, "block"),
        f"http://a.org{long_path}": ("a.org", long_path, None, "block"),
        "a.net/es/spam": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = make_df(spark, PAGES_SCHEMA, [(None, url) for url in cases] * 2)
    pages_df = pages_df.selectExpr("*", "1 AS host", "2 AS verdict", "3 AS fields")
    mined_rules = [MinedRule(frozenset({"path:spam"}), 9, 1.0)]
    classified_df = url_rules.classify_urls(pages_df, mined_rules, queries.URL_LIST)
    expected = [(url, *outcome, 3) for url, outcome in cases.items()] * 2
    assert_same_rows(
        classified_df["url", "host", "path", "rule", "verdict", "fields"], expected
    )


def test_first_listed_rule_takes_precedence_on_equal_length(spark):
    pages_df = make_df(spark, PAGES_SCHEMA, [(1, "http://a.com/ab")])
    listed_rules = [
        ListedRule("allow", "a.com", "/"),
        ListedRule("block", "com", "/ab"),
    ]
    for rules in (listed_rules, listed_rules[::-1]):
        assert (
            url_rules.apply_listed_rules(pages_df, rules).first().verdict
            == rules[0].verdict
        )


def test_large_rule_set_is_evaluated_in_jvm_and_matches_linear_scan(spark, capsys):
    rng = random.Random(5)
    vocabulary = [f"{stem}{n}" for stem in "wé語" for n in range(100)]
    token_sets = (rng.sample(vocabulary, rng.randint(2, 3)) for _ in range(3000))
    mined_rules = [
        MinedRule(frozenset(f"path:{word}" for word in words), 9, 1.0)
        for words in token_sets
    ]
    paths = [rng.sample(vocabulary, rng.randint(0, 15)) for _ in range(400)]
    expected = [(None, None)]
    for path in paths:
        path_tokens = {f"path:{word}" for word in path}
        first_match = next(
            (str(rule) for rule in mined_rules if rule.tokens <= path_tokens), None
        )
        expected.append((f"https://example.org/{'/'.join(path)}", first_match))
    assert 100 < sum(first_match is None for _, first_match in expected) < 300

    pages_df = make_df(
        spark, pa.schema({"url": pa.string()}), [row[:1] for row in expected]
    )
    classified_df = url_rules.classify_urls(
        pages_df.repartition(2), mined_rules
    ).select("url", "mined_rule")
    assert_same_rows(classified_df, expected)
    classified_df.explain()
    plan = capsys.readouterr().out
    assert "EvalPython" not in plan and "from_json" not in plan


def test_empty_tables(spark):
    assert url_rules.mine_rules(make_df(spark, LABELLED_SCHEMA, [])) == []
    assert url_rules.classify_urls(make_df(spark, PAGES_SCHEMA, []), []).collect() == []


def test_url_verdicts_match_reference_sql_for_listed_rules(spark, sample_dir):
    conn = duckdb.connect()
    conn.read_parquet(f"{sample_dir}/pages.parquet").create_view("pages")
    classified_df = queries.url_verdicts(spark, sample_dir)
    listed_df = classified_df.selectExpr(
        "page_id", "host", "path", "rule", "IF(rule IS NULL, NULL, verdict)"
    )
    assert_same_rows(listed_df, conn.sql(LISTED_URL_VERDICTS).fetchall())


def test_url_verdicts_block_unlisted_url_iff_it_contains_a_confident_itemset(
    spark, sample_dir
):
    data_dir = sample_dir.replace("sf0.001", "sf0.1")
    tokens_col = url_rules.url_tokens(col("url"))
    rows = collect_rows(
        queries.labelled_urls(spark, data_dir).dropna().select(tokens_col, "blocked")
    )
    min_support_count = MiningConfig().least_support(sum(label for _, label in rows))
    token_support = Counter(
        token for tokens, label in rows if label for token in tokens
    )
    frequent_items = [
        item
        for item in extract_rule_items(rows)
        if token_support[min(item)] >= min_support_count
    ]

    def enumerate_itemsets(tokens):
        url_items = [item for item in frequent_items if item.issubset(tokens)]
        return [
            itemset
            for size in range(len(url_items))
            for itemset in combinations(url_items, size + 1)
        ]

    total_counts = Counter(
        itemset for tokens, _ in rows for itemset in enumerate_itemsets(tokens)
    )
    blocked_counts = Counter(
        itemset
        for tokens, label in rows
        if label
        for itemset in enumerate_itemsets(tokens)
    )
    confident_itemsets = {
        itemset
        for itemset, count in blocked_counts.items()
        if count >= min_support_count and count / total_counts[itemset] >= 0.9
    }
    unlisted_df = queries.url_verdicts(spark, data_dir).filter("rule IS NULL")
    pages_df = unlisted_df.join(queries.read_table(spark, data_dir, "pages"), "page_id")
    verdicts = collect_rows(pages_df.select(tokens_col, "verdict"))
    assert {verdict for _, verdict in verdicts} == {"allow", "block"}
    assert all(
        confident_itemsets.isdisjoint(enumerate_itemsets(tokens))
        == (verdict == "allow")
        for tokens, verdict in verdicts
    )
