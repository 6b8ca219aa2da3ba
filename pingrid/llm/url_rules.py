"""URL classification using host and path lists and association rules mined from labelled URLs.

FP-growth finds the token itemsets that are frequent among blocked URLs. These are then counted
across all labelled URLs, and those that predict blocking with enough confidence become rules.
An inverted index from tokens to rules limits each URL to a few candidate rules.

Tokens that always co-occur in blocked URLs are merged into one item, since the labels give no
reason to block a URL that has only some of them. This also prevents a long, duplicated URL from
producing exponentially many itemsets.
"""

import json
import string
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil
from zlib import crc32

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_min,
    array_position,
    coalesce,
    col,
    concat,
    expr,
    flatten,
    forall,
    from_json,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from pingrid.execution import stage, staging_scope
from pingrid.frames import aggregate_by
from pingrid.llm.batches import with_struct_fields
from pingrid.operators.skew import salted_join

ALLOW, BLOCK = "allow", "block"

# Captures the host, path and query after the first "://".
_URL_PARTS_PATTERN = r"://([^/?#]*+)([^?#]*+)([^#]*+)"
_TOKEN_PATTERN = r"[\p{L}\p{N}]++"

_POSTING_TYPE = "struct<number: int, tokens: array<string>>"
_COUNT_AGGREGATES = {"hits": "count_if(blocked)", "urls": "count(*)"}

# Two tokens have the same fingerprint if they occur in exactly the same blocked URLs.
_BLOCKED_URLS_FINGERPRINT = (
    "sum(CAST(xxhash64(tokens) AS decimal(20))) FILTER (WHERE blocked)"
)


def _extract_url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS_PATTERN, group), lit(""))


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, ASCII-lowercased."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def url_tokens(url: Column) -> Column:
    """Return a URL's distinct tokens prefixed by component, e.g. ``tld:com`` and ``path:login``."""

    def extract_tokens(
        prefix: str, group: int, pattern: str = _TOKEN_PATTERN
    ) -> Column:
        words = regexp_extract_all(
            lower(_extract_url_part(url, group)), lit(pattern), 0
        )
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    tld_tokens = extract_tokens("tld", 1, r"(?<=\.)\p{L}++(?=\.?(:\d*+)?\z)")
    host_tokens = extract_tokens(
        "host",
        1,
        rf"(?<![\p{{L}}\p{{N}}]){_TOKEN_PATTERN}(?=[^.]*+\.[^.:])|^{_TOKEN_PATTERN}",
    )
    return array_distinct(
        concat(
            tld_tokens,
            host_tokens,
            extract_tokens("path", 2),
            extract_tokens("query", 3),
        )
    )


@dataclass(frozen=True)
class ListedRule:
    """An allow or block rule for URLs on a host or its subdomains with the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class MinedRule:
    """An association rule that blocks URLs containing all of its ``tokens``.

    ``support`` is the number of matching URLs labelled as blocked, and ``confidence`` is their
    fraction of all matching URLs.
    """

    tokens: frozenset[str]
    support: int
    confidence: float

    def __str__(self) -> str:
        return " ".join(sorted(self.tokens))


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds that an itemset must meet to become a rule.

    A rule can have any number of tokens. It must match at least a ``min_support`` fraction of the
    blocked URLs and at least ``min_count`` of them, and at least a ``min_confidence`` fraction of
    the URLs it matches must be blocked.
    """

    min_support: float = 0.005
    min_count: int = 5
    min_confidence: float = 0.9

    def least_support(self, blocked_count: int) -> int:
        """Return the minimum number of blocked URLs a rule must match, out of ``blocked_count``."""
        return max(self.min_count, ceil(self.min_support * blocked_count), 1)


class RuleIndex:
    """An inverted index of token sets, each indexed under its least frequent token."""

    def __init__(self, token_sets: Sequence[frozenset[str]]) -> None:
        token_counts = Counter(token for tokens in token_sets for token in tokens)
        self._postings: dict[str, list[tuple[int, frozenset[str]]]] = defaultdict(list)
        for set_id, tokens in enumerate(token_sets):
            self._postings[min(tokens, key=token_counts.get)].append((set_id, tokens))

    def matches(self, query_tokens: frozenset[str]) -> list[int]:
        """Return the indices of the token sets that are subsets of ``query_tokens``."""
        candidates = (
            posting
            for token in query_tokens
            for posting in self._postings.get(token, ())
        )
        return [set_id for set_id, tokens in candidates if tokens <= query_tokens]

    def first_match(self, query_tokens: Column) -> Column:
        """Return the sorted tokens of the first set contained in the ``query_tokens`` array, or null.

        Map lookups in Spark are linear scans, so the postings are embedded in the plan as an array
        of hash buckets indexed by each token's CRC-32.
        """
        buckets = [[] for _ in range(2 * len(self._postings) + 1)]
        for token, postings in self._postings.items():
            entries = (
                {"number": set_id, "tokens": sorted(tokens)}
                for set_id, tokens in postings
            )
            buckets[crc32(token.encode()) % len(buckets)].extend(entries)
        hash_table = from_json(
            lit(json.dumps(buckets)), f"array<array<{_POSTING_TYPE}>>"
        )
        candidates = transform(
            query_tokens,
            lambda token: hash_table[(F.crc32(token) % len(buckets)).cast("int")],
        )
        matched = F.filter(
            flatten(candidates),
            lambda entry: forall(
                entry["tokens"], lambda token: array_contains(query_tokens, token)
            ),
        )
        return array_min(matched)["tokens"]


def _find_confident_itemsets(
    baskets: DataFrame, blocked_count: int, config: MiningConfig
) -> DataFrame:
    """Return ``items``, ``hits`` and ``urls`` for the frequent itemsets meeting ``min_confidence``.

    Item IDs are assigned in ascending order of frequency among allowed URLs, and an itemset's first
    item is its join key. It is therefore only compared with the allowed baskets that contain its
    rarest item.
    """
    min_support = (config.least_support(blocked_count) - 0.5) / blocked_count
    itemsets = (
        FPGrowth(minSupport=min_support).fit(baskets.filter("blocked")).freqItemsets
    )
    frequent_itemsets, _ = stage(
        itemsets.selectExpr("sort_array(items) AS items", "freq AS hits")
    )

    allowed_baskets = aggregate_by(
        baskets.filter("NOT blocked"), ["items"], {"alike": "count(*)"}
    )
    postings = frequent_itemsets.selectExpr("items", "items[0] AS item")
    basket_items = allowed_baskets.selectExpr(
        "items AS basket", "alike", "explode(items) AS item"
    )
    candidates = salted_join(basket_items, postings, ["item"], "inner")
    matched = candidates.filter("size(array_except(items, basket)) = 0")
    return (
        frequent_itemsets.join(
            aggregate_by(matched, ["items"], {"misses": "sum(alike)"}), "items", "left"
        )
        .selectExpr("items", "hits", "hits + coalesce(misses, 0) AS urls")
        .filter(expr("hits / urls") >= config.min_confidence)
    )


def _mine_minimal_rules(
    tokenized: DataFrame,
    items: Sequence[Sequence[str]],
    blocked_count: int,
    config: MiningConfig,
) -> list[MinedRule]:
    """Mine confident itemsets as rules, excluding any that stay confident with one item removed."""
    item_tokens = from_json(lit(json.dumps(items)), "array<array<string>>")
    first_tokens = split(lit(" ".join(item[0] for item in items)), " ")
    candidate_ids = transform(
        array_intersect(first_tokens, "tokens"),
        lambda token: array_position(first_tokens, token) - 1,
    )
    matched_ids = F.filter(
        candidate_ids,
        lambda item_id: size(array_except(item_tokens[item_id], "tokens")) == 0,
    )
    baskets, _ = stage(
        tokenized.select(matched_ids.cast("array<int>").alias("items"), "blocked")
    )

    confident_itemsets, _ = stage(
        _find_confident_itemsets(baskets, blocked_count, config)
    )
    subsets_sql = "transform(items, item -> array_remove(items, item))"
    subsets = confident_itemsets.selectExpr("items", f"explode({subsets_sql}) AS part")
    redundant_itemsets = subsets.join(
        confident_itemsets.selectExpr("items AS part"), "part", "semi"
    )
    return [
        MinedRule(
            frozenset(token for item_id in item_ids for token in items[item_id]),
            hits,
            hits / url_count,
        )
        for item_ids, hits, url_count in confident_itemsets.join(
            redundant_itemsets, "items", "anti"
        ).collect()
    ]


def _prune_redundant_rules(rules: Sequence[MinedRule]) -> list[MinedRule]:
    """Drop rules subsumed by a shorter rule and sort the rest by descending confidence."""
    index = RuleIndex([rule.tokens for rule in rules])
    minimal_rules = (rule for rule in rules if len(index.matches(rule.tokens)) == 1)
    return sorted(
        minimal_rules, key=lambda rule: (-rule.confidence, -rule.support, str(rule))
    )


def mine_rules(
    labelled: DataFrame,
    config: MiningConfig = MiningConfig(),
    url_col: str = "url",
    blocked_col: str = "blocked",
) -> list[MinedRule]:
    """Mine blocking rules from all labelled URLs, sorted by descending confidence.

    Every token of every row is counted, including duplicate rows, unless the URL or label is null.
    Only rules subsumed by a shorter rule are omitted. If no URLs are blocked, there are no rules.
    Itemsets are counted and pruned on the executors; only frequent tokens and rules are collected.
    """
    examples = labelled.select(
        col(url_col).alias("url"), col(blocked_col).cast("boolean").alias("blocked")
    )
    with staging_scope():
        tokenized = examples.dropna().select(
            url_tokens(col("url")).alias("tokens"), "blocked"
        )
        tokenized, totals = stage(tokenized, **_COUNT_AGGREGATES)
        tokens = tokenized.selectExpr("explode(tokens) AS token", "*")
        token_stats = aggregate_by(
            tokens,
            ["token"],
            _COUNT_AGGREGATES | {"company": _BLOCKED_URLS_FINGERPRINT},
        )
        frequent_tokens = token_stats.filter(
            f"hits >= {config.least_support(totals['hits'])}"
        ).collect()
        rules, items = [], defaultdict(list)
        for token, hits, url_count, fingerprint in sorted(
            frequent_tokens, key=lambda row: row.urls - row.hits
        ):
            # A token that is a rule on its own does not need to be combined with others.
            if hits / url_count >= config.min_confidence:
                rules.append(MinedRule(frozenset({token}), hits, hits / url_count))
            else:
                items[hits, fingerprint].append(token)
        if items:
            rules += _mine_minimal_rules(
                tokenized, list(items.values()), totals["hits"], config
            )
    return _prune_redundant_rules(rules)


def apply_listed_rules(
    pages: DataFrame, listed_rules: Sequence[ListedRule], url_col: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, and the longest matching ``rule`` and its ``verdict`` (null if none).

    Ties are broken by list order. The rules are embedded in the query plan, so this is intended for
    a few hundred manually maintained exceptions.
    """
    url = col(url_col)
    host = col("host")
    path = col("path")
    url_parts = struct(url_host(url).alias("host"), url_path(url).alias("path"))
    rule_matches = (
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            struct(lit(str(rule)).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(listed_rules, key=lambda rule: -len(str(rule)))
    )
    no_match = lit(None).cast("struct<rule: string, verdict: string>")
    return with_struct_fields(
        with_struct_fields(pages, url_parts), coalesce(*rule_matches, no_match)
    )


def classify_urls(
    pages: DataFrame,
    mined_rules: Sequence[MinedRule],
    listed_rules: Sequence[ListedRule] = (),
    url_col: str = "url",
) -> DataFrame:
    """Add the first matching ``mined_rule`` and the columns from ``apply_listed_rules``.

    A matching listed rule determines the ``verdict``. Otherwise the URL is blocked if a mined rule
    matches and allowed if not. A URL that is null or has no ``://`` gets an empty host and path and
    is allowed. Each URL is classified in full, independently and without a shuffle, so duplicate
    rows are preserved and empty input gives empty output.
    """
    index = RuleIndex([rule.tokens for rule in mined_rules])
    # Bind the tokens to a lambda argument so they are evaluated once rather than once per posting.
    rule_tokens = transform(array(url_tokens(col(url_col))), index.first_match)[0]
    matched = pages.withColumn("mined_rule", array_join(rule_tokens, " "))
    mined_verdict = when(col("mined_rule").isNull(), ALLOW).otherwise(BLOCK)
    return apply_listed_rules(matched, listed_rules, url_col).withColumn(
        "verdict", coalesce("verdict", mined_verdict)
    )
