"""Filter URLs using association rules mined from labelled URLs with FP-growth.

A rule allows or blocks URLs that contain all of its tokens. It must meet the minimum support and
confidence, and have higher confidence than any rule on a subset of its tokens. Rules are matched
through an inverted index keyed on each rule's rarest token.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from itertools import accumulate, combinations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_join,
    array_position,
    array_remove,
    bit_get,
    coalesce,
    col,
    element_at,
    explode,
    explode_outer,
    expr,
    forall,
    from_json,
    get,
    lit,
    posexplode,
    sequence,
    shiftleft,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from wardstar.llm.groups import shuffle_partitions
from wardstar.llm.urls import (
    ALLOW,
    BLOCK,
    ListedRule,
    extract_host,
    longest_matching_rule,
    url_path,
    tokenize_url,
)
from wardstar.operators.joins import broadcast_if_small
from wardstar.runtime.scratch import stage

MIN_SUPPORT = 0.005
MIN_CONFIDENCE = 0.9
MIN_URLS = 3
MAX_RULE_TOKENS = 3
# Approximate cap on basket size, since FP-growth enumerates every subset of a frequent basket.
BASKET_TOKENS = 12

_RULES_SCHEMA = "tokens array<string>, verdict string, confidence double, support long"


def _overlapping_baskets(
    urls: DataFrame, min_count: int, max_tokens: int
) -> tuple[DataFrame, int]:
    """Return the baskets of `items` and the number of baskets per URL.

    There is usually one per URL. If many URLs share dozens of tokens, the tokens are split into
    groups, and each combination of `max_tokens` groups gets its own baskets and item ids. Every
    candidate rule is still fully contained in some combination, so its count is exact.
    """
    size_counts = sorted(urls.groupBy(F.size("ranks")).count().collect(), reverse=True)
    cumulative_counts = zip(size_counts, accumulate(count for _, count in size_counts))
    basket_size = next(
        (size for (size, _), total in cumulative_counts if total >= min_count), 0
    )
    n_groups = max(max_tokens, math.ceil(basket_size * max_tokens / BASKET_TOKENS))
    group_combos = list(combinations(range(n_groups), max_tokens))
    exploded = posexplode(
        from_json(lit(json.dumps(group_combos)), "array<array<long>>")
    )
    ranks = F.filter("ranks", lambda rank: array_contains("groups", rank % n_groups))
    # An item packs the combination index in its high 32 bits and a label or token in the low 32.
    codes = array_append(
        transform(ranks, lambda rank: rank + 1), col("blocked").cast("long")
    )
    items = transform(
        codes, lambda code: shiftleft(col("choice").cast("long"), 32) + code
    )
    baskets = urls.select("*", exploded.alias("choice", "groups")).select(
        items.alias("items")
    )
    return baskets, len(group_combos)


def _prune_redundant_rules(rules: DataFrame) -> DataFrame:
    """Drop a rule if a proper subset of its tokens has the same verdict and no lower confidence."""
    subset_masks = sequence(lit(0), expr("shiftleft(1, size(tokens)) - 2"))
    subsets = rules.withColumn("pick", explode(subset_masks)).withColumn(
        "part", F.filter("tokens", lambda _, i: bit_get("pick", i) == 1)
    )
    general_rules = rules.selectExpr(
        "tokens AS part", "verdict", "confidence AS general"
    )
    redundant = subsets.join(general_rules, ["part", "verdict"]).filter(
        "general >= confidence"
    )
    return rules.join(
        redundant.select("tokens", "verdict"), ["tokens", "verdict"], "left_anti"
    )


def mine_url_rules(
    labelled_urls: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    max_tokens: int = MAX_RULE_TOKENS,
) -> DataFrame:
    """Mine `(tokens, verdict, confidence, support)` rules from all `(url, verdict)` rows.

    The rarest token is last in `tokens`. `support` is a row count that includes duplicates. It is
    at least the fraction `min_support` of the rows and at least `MIN_URLS`. Rows whose verdict is
    neither `allow` nor `block` are ignored. With no labelled rows, the result is empty.
    """
    if not 0 < min_support <= 1:
        raise ValueError("min_support must be above 0 and at most 1")
    spark = labelled_urls.sparkSession
    valid = labelled_urls.filter(col("verdict").isin(ALLOW, BLOCK))
    is_blocked = (col("verdict") == BLOCK).alias("blocked")
    urls = stage(valid.select(tokenize_url(col("url")).alias("tokens"), is_blocked))
    n_urls = urls.count()
    min_count = max(MIN_URLS, math.ceil(min_support * n_urls))
    token_counts = (
        urls.select(explode("tokens").alias("token")).groupBy("token").count()
    )
    # Safe to collect: at most (tokens per URL) / min_support tokens are frequent at any input size.
    frequent = token_counts.filter(col("count") >= min_count).collect()
    if not frequent:
        return spark.createDataFrame([], _RULES_SCHEMA)
    sorted_tokens = [
        token for token, _ in sorted(frequent, key=lambda row: (-row[1], row[0]))
    ]
    vocabulary = split(lit(" ".join(sorted_tokens)), " ")
    ranks = array_remove(
        transform("tokens", lambda t: array_position(vocabulary, t)), 0
    )
    encoded_urls = urls.select(ranks.alias("ranks"), "blocked")
    baskets, baskets_per_url = _overlapping_baskets(encoded_urls, min_count, max_tokens)
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / (n_urls * baskets_per_url),
        minConfidence=min_confidence,
        numPartitions=shuffle_partitions(spark),
    )

    def unpack_code(item: Column) -> Column:
        return item.bitwiseAND(2**32 - 1).cast("int")

    label = unpack_code(col("consequent")[0])
    tokens = transform(
        sort_array("antecedent"), lambda x: get(vocabulary, unpack_code(x) - 2)
    )
    mined_rules = fp_growth.fit(baskets).associationRules
    rules = mined_rules.filter(
        (label < 2) & (F.size("antecedent") <= max_tokens)
    ).select(
        tokens.alias("tokens"),
        when(label == 1, BLOCK).otherwise(ALLOW).alias("verdict"),
        "confidence",
        F.round(col("support") * (n_urls * baskets_per_url))
        .cast("long")
        .alias("support"),
    )
    # Stage the rules in few files so their size can be measured and, if small, they are broadcast.
    return stage(_prune_redundant_rules(stage(rules.distinct())).hint("rebalance"))


def apply_listed_rules(
    pages: DataFrame, listed_rules: Sequence[ListedRule]
) -> DataFrame:
    """Return `page_id`, `url`, `host`, `path`, and the matching `rule` and `verdict`, or nulls."""
    url = col("url").cast("string")
    parsed = pages.select(
        "page_id", url, extract_host(url).alias("host"), url_path(url).alias("path")
    )
    matched_rule = longest_matching_rule(col("host"), col("path"), listed_rules)
    return parsed.withColumn("found", matched_rule).select(*parsed.columns, "found.*")


def classify_urls(
    pages: DataFrame, rules: DataFrame, listed_rules: Sequence[ListedRule] = ()
) -> DataFrame:
    """Return the `apply_listed_rules` columns for each page, plus `mined_rule` and `confidence`.

    Listed rules take precedence. Otherwise the mined rule with the highest confidence applies, with
    ties broken by higher support, then fewer tokens, then block over allow. Unmatched pages and
    null URLs are allowed. Null ids and duplicate rows are kept. Empty input produces empty output.
    """
    priority = struct("confidence", "support", -F.size("tokens"), "verdict", "tokens")
    rule_index = rules.select(
        element_at("tokens", -1).alias("token"), priority.alias("mined")
    )
    annotated = apply_listed_rules(pages, listed_rules)
    deduplicated = annotated.groupBy(*annotated.columns).agg(
        F.count("*").alias("copies")
    )
    best_matches = (
        deduplicated.withColumn(
            "tokens", when(col("rule").isNull(), tokenize_url(col("url")))
        )
        .withColumn("token", explode_outer("tokens"))
        .join(broadcast_if_small(rule_index), "token", "left")
        .withColumn(
            "fits", forall("mined.tokens", lambda t: array_contains("tokens", t))
        )
        .groupBy(*deduplicated.columns)
        .agg(F.max(when(col("fits"), col("mined"))).alias("mined"))
    )
    return best_matches.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        *annotated.drop("verdict").columns,
        coalesce("verdict", "mined.verdict", lit(ALLOW)).alias("verdict"),
        array_join("mined.tokens", " ").alias("mined_rule"),
        "mined.confidence",
    )
