"""Filter URLs with a curated allow/block list and mined association rules, using only Spark built-ins.

FP-growth finds the token itemsets that are frequent among unwanted URLs. Each is recounted over all
labelled URLs and becomes a rule if it meets the support and confidence thresholds and no proper subset
does. Rules are matched through an inverted index keyed on each rule's rarest token.

Spark's FP-growth has no maximum itemset length and would enumerate every subset of the tokens that long
URLs share. Those URLs are mined separately with a level-wise search. A globally frequent itemset is
locally frequent in at least one of the two partitions (Savasere, Omiecinski and Navathe, 1995), so no
rule is lost.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallylake.llm.frames import join_index, text_or_empty
from tallylake.operators.joins import concat, lookup
from tallylake.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)([^#]*)"


@dataclass(frozen=True)
class ListedRule:
    """An allow or block rule for a host and all its subdomains, limited to paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds that an itemset of at most `max_tokens` tokens must meet to become a rule.

    It must occur in at least a `min_support` fraction of the unwanted URLs and in at least `min_count`
    of them, and at least a `min_confidence` fraction of the labelled URLs containing it must be unwanted.
    A URL with more than `basket_tokens` frequent tokens is treated as long, which selects the mining
    algorithm but does not affect the result.
    """

    min_support: float = 0.005
    min_count: int = 5
    min_confidence: float = 0.9
    max_tokens: int = 3
    basket_tokens: int = 8

    def __post_init__(self) -> None:
        fractions = self.min_support, self.min_confidence
        if min(self.min_count, self.max_tokens) < 1 or not all(
            0 <= fraction <= 1 for fraction in fractions
        ):
            raise ValueError(
                "a rule needs a token and a URL, and support and confidence lie between 0 and 1"
            )


def url_host(url: Column) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, with A-Z lowercased. Empty without `://`."""
    return F.translate(
        F.regexp_extract(url, _URL_PARTS_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`. Empty without `://`."""
    return F.regexp_extract(url, _URL_PARTS_PATTERN, 2)


def url_tokens(url: Column) -> Column:
    """Extract a URL's distinct lowercase words, prefixed by component, as in `host:example` and `path:en`."""

    def tokenize_component(group: int, prefix: str) -> Column:
        words = F.regexp_extract_all(
            F.lower(F.regexp_extract(url, _URL_PARTS_PATTERN, group)),
            F.lit(r"\p{L}+"),
            0,
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    return F.array_distinct(
        F.concat(
            tokenize_component(1, "host"),
            tokenize_component(2, "path"),
            tokenize_component(3, "query"),
        )
    )


def mine_rules(
    labelled_urls: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine blocking rules from rows of `url` and `unwanted`.

    Returns `tokens` (rarest first), `support` and `confidence`. Input rows are deduplicated and those
    with a null are dropped. The result is empty if there are no unwanted URLs.
    """
    examples = (
        labelled_urls.select("url", F.col("unwanted").cast("boolean").cast("int"))
        .dropna()
        .distinct()
    )
    examples = materialize(examples.withColumn("held", url_tokens(F.col("url"))))
    unwanted_count = examples.where(F.col("unwanted") == 1).count()
    min_count = max(config.min_count, math.ceil(config.min_support * unwanted_count))

    tokens = examples.select("url", "unwanted", F.explode("held").alias("token"))
    token_stats = tokens.groupBy("token").agg(
        F.sum("unwanted").alias("support"), F.count("*").alias("urls")
    )
    token_stats = materialize(token_stats.where(F.col("support") >= min_count))
    candidates = _generate_candidates(
        tokens.where(F.col("unwanted") == 1), token_stats, min_count, config
    )

    rule_stats = _join_matching_rules(examples.drop("url"), candidates).groupBy(
        "tokens"
    )
    rule_stats = rule_stats.agg(
        F.sum("unwanted").alias("support"), F.avg("unwanted").alias("confidence")
    )
    rules = materialize(
        rule_stats.where(
            (F.col("support") >= min_count)
            & (F.col("confidence") >= config.min_confidence)
        )
    )
    redundant = _join_matching_rules(
        rules.select(F.col("tokens").alias("held")), rules
    ).where(F.size("tokens") < F.size("held"))
    return rules.join(
        redundant.select(F.col("held").alias("tokens")), "tokens", "left_anti"
    )


def classify_urls(
    pages: DataFrame,
    mined_rules: DataFrame,
    listed_rules: Sequence[ListedRule] = (),
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return the id, `host`, `path`, `rule`, `verdict`, `mined_rule` and `confidence` of each input row.

    The longest matching listed rule takes precedence, with ties broken by list order, and `rule` is its
    host and path. If none matches, a URL is blocked if it contains all tokens of a mined rule. `mined_rule`
    is the match with the highest confidence, with ties broken by highest support and then by tokens.

    A URL that is null or has no `://` gets an empty host and path and is allowed. URLs are never
    truncated. Duplicate rows get the same result, ids are passed through and other columns are ignored.
    """
    urls = pages.select(
        F.col(id_column).alias("id"), text_or_empty(url_column).alias("url")
    )
    matches = _join_matching_rules(
        urls.select("url", url_tokens(F.col("url")).alias("held")), mined_rules
    ).groupBy("url")
    matches = matches.agg(
        F.min_by(
            F.array_join("tokens", " "),
            F.struct(-F.col("confidence"), -F.col("support"), "tokens"),
        ),
        F.max("confidence"),
    )
    enriched = lookup(urls, matches.toDF("url", "mined_rule", "confidence"), ["url"])
    enriched = enriched.withColumns(
        {"host": url_host(F.col("url")), "path": url_path(F.col("url"))}
    )

    def match_listed_rule(rule: ListedRule) -> Column:
        is_match = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)
        return F.when(
            is_match, F.array(F.lit(rule.host + rule.path), F.lit(rule.verdict))
        )

    longest_first = sorted(listed_rules, key=lambda rule: -len(rule.host + rule.path))
    listed_match = F.coalesce(
        *map(match_listed_rule, longest_first), F.lit(None).cast("array<string>")
    )
    verdict = F.coalesce(
        listed_match[1], F.when(F.col("mined_rule").isNull(), ALLOW).otherwise(BLOCK)
    )
    return enriched.select(
        F.col("id").alias(id_column),
        "host",
        "path",
        listed_match[0].alias("rule"),
        verdict.alias("verdict"),
        "mined_rule",
        "confidence",
    )


def _generate_candidates(
    tokens: DataFrame, token_stats: DataFrame, min_count: int, config: MiningConfig
) -> DataFrame:
    """Return candidate itemsets as `tokens`, rarest first. The candidates are a superset of the rules.

    A token that is a rule by itself cannot be part of a longer rule, so it is excluded from the baskets.
    """
    meets_confidence = F.col("support") / F.col("urls") >= config.min_confidence
    baskets = lookup(
        tokens, token_stats.where(~meets_confidence), ["token"], "left_semi"
    ).groupBy("url")
    baskets = materialize(
        baskets.agg(F.sort_array(F.collect_list("token")).alias("tokens")).select(
            "tokens"
        )
    )
    singletons = token_stats.where(meets_confidence).select(
        F.array("token").alias("items")
    )
    itemsets = concat(
        [singletons, *_locally_frequent_itemsets(baskets, min_count, config)]
    ).distinct()

    exploded = itemsets.select("items", F.explode("items").alias("token"))
    rarest_first = F.sort_array(F.collect_list(F.struct("urls", "token")))["token"]
    return (
        lookup(exploded, token_stats, ["token"])
        .groupBy("items")
        .agg(rarest_first.alias("tokens"))
        .select("tokens")
    )


def _locally_frequent_itemsets(
    baskets: DataFrame, min_count: int, config: MiningConfig
) -> Iterator[DataFrame]:
    """Yield DataFrames of sorted `items` that are frequent among either the short or the long baskets.

    Together they include every itemset of at most `max_tokens` tokens found in at least `min_count`
    baskets, since such an itemset occurs in more than `long_threshold` long baskets or in at least
    `min_count - long_threshold` short ones.
    """
    is_long = F.size("tokens") > config.basket_tokens
    long_count, short_count = baskets.agg(
        F.count_if(is_long), F.count_if(~is_long)
    ).first()
    long_threshold = min(long_count, min_count // 2)
    if short_count >= min_count - long_threshold:
        fp_growth = FPGrowth(
            itemsCol="tokens",
            minSupport=(min_count - long_threshold - 0.5) / short_count,
        )
        frequent = fp_growth.fit(baskets.where(~is_long)).freqItemsets
        yield frequent.where(F.size("items") <= config.max_tokens).select(
            F.sort_array("items").alias("items")
        )
    if long_count > long_threshold:
        yield from _frequent_itemsets_by_length(
            baskets.where(is_long), long_threshold + 1, config.max_tokens
        )


def _frequent_itemsets_by_length(
    baskets: DataFrame, min_count: int, max_tokens: int
) -> Iterator[DataFrame]:
    """Yield the `items` found in at least `min_count` baskets, one DataFrame per itemset length.

    Only frequent itemsets are extended, each with a later token from the same basket.
    """
    candidates = baskets.select(
        F.array().cast("array<string>").alias("items"), F.col("tokens").alias("later")
    )
    for _ in range(max_tokens):
        candidates = candidates.select(
            "*", F.posexplode("later").alias("place", "token")
        ).select(
            F.array_append("items", F.col("token")).alias("items"),
            F.slice("later", F.col("place") + 2, F.size("later")).alias("later"),
        )
        frequent = materialize(
            candidates.groupBy("items")
            .count()
            .where(F.col("count") >= min_count)
            .select("items")
        )
        yield frequent
        candidates = lookup(candidates, frequent, ["items"], "left_semi")


def _join_matching_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to the rules whose `tokens` are a subset of the row's `held` array."""
    index = rules.withColumn("token", F.col("tokens")[0])
    candidates = join_index(
        df.withColumn("token", F.explode_outer("held")), index, ["token"]
    )
    return candidates.where(
        F.forall("tokens", lambda token: F.array_contains("held", token))
    ).drop("token")
