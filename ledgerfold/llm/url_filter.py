"""Allow or block URLs using hand-written site rules and association rules mined from labelled URLs.

FP-growth finds the URL token itemsets that are frequent among unwanted pages. Itemsets with enough support and
confidence become rules, which are matched through an inverted index. Everything runs in the JVM.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerfold.llm.expressions import ascii_lower, or_empty
from ledgerfold.llm.tables import bounded_sample, materialize
from ledgerfold.operators.skew import prepare_for_skew_join

URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
TOKEN_DELIMITER_PATTERN = r"[^\p{L}\p{N}]+"


@dataclass(frozen=True)
class SiteRule:
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class MiningConfig:
    """Thresholds and limits for rule mining.

    A rule must match at least `min_examples` unwanted URLs, reach `min_support` as a fraction of all examples, and
    reach `min_confidence`.

    FP-growth enumerates every subset of a frequent basket, so one long, often repeated URL would take exponential time.
    To avoid this, tokens that always co-occur are mined as a single item, and baskets are projected until none has more
    than `basket_size` items. `basket_size` does not affect the resulting rules. All labelled URLs are used unless
    `max_examples` sets a sample size.
    """

    min_support: float = 0.001
    min_examples: int = 10
    min_confidence: float = 0.8
    max_rule_tokens: int = 3
    basket_size: int = 10
    max_examples: int | None = None


def split_url(url: Column | str) -> dict[str, Column]:
    """Split a URL into lower-cased host, path and query. All are empty if the URL is null or has no `://`."""
    host, path, query = (
        F.regexp_extract(or_empty(url), URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    return {"host": ascii_lower(host), "path": path, "query": query}


def tokenize_url(url: Column | str) -> Column:
    """Return a URL's distinct tokens, each prefixed with its URL part: `host:shop`, `path:cart`, `query:ref`."""

    def tokenize_part(name: str, part: Column) -> Column:
        words = F.array_remove(F.split(ascii_lower(part), TOKEN_DELIMITER_PATTERN), "")
        return F.transform(words, lambda word: F.concat(F.lit(f"{name}:"), word))

    return F.array_distinct(
        F.concat(*(tokenize_part(name, part) for name, part in split_url(url).items()))
    )


def mine_rules(
    labelled_urls: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine blocking rules from rows with a `url` and a boolean `unwanted` label. Unlabelled rows are ignored.

    Each rule has sorted `items`, an `index_token` (its rarest item), a `support` count and a `confidence`. Every
    itemset that meets the thresholds in `config` becomes a rule, unless it is a superset of another rule. The cost of
    a very long URL depends on its number of frequent itemsets; rare tokens and tokens that always co-occur add none.
    """
    examples = _prepare_examples(labelled_urls, config)
    min_count = max(
        config.min_examples, math.ceil(config.min_support * examples.count())
    )
    frequent_tokens = _find_frequent_tokens(examples, min_count)
    candidate_stats = (
        _match_rules(
            examples,
            _mine_candidate_itemsets(examples, frequent_tokens, min_count, config),
        )
        .groupBy("items", "index_token")
        .agg(
            F.count_if("unwanted").alias("support"),
            F.avg(F.col("unwanted").cast("int")).alias("confidence"),
        )
    )
    meets_thresholds = (F.col("support") >= min_count) & (
        F.col("confidence") >= config.min_confidence
    )
    rules = materialize(candidate_stats.filter(meets_thresholds), "url-rules")
    redundant_rules = _match_rules(
        rules.select(F.col("items").alias("tokens")), rules
    ).filter(F.col("tokens") != F.col("items"))
    minimal_rules = rules.join(
        redundant_rules.select(F.col("tokens").alias("items")), "items", "left_anti"
    )
    return materialize(
        _expand_equivalent_tokens(minimal_rules, frequent_tokens, config), "url-rules"
    )


def _prepare_examples(labelled_urls: DataFrame, config: MiningConfig) -> DataFrame:
    """Return the `tokens`, the label and a unique `row` ID for each labelled URL."""
    urls = labelled_urls.select("url", "unwanted").dropna(subset="unwanted")
    row_id = F.monotonically_increasing_id()
    if config.max_examples is not None:
        # Add a row ID so that duplicate URLs are sampled independently.
        urls = bounded_sample(
            materialize(urls.withColumn("row", row_id), "labelled-urls"),
            config.max_examples,
        )
    examples = urls.select(tokenize_url("url").alias("tokens"), "unwanted").hint(
        "rebalance"
    )
    return materialize(examples.withColumn("row", row_id), "url-examples")


def _find_frequent_tokens(examples: DataFrame, min_count: int) -> DataFrame:
    """Return each `token` found in at least `min_count` unwanted URLs, with its `support` and `urls` counts.

    Tokens that occur in exactly the same URLs are equivalent and share one representative token, their `leader`.
    """
    aggregates = {
        "support": F.count_if("unwanted"),
        "urls": F.count("*"),
        "where": F.bit_xor(F.xxhash64("row")),
    }
    postings = examples.select("row", "unwanted", F.explode("tokens").alias("token"))
    token_stats = postings.groupBy("token").agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    # Each window partition is bounded by the number of tokens in a single URL.
    representative = (
        F.min("token").over(Window.partitionBy(*aggregates)).alias("leader")
    )
    return materialize(
        token_stats.filter(F.col("support") >= min_count).select(
            "token", "support", "urls", representative
        ),
        "url-tokens",
    )


def _mine_candidate_itemsets(
    examples: DataFrame,
    frequent_tokens: DataFrame,
    min_count: int,
    config: MiningConfig,
) -> DataFrame:
    """Return itemsets of representative tokens found in at least `min_count` unwanted URLs, with their `index_token`.

    Tokens that qualify as rules on their own are excluded from the baskets, since any superset would be redundant.
    """
    representatives = frequent_tokens.filter(F.col("token") == F.col("leader"))
    meets_confidence = F.col("support") / F.col("urls") >= config.min_confidence
    postings = examples.filter("unwanted").select(
        "row", F.explode("tokens").alias("token")
    )
    low_confidence_postings = postings.join(
        representatives.filter(~meets_confidence), "token", "left_semi"
    ).withColumn("given", F.lit(""))
    baskets = materialize(
        reduce(
            DataFrame.union,
            _project_baskets(low_confidence_postings, min_count, config),
        ),
        "url-baskets",
    )
    candidates = representatives.filter(meets_confidence).select(
        F.array("token").alias("items")
    )
    if (basket_count := baskets.count()) >= min_count:
        itemsets = (
            FPGrowth(minSupport=(min_count - 0.5) / basket_count)
            .fit(baskets)
            .freqItemsets
        )
        tokens = F.sort_array(
            F.array_distinct(F.split(F.array_join("items", " "), " "))
        )
        candidates = candidates.union(
            itemsets.filter(F.size(tokens).between(2, config.max_rule_tokens)).select(
                tokens
            )
        )
    candidate_tokens = candidates.withColumn("token", F.explode("items")).join(
        representatives, "token"
    )
    rarest_token = F.min_by("token", F.struct("urls", "token"))
    return materialize(
        candidate_tokens.groupBy("items").agg(rarest_token.alias("index_token")),
        "url-combinations",
    )


def _project_baskets(
    postings: DataFrame, min_count: int, config: MiningConfig
) -> Iterator[DataFrame]:
    """Yield size-limited baskets of `items` that preserve the support of itemsets of up to `max_rule_tokens` tokens.

    This is the database projection of FP-growth (Han et al., 2004). When baskets are too long, their rarer tokens are
    removed, and each becomes the prefix (`given`) of a conditional database of the more frequent tokens that co-occur
    with it. Items include their prefix, so a single FP-tree can keep all the conditional databases separate.
    """
    prefix, cutoff = F.col("given"), F.col("cut")
    tokens_by_frequency = F.sort_array(F.collect_list(F.struct("rank", "token"))).alias(
        "held"
    )
    first_overflow_entry = F.min(F.get("held", config.basket_size)).alias("cut")
    for _ in range(config.max_rule_tokens - 1):
        ranks = (
            postings.groupBy("given", "token")
            .agg((-F.count("*")).alias("rank"))
            .filter(-F.col("rank") >= min_count)
        )
        grouped_postings = postings.join(
            prepare_for_skew_join(ranks), ["given", "token"]
        ).groupBy("given", "row")
        baskets = materialize(grouped_postings.agg(tokens_by_frequency), "url-baskets")
        cutoffs = materialize(
            baskets.groupBy("given").agg(first_overflow_entry).dropna(),
            "url-basket-cuts",
        )
        retained_entries = F.filter(
            "held", lambda entry: cutoff.isNull() | (entry < cutoff)
        )
        items = F.transform(
            retained_entries, lambda entry: F.concat(prefix, entry.token)
        ).alias("items")
        yield baskets.join(cutoffs, "given", "left").select(items)
        if cutoffs.isEmpty():
            return
        overflow = baskets.join(cutoffs, "given").select(
            "*", F.posexplode("held").alias("place", "entry")
        )
        overflow = overflow.filter(F.col("entry") >= cutoff)
        item = F.concat(prefix, "entry.token")
        yield overflow.select(F.array(item))
        preceding_tokens = F.explode(F.slice("held.token", 1, F.col("place"))).alias(
            "token"
        )
        postings = overflow.select(
            "row", preceding_tokens, F.concat(item, F.lit(" ")).alias("given")
        )
    yield postings.select(F.array(F.concat(prefix, "token")).alias("items"))


def _expand_equivalent_tokens(
    rules: DataFrame, frequent_tokens: DataFrame, config: MiningConfig
) -> DataFrame:
    """Expand each rule into all variants that substitute equivalent tokens for its representative tokens."""
    variants = rules.withColumns(
        {"leaders": F.col("items"), "items": F.array().cast("array<string>")}
    )
    equivalent_tokens = frequent_tokens.select("leader", "token")
    for position in range(config.max_rule_tokens):
        joined = variants.withColumn("leader", F.get("leaders", position)).join(
            equivalent_tokens, "leader", "left"
        )
        index_token = F.when(
            F.col("index_token") == F.col("leader"), F.col("token")
        ).otherwise(F.col("index_token"))
        variants = joined.withColumns(
            {
                "items": F.array_append("items", F.col("token")),
                "index_token": index_token,
            }
        )
        variants = variants.drop("token")
    return variants.withColumn("items", F.sort_array(F.array_compact("items"))).select(
        rules.columns
    )


def _match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose items are a subset of its `tokens`. The join key is the rule's rarest token.

    The number of rules is unbounded, so there is no broadcast hint; Spark broadcasts them if they are small enough.
    """
    postings = df.withColumn("index_token", F.explode("tokens")).join(
        rules, "index_token"
    )
    return postings.filter(F.size(F.array_except("items", "tokens")) == 0)


def classify_urls(
    pages: DataFrame, mined_rules: DataFrame, site_rules: Sequence[SiteRule] = ()
) -> DataFrame:
    """Return `page_id`, `host`, `path`, the site `rule`, the `verdict` and the best mined rule for each page.

    The longest matching site rule takes precedence, and block wins ties. If no site rule matches, a URL is blocked when
    any of `mined_rules` matches. `mined_rule` and `confidence` describe the highest-confidence match. A null URL
    matches nothing and is allowed. Null and duplicate IDs are passed through unchanged.
    """
    urls = pages.select("page_id", or_empty("url").alias("url"))
    matches = _match_rules(
        urls.select("url", tokenize_url("url").alias("tokens")), mined_rules
    )
    best_match = F.max(
        F.struct("confidence", F.array_join("items", " ").alias("mined_rule"))
    ).alias("hit")
    parts = split_url("url")
    annotated_urls = (
        urls.join(
            prepare_for_skew_join(matches.groupBy("url").agg(best_match)), "url", "left"
        )
        .withColumns({"host": parts["host"], "path": parts["path"]})
        .withColumn("site", _longest_matching_rule(site_rules))
    )
    verdict = F.coalesce(
        "site.verdict", F.when(F.isnull("hit"), "allow").otherwise("block")
    )
    return annotated_urls.select(
        "page_id",
        "host",
        "path",
        "site.rule",
        verdict.alias("verdict"),
        "hit.mined_rule",
        "hit.confidence",
    )


def _longest_matching_rule(site_rules: Sequence[SiteRule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    rule_matches = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            site_rules, key=lambda rule: (-len(str(rule)), rule.verdict != "block")
        )
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
