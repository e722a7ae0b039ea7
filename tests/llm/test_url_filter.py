import random
import re
from collections import Counter
from itertools import combinations
from urllib.parse import urlsplit

import pytest
from pyspark.ml.fpm import FPGrowth

from ledgerfold.llm import queries
from ledgerfold.llm.url_filter import MiningConfig, SiteRule, classify_urls, mine_rules
from tests.llm.corpora import table
from tests.support import collect_tuples

PAGES = "page_id long, url string"
LABELLED = "url string, unwanted boolean"


def generate_labeled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate URLs labeled unwanted if the host is "casino" or the path is "free-pills", with 3% label noise."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        site = rng.choice(["news", "shop", "wiki", "casino"])
        kind = rng.choice(["free", "new", "old"])
        topic = rng.choice(["pills", "maps", "books", "cars"])
        unwanted = site == "casino" or (kind, topic) == ("free", "pills")
        url = f"http://{site}.test/{kind}-{topic}/{rng.randrange(10**6)}"
        rows.append((url, unwanted != (rng.random() < 0.03)))
    return rows


def brute_force_rules(
    rows: list[tuple[str, bool]], max_rule_tokens: int = 3
) -> list[tuple]:
    """Return the minimal itemsets with support >= 10 and confidence >= 0.8 by counting every token combination."""
    total_counts = Counter()
    unwanted_counts = Counter()
    for url, label in rows:
        parts = zip(("host", "path", "query"), urlsplit(url)[1:4])
        tokens = sorted(
            {
                f"{name}:{word}"
                for name, part in parts
                for word in re.findall(r"\w+", part)
            }
        )
        subsets = [
            subset
            for size in range(1, max_rule_tokens + 1)
            for subset in combinations(tokens, size)
        ]
        total_counts.update(subsets)
        unwanted_counts.update(subsets if label else [])
    strong = {
        items
        for items, count in unwanted_counts.items()
        if count >= 10 and count / total_counts[items] >= 0.8
    }
    minimal = [
        items
        for items in strong
        if all(strong.isdisjoint(combinations(items, n)) for n in range(len(items)))
    ]
    return sorted(
        (
            list(items),
            unwanted_counts[items],
            unwanted_counts[items] / total_counts[items],
        )
        for items in minimal
    )


def collect_rules(rules_df) -> list[tuple]:
    return sorted(
        (list(items), *metrics)
        for items, *metrics in collect_tuples(
            rules_df, "items", "support", "confidence"
        )
    )


@pytest.fixture(scope="module")
def mined(spark):
    return mine_rules(
        table(
            spark,
            [
                *generate_labeled_urls(1, 2000),
                (None, True),
                ("http://wiki.test/", None),
            ],
            LABELLED,
        )
    )


def test_mined_rules_match_brute_force(mined):
    total_counts = Counter()
    unwanted_counts = Counter()
    for url, label in generate_labeled_urls(1, 2000):
        words = re.findall(r"\w+", url)[1:]
        tokens = sorted(
            [
                *(f"host:{word}" for word in words[:2]),
                *(f"path:{word}" for word in words[2:]),
            ]
        )
        subsets = [
            subset for size in (1, 2, 3) for subset in combinations(tokens, size)
        ]
        total_counts.update(subsets)
        unwanted_counts.update(subsets if label else [])
    strong = [
        items
        for items, count in unwanted_counts.items()
        if count >= 10 and count / total_counts[items] >= 0.8
    ]
    minimal = [
        items
        for items in strong
        if not any(set(other) < set(items) for other in strong)
    ]
    assert sorted(minimal) == [("host:casino",), ("path:free", "path:pills")]
    actual = [
        (tuple(items), *metrics)
        for items, *metrics in collect_tuples(mined, "items", "support", "confidence")
    ]
    assert sorted(actual) == [
        (items, unwanted_counts[items], unwanted_counts[items] / total_counts[items])
        for items in sorted(minimal)
    ]


def test_mined_rules_classify_held_out_urls(spark, mined):
    held_out = generate_labeled_urls(2, 1000)
    classified_df = classify_urls(
        table(spark, [(n, url) for n, (url, _) in enumerate(held_out)], PAGES), mined
    )
    assert (
        sum(
            (verdict == "block") == held_out[n][1]
            for n, verdict in collect_tuples(classified_df, "page_id", "verdict")
        )
        > 950
    )


def test_frequent_long_url_does_not_cause_combinatorial_explosion(spark):
    long_url = "http://spam.test/" + "/".join(f"word{n}" for n in range(200))
    rules_df = mine_rules(
        table(
            spark, [*generate_labeled_urls(3, 600), *[(long_url, True)] * 300], LABELLED
        ),
        MiningConfig(max_examples=500),
    )
    assert collect_tuples(
        classify_urls(table(spark, [(1, long_url)], PAGES), rules_df), "verdict"
    ) == [("block",)]


def test_rule_can_include_lowest_confidence_token_of_long_url(spark):
    # Synthetic URLs: the promo path is unwanted only on a host that is mostly clean.
    promo_suffix = "test/promo?a&b&c&d&e&f&g&h&i&j"
    urls = [
        f"http://hot.{promo_suffix}",
        f"http://other.{promo_suffix}",
        "http://hot.test/news",
    ]
    rows = (
        [(urls[0], True)] * 100 + [(urls[1], False)] * 100 + [(urls[2], False)] * 1000
    )
    rules_df = mine_rules(table(spark, rows, LABELLED))
    assert (["host:hot", "path:promo"], 100, 1.0) in collect_rules(rules_df)
    assert collect_rules(rules_df) == brute_force_rules(rows)
    classified_df = classify_urls(table(spark, enumerate(urls), PAGES), rules_df)
    assert sorted(collect_tuples(classified_df, "page_id", "verdict")) == [
        (0, "block"),
        (1, "allow"),
        (2, "allow"),
    ]


def test_finds_rule_among_thousands_of_higher_confidence_tokens(spark):
    # Synthetic URLs: 4,200 tokens that each form a rule alone, and two that form a rule only as a pair.
    spam_urls = [
        "http://spam.invalid/" + "/".join(f"w{n}x{position}" for position in range(7))
        for n in range(600)
    ]
    low_confidence_rows = [
        ("http://hot.test/promo", True),
        ("http://hot.test/news", False),
        ("http://x.test/promo", False),
    ]
    rows = [*((url, True) for url in spam_urls), *low_confidence_rows] * 10
    actual = collect_rules(mine_rules(table(spark, rows, LABELLED)))
    assert (["host:hot", "path:promo"], 10, 1.0) in actual
    assert actual == brute_force_rules(rows)


@pytest.mark.parametrize(
    "mining",
    [MiningConfig(), MiningConfig(basket_size=0), MiningConfig(max_rule_tokens=4)],
)
def test_rules_from_mixed_length_urls_match_brute_force(spark, mining):
    # Synthetic URLs of 2 to 16 words with random labels, so that many rules fall close to the thresholds.
    rng = random.Random(6)
    words = [f"w{n}" for n in range(24)]
    urls = [
        "http://x.test/" + "/".join(rng.sample(words, rng.randint(2, 16)))
        for _ in range(150)
    ]
    rows = [(url, rng.random() < 0.62) for url in rng.choices(urls, k=220)]
    expected = brute_force_rules(rows, mining.max_rule_tokens)
    assert {len(items) for items, *_ in expected} >= {2, mining.max_rule_tokens}
    assert collect_rules(mine_rules(table(spark, rows, LABELLED), mining)) == expected


def test_mines_rule_for_each_co_occurring_low_confidence_token(spark):
    # Synthetic URLs whose 600 path tokens yield 36 million triples.
    path = "/".join(f"w{n}" for n in range(600))
    rows = [
        (f"http://hot.test/{path}", True),
        (f"http://other.test/{path}", False),
        ("http://hot.test/", False),
    ] * 10
    expected = sorted((["host:hot", f"path:w{n}"], 10, 1.0) for n in range(600))
    assert collect_rules(mine_rules(table(spark, rows, LABELLED))) == expected


def test_fp_growth_mines_long_urls_within_basket_size_limit(spark, monkeypatch):
    # Synthetic URLs. Each word also appears in a URL of its own, so that no two words always co-occur.
    words = [
        *"promo en shop category item view html".split(),
        *(f"w{n}" for n in range(23)),
    ]
    urls = [
        f"https://www.{site}.com/{'/'.join(words)}?source=mail"
        for site in ("hot", "other")
    ]
    rows = [(urls[0], True), (urls[1], False)] * 12 + [
        (f"https://x.org/{word}", False) for word in words
    ]
    rows += [("https://www.hot.com/", False)] * 20
    original_fit, max_basket_sizes = FPGrowth._fit, []

    def spy_fit(estimator, baskets_df):
        max_basket_sizes.append(baskets_df.selectExpr("max(size(items))").first()[0])
        return original_fit(estimator, baskets_df)

    monkeypatch.setattr(FPGrowth, "_fit", spy_fit)
    assert (
        collect_rules(mine_rules(table(spark, rows, LABELLED)))
        == brute_force_rules(rows)
        != []
    )
    assert max_basket_sizes == [MiningConfig().basket_size]


def test_url_verdicts_query_mines_rules_from_page_labels(spark, tmp_path):
    rows = generate_labeled_urls(4, 900)
    labels = [
        (n, int(not unwanted or n % 2), int(unwanted and n % 2))
        for n, (_, unwanted) in enumerate(rows[:600])
    ]
    table(spark, [(n, url) for n, (url, _) in enumerate(rows)], PAGES).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    table(spark, labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    rules = [
        {item.partition(":")[2] for item in items}
        for items, *_ in brute_force_rules(rows[:600])
    ]
    expected = [
        (n,)
        for n, (url, _) in enumerate(rows)
        if any(rule <= set(re.findall(r"\w+", url)) for rule in rules)
    ]
    blocked_df = queries.url_verdicts(spark, str(tmp_path)).filter("verdict = 'block'")
    assert sorted(collect_tuples(blocked_df, "page_id")) == expected and len(rules) >= 2


def test_support_counts_every_labeled_url(spark):
    # A single synthetic URL repeated over a million times.
    labeled_df = spark.range(1_000_001).selectExpr(
        "'http://spam' AS url", "true AS unwanted"
    )
    assert collect_rules(mine_rules(labeled_df)) == [(["host:spam"], 1_000_001, 1.0)]


def test_longest_site_rule_takes_precedence_over_mined_rules(spark, mined):
    expected = {
        "https://A.Example.ORG/es/É?q#f": (
            "a.example.org",
            "/es/É",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://casino.example.org/en/2": (
            "casino.example.org",
            "/en/2",
            "org/",
            "allow",
        ),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://casino.org?x=/": ("casino.org", "", None, "block"),
        "http://É.com/DE/\n/x://y": ("É.com", "/DE/\n/x://y", None, "allow"),
        "a?b://com/de/#": ("com", "/de/", "com/de/", "block"),
        "http://x.com:80/de/": ("x.com:80", "/de/", None, "allow"),
        "http://x.net/yz": ("x.net", "/yz", "net/yz", "block"),
        "casino.com/de/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [*enumerate(expected), (0, next(iter(expected))), (None, None)]
    tied_rules = SiteRule("allow", "x.net"), SiteRule("block", "net", "/yz")
    classified_df = classify_urls(
        table(spark, rows, PAGES), mined, (*queries.SITE_RULES, *tied_rules)
    )
    actual = Counter(
        collect_tuples(classified_df, "page_id", "host", "path", "rule", "verdict")
    )
    assert actual == Counter((page_id, *expected[url]) for page_id, url in rows)
