from itertools import product

import pytest

from spotwatt.llm.queries import URL_RULES
from spotwatt.llm.url_filter import (
    MiningParams,
    apply_url_rules,
    mine_rules,
    create_rules_table,
)
from tests.llm.corpora import sort_rows

LABELLED_URL_SCHEMA = "url STRING, bad BOOLEAN"


@pytest.fixture(scope="module")
def mined(spark):
    # Synthetic URLs, labelled bad if the host is "casino" or the path contains both "free" and "pills".
    rows = [
        (
            f"http://{host}.test/{first}/{second}/{i}",
            host == "casino" or (first, second) == ("free", "pills"),
        )
        for host, first, second, i in product(
            ["casino", *"abcdefgh"], ["free", *"ijkl"], ["pills", *"mnop"], range(3)
        )
    ]
    return mine_rules(
        spark.createDataFrame(
            [*rows, (None, True), ("http://casino.test/", None)], LABELLED_URL_SCHEMA
        )
    )


def test_only_minimal_high_confidence_itemsets_become_rules(mined):
    actual = {
        tuple(rule.tokens): (rule.support, rule.confidence) for rule in mined.collect()
    }
    assert actual == {
        ("host:casino",): (75, 1.0),
        ("path:free", "path:pills"): (27, 1.0),
    }


def test_manual_rules_take_precedence_and_longest_match_wins(spark, mined, either_size):
    cases = [
        (
            "https://A.Example.ORG/en/12?x#y",
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/es/", "example.org", "/es/", "example.org/es/", "block"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://casino.org/free/pills", "casino.org", "/free/pills", "org/", "allow"),
        ("http://example.org?next=/es/", "example.org", "", None, "allow"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        ("x://com/de/\n://y", "com", "/de/\n://y", "com/de/", "block"),
        ("http://É.telecom/de/", "É.telecom", "/de/", None, "allow"),
        ("http://my-Casino.invalid/", "my-casino.invalid", "/", None, "block"),
        (
            "http://z.test/" + "x/" * 20_000 + "pills-free",
            "z.test",
            "/" + "x/" * 20_000 + "pills-free",
            None,
            "block",
        ),
        ("http://free.test/pills", "free.test", "/pills", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    pages_df = spark.createDataFrame(
        [(url, "clash") for url, *_ in cases], "url STRING, host STRING"
    )
    classified_df = apply_url_rules(
        pages_df, create_rules_table(spark, URL_RULES), mined
    )
    assert sort_rows(
        classified_df.select("url", "host", "path", "rule", "verdict").collect()
    ) == sort_rows(cases)


def test_duplicated_url_with_many_tokens_does_not_cause_combinatorial_explosion(spark):
    long_url = "http://a.test/" + "/".join(f"w{i}" for i in range(60))
    rules_df = mine_rules(
        spark.createDataFrame(
            [(long_url, True)] * 50 + [("http://a.test/", False)] * 100,
            LABELLED_URL_SCHEMA,
        )
    )
    assert {len(rule.tokens) for rule in rules_df.collect()} == {1}


@pytest.mark.parametrize("basket_tokens", [1, 10])
def test_finds_rules_with_tokens_beyond_basket_size_limit(spark, basket_tokens):
    # Synthetic URLs, labelled bad only if "x", "y" and "z" co-occur. Each half of the bad URLs also shares twelve
    # tokens that are individually more predictive but never form a rule.
    distractor_paths = ["/".join(f"{prefix}{i}" for i in range(12)) for prefix in "uv"]
    rows = [(f"http://a.test/{path}/x/y/z", True) for path in distractor_paths] * 20
    rows += [
        (f"http://a.test/{path}/{pair}", False)
        for path in distractor_paths
        for pair in ("x/y", "x/z", "y/z")
    ] * 20
    rows += [(f"http://a.test/{token}", False) for token in "xyz"] * 200
    rules = mine_rules(
        spark.createDataFrame(rows, LABELLED_URL_SCHEMA),
        MiningParams(basket_tokens=basket_tokens),
    ).collect()
    assert [(rule.tokens, rule.support, rule.confidence) for rule in rules] == [
        (["path:x", "path:y", "path:z"], 40, 1)
    ]


def test_empty_tables(spark):
    empty_df = spark.createDataFrame([], LABELLED_URL_SCHEMA)
    rules_df = mine_rules(empty_df)
    assert rules_df.count() == 0
    assert (
        apply_url_rules(empty_df, create_rules_table(spark, []), rules_df).count() == 0
    )
