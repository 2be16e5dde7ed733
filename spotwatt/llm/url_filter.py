"""URL filtering with hand-written allow/block rules, falling back to association rules mined from labelled URLs.

FP-growth finds the itemsets of URL tokens associated with a bad label. Those with enough support and confidence
become rules, each indexed by its rarest token, so a URL is only compared with the rules it could match.
Everything runs in the JVM.
"""

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    sqrt,
    startswith,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from spotwatt.llm.staging import (
    broadcast_if_small,
    join_null_safe,
    store,
    materialize_result,
)

WRITTEN_RULES_SCHEMA = "host STRING, path STRING, verdict STRING"
MINED_RULES_SCHEMA = (
    "token STRING, tokens ARRAY<STRING>, support BIGINT, confidence DOUBLE"
)

# One-sided 99 percent quantile of the normal distribution.
_WILSON_Z_SCORE = 2.326


@dataclass(frozen=True)
class MiningParams:
    """Thresholds that a token itemset must meet to become a rule.

    The bad URLs it matches must number at least ``min_count`` and at least ``min_support`` of all labelled URLs, and
    the Wilson lower bound of its confidence must reach ``min_confidence``. A basket of n items has 2^n subsets, so
    FP-growth only receives each URL's ``basket_tokens`` most predictive tokens, and an exact level-wise search
    covers the URLs that have more. The mined rules do not depend on ``basket_tokens``.
    """

    min_support: float = 0.001
    min_count: int = 5
    min_confidence: float = 0.5
    basket_tokens: int = 10


def create_rules_table(
    spark: SparkSession, rules: Sequence[tuple], schema: str = WRITTEN_RULES_SCHEMA
) -> DataFrame:
    """Create a DataFrame from a short list of rules. Load long lists from a file instead."""
    rows = array(*[struct(*map(lit, rule)) for rule in rules])
    return spark.tvf.inline(rows.cast(f"ARRAY<STRUCT<{schema}>>"))


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing only A-Z. Empty if absent."""
    return translate(_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if the URL is null or has no ``://``."""
    return _url_part(url, 2)


def url_tokens(url: Column | str) -> Column:
    """Split a URL into distinct lowercase tokens prefixed by component, such as ``host:casino`` or ``path:de``."""

    def tokenize_part(part: str, group: int) -> Column:
        words = regexp_extract_all(
            lower(_url_part(url, group)), lit(r"\p{L}[\p{L}\p{N}]*"), 0
        )
        return transform(words, lambda word: concat(lit(f"{part}:"), word))

    return array_distinct(
        concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def mine_rules(labelled: DataFrame, params: MiningParams = MiningParams()) -> DataFrame:
    """Mine association rules from rows of ``url`` and boolean ``bad``.

    Each rule has ``tokens``, an index ``token``, ``support`` and ``confidence``. Unlabelled rows are ignored, and
    duplicate rows are all counted. A rule is pruned as redundant if a rule with a subset of its tokens already
    blocks the same URLs. The result is empty if there are no bad examples.
    """
    spark = labelled.sparkSession

    def build_rules() -> DataFrame:
        examples = labelled.where(isnotnull("bad")).groupBy(
            sort_array(url_tokens("url")).alias("url_tokens")
        )
        examples = store(
            examples.agg(count_if("bad").alias("n_bad"), count("*").alias("n_all")),
            "examples",
        )
        min_bad_count = max(
            params.min_count,
            math.ceil(
                params.min_support
                * (examples.agg(*_sum_label_counts()).first().n_all or 0)
            ),
        )
        is_frequent = col("n_bad") >= min_bad_count
        is_confident = (
            _wilson_lower_bound(col("n_bad"), col("n_all")) >= params.min_confidence
        )
        postings = examples.withColumn("token", explode("url_tokens"))
        frequent = (
            postings.groupBy("token").agg(*_sum_label_counts()).where(is_frequent)
        )
        frequent = frequent.select("token", col("n_bad") / col("n_all"), "n_all").toDF(
            "token", "badness", "n_urls"
        )
        frequent = broadcast_if_small(store(frequent, "tokens"))

        by_bad_rate = sort_array(collect_list(struct("badness", "token")), asc=False)[
            "token"
        ]
        by_rarity = sort_array(collect_list(struct("n_urls", "token")))["token"].alias(
            "by_rarity"
        )
        baskets = (
            postings.where(col("n_bad") > 0)
            .join(frequent, "token")
            .groupBy("url_tokens", "n_bad")
        )
        baskets = store(
            baskets.agg(
                F.slice(by_bad_rate, 1, params.basket_tokens).alias("items"), by_rarity
            ),
            "baskets",
        )
        oversized = (
            baskets.where(size("by_rarity") > params.basket_tokens)
            .select("by_rarity")
            .toDF("url_tokens")
        )
        # FP-growth doesn't support weights, so join back to get one basket per bad row.
        bad_rows = labelled.where("bad").select(
            sort_array(url_tokens("url")).alias("url_tokens")
        )
        baskets = bad_rows.join(
            broadcast_if_small(baskets.select("url_tokens", "items")), "url_tokens"
        )
        baskets = store(baskets.select("items"), "baskets")
        n_baskets = baskets.count()
        if n_baskets < min_bad_count:
            return create_rules_table(spark, [], MINED_RULES_SCHEMA)
        itemsets = (
            FPGrowth(minSupport=(min_bad_count - 0.5) / n_baskets)
            .fit(baskets)
            .freqItemsets
        )

        itemset_tokens = itemsets.select(
            sort_array("items").alias("tokens"), explode("items").alias("token")
        )
        rarest_token = F.min(struct("n_urls", "token"))["token"].alias("token")
        candidates = store(
            itemset_tokens.join(frequent, "token").groupBy("tokens").agg(rarest_token),
            "candidates",
        )
        fp_growth_rules = (
            _match_rules(examples, candidates)
            .groupBy("token", "tokens")
            .agg(*_sum_label_counts())
            .where(is_confident)
        )
        all_rules = reduce(
            DataFrame.union,
            _mine_rules_by_level(oversized, examples, is_frequent, is_confident),
            fp_growth_rules,
        )
        confidence = (col("n_bad") / col("n_all")).alias("confidence")
        rules = all_rules.select(
            "token", "tokens", col("n_bad").alias("support"), confidence
        )
        rules = store(rules.distinct(), "rules")
        redundant = _match_rules(rules.select(col("tokens").alias("url_tokens")), rules)
        redundant = redundant.where(size("tokens") < size("url_tokens")).select(
            col("url_tokens").alias("tokens")
        )
        return rules.join(redundant, "tokens", "left_anti").select(*rules.columns)

    return materialize_result(spark, "url-rules", build_rules)


def apply_url_rules(
    pages: DataFrame, written_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``mined_rule`` and ``confidence`` based on each row's ``url``.

    A written rule (``host``, ``path``, ``verdict``) matches its host and all subdomains if its path is a prefix of the
    URL's path. The longest match wins, and block takes precedence over allow on a tie. If none matches, ``rule`` is
    null and the URL is blocked if it contains all tokens of a mined rule; the highest-confidence match is reported.
    A null or malformed URL has an empty host and path and is allowed. Existing output columns are overwritten.
    """
    urls = (
        pages.select("url")
        .distinct()
        .select("url", url_host("url").alias("host"), url_path("url").alias("path"))
    )
    urls = store(urls, "urls")
    written_rules = written_rules.select(
        lower("host").alias("domain"), col("path").alias("prefix"), "verdict"
    )
    written_rules = store(written_rules.dropna(), "rules")
    max_depth = written_rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    domains = array_distinct(
        array(*[substring_index("host", ".", -n) for n in range(1, max_depth + 1)])
    )
    domain_matches = urls.withColumn("domain", explode(domains)).join(
        broadcast_if_small(written_rules), "domain"
    )
    rule = concat("domain", "prefix")
    longest_match = F.max(struct(length(rule), "verdict", rule.alias("rule"))).alias(
        "written"
    )
    written_matches = (
        domain_matches.where(startswith("path", "prefix"))
        .groupBy("url")
        .agg(longest_match)
    )

    most_confident = F.max(
        struct("confidence", array_join("tokens", " ").alias("rule"))
    ).alias("mined")
    mined_matches = (
        _match_rules(
            urls.select("url", url_tokens("url").alias("url_tokens")), mined_rules
        )
        .groupBy("url")
        .agg(most_confident)
    )

    verdicts = urls.join(written_matches, "url", "left").join(
        mined_matches, "url", "left"
    )
    verdicts = verdicts.select(
        *urls.columns,
        "written.rule",
        coalesce(
            "written.verdict", when(isnull("mined"), "allow").otherwise("block")
        ).alias("verdict"),
        col("mined.rule").alias("mined_rule"),
        "mined.confidence",
    )
    return join_null_safe(
        pages.drop(*verdicts.columns[1:]),
        broadcast_if_small(store(verdicts, "verdicts")),
        ["url"],
    )


def _url_part(url: Column | str, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), r"://([^/?#]*)([^?#]*)([^#]*)", group)


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose ``tokens`` are a subset of its ``url_tokens``, using the inverted index."""
    candidates = urls.withColumn("token", explode("url_tokens")).join(
        broadcast_if_small(rules), "token"
    )
    return candidates.where(size(array_except("tokens", "url_tokens")) == 0)


def _mine_rules_by_level(
    baskets: DataFrame, examples: DataFrame, is_frequent: Column, is_confident: Column
) -> Iterator[DataFrame]:
    """Mine rules from the baskets' ``url_tokens`` (sorted rarest first), extending itemsets by one token per level.

    An itemset is not extended once it is infrequent, qualifies as a rule, or matches the same URLs as its parent.
    Any extension would be infrequent or redundant, so tokens that always co-occur are only evaluated in pairs.
    """
    singletons = baskets.select(explode("url_tokens").alias("token"))
    candidates = singletons.select(
        "token", array("token").alias("tokens"), lit(math.inf).alias("n_before")
    )
    while not (candidates := store(candidates.distinct(), "candidates")).isEmpty():
        counts = (
            _match_rules(examples, candidates)
            .groupBy(*candidates.columns)
            .agg(*_sum_label_counts())
        )
        counts = store(
            counts.where(is_frequent & (col("n_all") < col("n_before"))), "combinations"
        )
        yield counts.where(is_confident).select(
            "token", sort_array("tokens").alias("tokens"), "n_bad", "n_all"
        )
        next_position = (
            array_position("url_tokens", element_at("tokens", -1)).cast("int") + 1
        )
        next_token = explode(F.slice("url_tokens", next_position, size("url_tokens")))
        extended = _match_rules(baskets, counts.where(~is_confident)).withColumn(
            "next", next_token
        )
        candidates = extended.select(
            "token", array_append("tokens", col("next")), "n_all"
        ).toDF(*candidates.columns)


def _sum_label_counts() -> tuple[Column, Column]:
    return F.sum("n_bad").alias("n_bad"), F.sum("n_all").alias("n_all")


def _wilson_lower_bound(n_bad: Column, n_all: Column) -> Column:
    """Return the lower bound of the Wilson score interval for the proportion of bad URLs."""
    margin = _WILSON_Z_SCORE * sqrt(
        n_bad * (1 - n_bad / n_all) + _WILSON_Z_SCORE**2 / 4
    )
    return (n_bad + _WILSON_Z_SCORE**2 / 2 - margin) / (n_all + _WILSON_Z_SCORE**2)
