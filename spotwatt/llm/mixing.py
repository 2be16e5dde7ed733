"""Sample a corpus so that its token distribution matches target weights on several dimensions at once.

Token counts are aggregated into cells, one per combination of dimension values. Iterative proportional fitting
(raking) scales the cells one dimension at a time until every marginal meets its target. Each document is then sampled
with its cell's probability. Only the DataFrame API is used, and the documents themselves are not shuffled.
"""

import logging
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_remove,
    array_size,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    shiftrightunsigned,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
)

from spotwatt.llm.staging import (
    broadcast_if_small,
    join_null_safe,
    store,
    materialize_result,
)
from spotwatt.settings import TASK_ROWS

logger = logging.getLogger(__name__)

# Weights by value, or an exponent applied to the current shares: 1 preserves them, 0 makes them uniform.
Target = Mapping[Any, float] | float

_SWEEPS_PER_CONVERGENCE_CHECK = 5
_TARGET_MISS_WARN_THRESHOLD = 0.02
# Cap each cell's scaling factor so it stays finite when targets conflict.
_MAX_FACTOR = 1e6


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for a null text."""
    return coalesce(array_size(_split_words(text)), lit(0)).cast("long")


def lexical_topic(text: Column | str, n_topics: int = 8) -> Column:
    """Return the text's MinHash bucket as a proxy topic for unlabeled corpora, or null if it has no words.

    The more vocabulary two texts share, the more likely they are to get the same topic.
    """
    return pmod(
        array_min(transform(_split_words(text), lambda word: xxhash64(word))),
        lit(n_topics),
    ).cast("int")


def rake_sampling_probabilities(
    docs: DataFrame,
    targets: Mapping[str, Target],
    keep_share: float,
    token_count_col: str = "n_tokens",
    tolerance: float = 1e-3,
    max_sweeps: int = 50,
) -> DataFrame:
    """Compute ``cell_tokens`` and a sampling ``probability`` for each combination of the columns in ``targets``.

    In expectation, the sample contains ``keep_share`` of all tokens and matches the target on every dimension.
    Sampling is without replacement: a saturated cell is capped at probability 1 and other cells compensate. If the
    targets can't all be met, they are approximated, with the last dimension fitted best, and a warning is logged.

    Null is treated as a regular value and can be weighted with the key None. Values without a weight are not sampled,
    and weights for values absent from the data are ignored. Null or negative token counts are treated as 0. Fitting
    converges when a sweep changes no probability by more than ``tolerance``.
    """
    if not targets or not 0 < keep_share <= 1:
        raise ValueError(
            "mixing needs at least one target, and a keep_share above 0 and at most 1"
        )
    spark = docs.sparkSession
    dimensions = {f"dimension_{i}": name for i, name in enumerate(targets)}

    def fit() -> DataFrame:
        group_cols = [col(name).alias(alias) for alias, name in dimensions.items()]
        cells = store(
            docs.groupBy(*group_cols).agg(
                F.sum(greatest(token_count_col, lit(0))).alias("cell_tokens")
            ),
            "cells",
        )
        n_cells, n_tokens = cells.agg(count("*"), F.sum("cell_tokens")).first()
        # Fit small cell tables in a single task, with several sweeps per job. Both paths use the same arithmetic.
        fits_in_one_task = n_cells <= TASK_ROWS.of(spark)
        with_totals = _totals_in_one_task if fits_in_one_task else _totals_by_join

        fitted = cells.withColumn("factor", lit(float(keep_share)))
        token_budget = keep_share * (n_tokens or 0)
        for alias, name in dimensions.items():
            fitted = with_totals(fitted, alias, supply=col("cell_tokens"))
            fitted = fitted.withColumn(
                f"{alias}_wanted",
                token_budget * _target_share(cells, alias, targets[name]),
            ).drop("supply")
        for sweep_no in range(1, max_sweeps + 1):
            fitted = fitted.withColumn("before", _sampling_probability())
            for alias in dimensions:
                fitted = _scale_to_marginal(fitted, alias, with_totals)
            should_check_convergence = sweep_no % _SWEEPS_PER_CONVERGENCE_CHECK == 0
            if should_check_convergence or not fits_in_one_task:
                fitted = store(fitted, "cells")
            if (
                should_check_convergence
                and fitted.where(
                    F.abs(_sampling_probability() - col("before")) > tolerance
                ).isEmpty()
            ):
                break
        _warn_of_missed_targets(fitted, dimensions)
        dimension_cols = [col(alias).alias(name) for alias, name in dimensions.items()]
        # Round off floating-point differences caused by summation order, so reruns produce the same sample.
        return fitted.select(
            *dimension_cols,
            "cell_tokens",
            F.round(_sampling_probability(), 9).alias("probability"),
        )

    return materialize_result(spark, "mixture", fit)


def sample_mixture(
    docs: DataFrame,
    targets: Mapping[str, Target],
    keep_share: float,
    token_count_col: str = "n_tokens",
    seed: int = 42,
) -> DataFrame:
    """Add or overwrite each row's ``probability`` (from ``rake_sampling_probabilities``) and ``sampled`` flag.

    Sampling uses a hash of ``seed`` and ``doc_id``, so it is deterministic across retries and repartitioning. Rows
    with the same ``doc_id``, including null, get the same random draw.
    """
    cells = rake_sampling_probabilities(
        docs, targets, keep_share, token_count_col
    ).select(*targets, "probability")
    weighted = join_null_safe(
        docs.drop("probability"), broadcast_if_small(cells), list(targets)
    )
    uniform_draw = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 11) / 2.0**53
    return weighted.withColumn("sampled", uniform_draw < col("probability"))


def _split_words(text: Column | str) -> Column:
    return array_remove(split(text, r"\s"), "")


def _sampling_probability() -> Column:
    return least("factor", lit(1.0))


def _totals_in_one_task(
    cells: DataFrame, dimension: str, **amounts: Column
) -> DataFrame:
    """Add marginal totals of ``amounts`` by ``dimension``, using a single-partition window for small inputs."""
    window = Window.partitionBy(dimension)
    return cells.coalesce(1).withColumns(
        {name: F.sum(amount).over(window) for name, amount in amounts.items()}
    )


def _totals_by_join(cells: DataFrame, dimension: str, **amounts: Column) -> DataFrame:
    """Add marginal totals with a join, for inputs of any size. Map-side aggregation avoids skew from hot keys."""
    totals = cells.groupBy(dimension).agg(
        *[F.sum(amount).alias(name) for name, amount in amounts.items()]
    )
    return join_null_safe(
        cells, broadcast_if_small(store(totals, "marginal")), [dimension], "inner"
    )


def _target_share(cells: DataFrame, dimension: str, target: Target) -> Column:
    """Return the target sample share of a cell's dimension value, given that value's token total in ``supply``."""

    def get_weight(available_tokens: Column) -> Column:
        if not isinstance(target, Mapping):
            return when(
                available_tokens > 0, F.pow(available_tokens, float(target))
            ).otherwise(0.0)
        if any(weight < 0 for weight in target.values()):
            raise ValueError("target weights can't be negative")
        weight_expr = when(available_tokens == 0, 0.0)
        for value, weight in target.items():
            weight_expr = weight_expr.when(
                col(dimension).eqNullSafe(value), float(weight)
            )
        return weight_expr.otherwise(0.0)

    weights = cells.groupBy(dimension).agg(
        get_weight(F.sum("cell_tokens")).alias("weight")
    )
    total_weight = weights.agg(F.sum("weight")).first()[0]
    return get_weight(col("supply")) / (total_weight or 1.0)


def _scale_to_marginal(
    cells: DataFrame, dimension: str, with_totals: Callable[..., DataFrame]
) -> DataFrame:
    """Apply one raking step along ``dimension``. Only unsaturated cells can increase a marginal."""
    factor, target_tokens, saturated_tokens, unsaturated_tokens = map(
        col, ("factor", f"{dimension}_wanted", "used_up", "growing")
    )
    with_marginals = with_totals(
        cells,
        dimension,
        used_up=when(factor >= 1, col("cell_tokens")).otherwise(0),
        growing=when(factor < 1, col("cell_tokens") * factor).otherwise(0.0),
    )
    adjustment = when(
        target_tokens > saturated_tokens + unsaturated_tokens,
        try_divide(target_tokens - saturated_tokens, unsaturated_tokens),
    )
    adjustment = adjustment.when(
        target_tokens > 0,
        try_divide(target_tokens, saturated_tokens + unsaturated_tokens),
    ).otherwise(0.0)
    scaled_factor = least(factor * coalesce(adjustment, lit(1.0)), lit(_MAX_FACTOR))
    return with_marginals.withColumn("factor", scaled_factor).drop("used_up", "growing")


def _warn_of_missed_targets(fitted: DataFrame, dimensions: Mapping[str, str]) -> None:
    for alias, name in dimensions.items():
        ratio_to_target = try_divide(
            F.sum(col("cell_tokens") * _sampling_probability()),
            F.max(f"{alias}_wanted"),
        )
        [max_relative_error] = (
            fitted.groupBy(alias)
            .agg(F.abs(ratio_to_target - 1).alias("miss"))
            .agg(F.max("miss"))
            .first()
        )
        if max_relative_error and max_relative_error > _TARGET_MISS_WARN_THRESHOLD:
            logger.warning(
                "a target for %s is missed by %.0f%%; keep a smaller share to meet it",
                name,
                100 * max_relative_error,
            )
