"""Corpus mixing to target weights by iterative proportional fitting (Deming and Stephan, 1940).

Token counts are aggregated per cell, a combination of values such as source, language and topic.
The cell weights are then raked: rescaled to each column's targets in turn until they converge. This
gives the mixture closest to the corpus that has the target marginals. Each document is sampled at
its cell's rate. Only DataFrame expressions are used, so no Python runs on the executors.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.storage.scratch import Materializer, materialize, working_tables

# Keywords that identify each topic. Order matters: a text is assigned the first topic it matches.
TOPIC_KEYWORDS = {
    "legal": ("License", "license", "Copyright"),
    "technical": ("token", "secret", "://"),
    "contact": ("@", "+1 ("),
}


@dataclass(frozen=True)
class Marginal:
    """The target distribution of tokens over the values of one column.

    Attributes:
        shares: Target weight per value. Documents with any other value, including null, are never
            sampled. The share of a value missing from the corpus is redistributed to the others.
        exponent: If ``shares`` is not set, each value is weighted by its token count raised to this
            power, and null is treated as a regular value. An exponent of 1 preserves the corpus
            distribution and 0 makes it uniform.
    """

    column: str
    shares: Mapping[str, float] | None = None
    exponent: float = 1.0

    def weight(self, value: Column, token_count: Column) -> Column:
        """Return the unnormalized target weight of a value with the given token count."""
        if self.shares is None:
            return F.pow(token_count, self.exponent)
        pairs = (
            (F.lit(name), F.lit(float(share))) for name, share in self.shares.items()
        )
        return F.nvl(F.try_element_at(F.create_map(*chain(*pairs)), value), F.lit(0.0))


def count_words(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.nvl(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def infer_topic(
    text: Column, topic_keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> Column:
    """Infer a coarse topic for corpora that lack one: the first with a keyword match, or "general"."""
    matches = (
        F.when(reduce(or_, map(text.contains, keywords)), topic)
        for topic, keywords in topic_keywords.items()
        if keywords
    )
    return F.coalesce(*matches, F.lit("general"))


def sample_mixture(
    docs: DataFrame,
    marginals: Sequence[Marginal],
    token_count: Column,
    token_budget: int | None = None,
    seed: int = 0,
    tolerance: float = 1e-3,
    max_iterations: int = 25,
    scarce_share: float = 0.0,
) -> DataFrame:
    """Add each row's calibrated sampling ``rate`` and its number of ``copies`` in the mixture.

    Without a ``token_budget``, the mixture is the largest that repeats no document, and rates are
    probabilities. With a budget, rates can exceed 1. Sampling uses a hash of ``doc_id`` and
    ``seed``, so it is deterministic across retries, and rows with the same id get the same random
    draw. A null or negative ``token_count`` is treated as 0, and a cell with no tokens has rate 0.

    By default, the size of that largest mixture is limited by the scarcest cell, however small it
    is. Setting ``scarce_share`` bases the size on that fraction of all tokens instead, so a cell's
    influence is proportional to its token count. Exhausted cells are then kept in full, and other
    cells with the same value of the last marginal cover the shortfall where possible.
    ``scarce_share`` has no effect when ``token_budget`` is set.

    Raking stops when an iteration changes the weights by less than ``tolerance`` in total, or after
    ``max_iterations``. If the marginals cannot all be satisfied, the last one takes precedence.
    """
    if not 0 <= scarce_share <= 1:
        raise ValueError("a share lies between 0 and 1")
    # Wrap each value in a struct to make the join keys null-safe.
    cell_keys = {
        f"level_{i}": F.struct(F.col(marginal.column).cast("string").alias("value"))
        for i, marginal in enumerate(marginals)
    }
    key_cols = [key_col.alias(name) for name, key_col in cell_keys.items()]
    with working_tables(docs.sparkSession, "raking") as materializer:
        doc_tokens = docs.select(
            *key_cols, F.greatest(token_count, F.lit(0)).alias("tokens")
        )
        cells = (
            doc_tokens.groupBy(*cell_keys)
            .agg(F.sum("tokens").alias("tokens"))
            .filter("tokens > 0")
        )
        for name, marginal in zip(cell_keys, marginals):
            cells = cells.filter(
                marginal.weight(F.col(name)["value"], F.col("tokens")) > 0
            )
        raked = _rake(
            materializer(cells),
            dict(zip(cell_keys, marginals)),
            tolerance,
            max_iterations,
            materializer,
        )
        weight_per_token = F.col("weight") / F.col("tokens")
        if token_budget is not None:
            rate = weight_per_token * token_budget
        elif scarce_share:
            raked = _add_water_filling_scale(
                raked, _estimate_mix_size(raked, scarce_share), list(cell_keys)[-1:]
            )
            rate = F.least(weight_per_token * F.col("scale"), F.lit(1.0))
        else:
            rate = weight_per_token / F.lit(
                raked.agg(F.max(weight_per_token)).first()[0]
            )
        rates = materialize(
            raked.select(*cell_keys, rate.alias("rate")), "mixing_rates"
        )

    rate = F.nvl("rate", F.lit(0.0))
    with_rates = docs.select(F.struct("*").alias("row"), *key_cols).join(
        rates, list(cell_keys), "left"
    )
    with_rates = with_rates.select(
        F.col("row").withField("rate", rate).alias("row")
    ).select("row.*")
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.lit(seed), "doc_id"), 24)
        / 2**40
    )
    return with_rates.withColumn(
        "copies", F.floor(F.col("rate") + uniform_draw).cast("int")
    )


def _estimate_mix_size(raked: DataFrame, scarce_share: float) -> float:
    """Return the mixture size that exhausts a token's cell, averaged over the scarcest tokens."""
    token_count = F.col("tokens")
    max_mix_size = F.col("tokens") / F.col("weight")
    cutoff = F.lit(
        raked.agg(
            F.percentile(max_mix_size, float(scarce_share), F.ceil(token_count))
        ).first()[0]
    )
    mean_shortfall = F.sum(
        token_count * F.greatest(cutoff - max_mix_size, F.lit(0.0))
    ) / (F.sum(token_count) * scarce_share)
    return raked.agg(cutoff - mean_shortfall).first()[0] or 0.0


def _add_water_filling_scale(
    raked: DataFrame, mix_size: float, partition_cols: Sequence[str]
) -> DataFrame:
    """Add the ``scale`` at which each group, with rates capped at 1, meets its target or is exhausted."""
    group_window = Window.partitionBy(*partition_cols)
    cumulative_window = group_window.orderBy(F.col("weight") / F.col("tokens"))
    # Compute a candidate scale per cell, assuming all scarcer cells are kept in full. Any wrong
    # split point underestimates the scale, so take the maximum.
    capped_tokens = F.sum("tokens").over(group_window) - F.sum("tokens").over(
        cumulative_window
    )
    scale = (mix_size * F.sum("weight").over(group_window) - capped_tokens) / F.sum(
        "weight"
    ).over(cumulative_window)
    return raked.withColumn("scale", scale).withColumn(
        "scale", F.max("scale").over(group_window)
    )


def _rake(
    cells: DataFrame,
    marginals: Mapping[str, Marginal],
    tolerance: float,
    max_iterations: int,
    materializer: Materializer,
) -> DataFrame:
    """Return the cells with a fitted ``weight`` column that sums to 1."""
    weighted = cells
    for key, marginal in marginals.items():
        target = marginal.weight(F.col(key)["value"], F.sum("tokens")).alias(
            f"{key}_target"
        )
        weighted = weighted.join(
            cells.groupBy(key).agg(target, F.count("*").alias("n")), key
        )
        weighted = weighted.withColumnRenamed("n", f"{key}_cells")
    weighted = materializer(weighted)
    sum_exprs = (f"sum({key}_target / {key}_cells) AS {key}" for key in marginals)
    totals = weighted.selectExpr("sum(tokens) AS tokens", *sum_exprs).first()
    weighted = weighted.withColumn("weight", F.col("tokens") / F.lit(totals["tokens"]))

    for _ in range(max_iterations):
        weighted = weighted.withColumn("before", F.col("weight"))
        for key in marginals:
            marginal_sums = weighted.groupBy(key).agg(F.sum("weight").alias("reached"))
            target = F.col(f"{key}_target") / F.lit(totals[key])
            scaled = F.col("weight") * target / F.col("reached")
            weighted = (
                weighted.join(marginal_sums, key)
                .withColumn("weight", scaled)
                .drop("reached")
            )
        weighted = materializer(weighted)
        if (
            weighted.selectExpr("nvl(sum(abs(weight - before)), 0)").first()[0]
            < tolerance
        ):
            break
    return weighted
