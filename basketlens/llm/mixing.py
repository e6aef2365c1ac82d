"""Temperature sampling: build a training corpus in which no single source dominates.

A source's weight is its token share raised to an exponent, then normalised. An exponent of 1 keeps
the original proportions and 0 weights all sources equally. The exponent is lowered until the
weights reach the target entropy or the smallest source reaches the epoch limit.

Each source is then sampled as a stream. Its documents are hashed into small blocks, each epoch
reads the blocks in a different random order, and the stream ends at the source's token budget. Only
blocks go through the distributed sort, so no source has to fit in a single task. The module uses
only DataFrame operations.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.llm.kernels.words import WHITE_SPACE
from basketlens.operators.joins import join_lookup
from basketlens.operators.ranking import with_positions
from basketlens.sources.scratch import materialize, releasing_scratch

# Each pass over the sources evaluates every midpoint reachable in this many bisection steps.
_BISECTIONS_PER_PASS = 7
_PASSES = 4

_ADDED_COLUMNS = ("n_tokens", "weight", "epoch", "progress")


@releasing_scratch
def mix_sources(
    docs: DataFrame,
    target_entropy: float = 0.999,
    max_epochs: float = 2.0,
    budget_share: float = 1.0,
    block_documents: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Sample ``budget_share`` times the corpus's tokens, with temperature weights per ``source``.

    Tokens are words delimited by ASCII whitespace. ``target_entropy`` is the desired entropy of the
    weights as a fraction of its maximum, and no source is read more than ``max_epochs`` times. A
    document is sampled if its midpoint falls within the budget, so a source misses its budget by at
    most half a document. The sample depends on the rows and ``seed``, not on the partitioning.

    Returns one row per sampled document and epoch: the document's columns, ``n_tokens``, its
    source's ``weight``, its zero-based ``epoch`` and its ``progress`` (0 to 1) through the source's
    stream. When sorted by ``progress``, every range of the result has the same source mix.

    A null source is treated as its own source. Null and blank texts have no tokens and are never
    sampled. Ids may be null. Duplicate rows (same id, source and text) all count and are sampled
    together as one long document. Existing columns with the output names are overwritten. Empty
    input gives empty output.
    """
    if not 0 <= target_entropy <= 1 or not 0 < budget_share <= max_epochs:
        raise ValueError(
            "Need 0 <= target_entropy <= 1 and 0 < budget_share <= max_epochs"
        )
    join_keys = [
        F.xxhash64("source").alias("stream"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("unit"),
    ]
    units_df = materialize(
        docs.select(*join_keys, count_tokens("text").alias("n_tokens"))
        .groupBy("stream", "unit")
        .agg(F.sum("n_tokens").alias("tokens"), F.max("n_tokens").alias("n_tokens"))
        .where("tokens > 0")
    )
    sources_df = materialize(
        units_df.groupBy("stream").agg(
            F.sum("tokens").alias("held"), F.count("*").alias("units")
        )
    )
    budgets_df = source_budgets(sources_df, target_entropy, max_epochs, budget_share)
    sampled_df = materialize(_sample_units(units_df, budgets_df, block_documents, seed))
    keyed_df = docs.drop(*_ADDED_COLUMNS).select(F.struct("*").alias("row"), *join_keys)
    return keyed_df.join(sampled_df, ["stream", "unit"]).select(
        "row.*", *_ADDED_COLUMNS
    )


def count_tokens(text_col: str) -> Column:
    """Count the words delimited by ASCII whitespace, returning 0 for null."""
    return F.regexp_count(
        F.coalesce(text_col, F.lit("")), F.lit(f"[^{WHITE_SPACE}]+")
    ).cast("long")


def source_budgets(
    sources_df: DataFrame, target_entropy: float, max_epochs: float, budget_share: float
) -> DataFrame:
    """Add ``weight`` and ``budget`` columns, given each source's token count in ``held``."""
    n_sources, total_tokens, min_tokens = sources_df.agg(
        F.count("*"), F.sum("held"), F.min("held")
    ).first()
    total_tokens, min_tokens = total_tokens or 1, min_tokens or 1
    shares_df = sources_df.select((F.col("held") / total_tokens).alias("share"))

    def meets_stop_condition(exponent: float, mass: float, log_moment: float) -> bool:
        entropy = math.log(mass) - exponent * log_moment / mass
        epochs = budget_share * (min_tokens / total_tokens) ** (exponent - 1) / mass
        return entropy >= target_entropy * math.log(n_sources) or epochs >= max_epochs

    # Entropy and epochs both rise as the exponent falls, and 0 always meets the stop condition.
    low = 0.0
    low_mass = float(max(n_sources, 1))
    step = 1.0
    for _ in range(_PASSES if n_sources > 1 else 0):
        step /= 2**_BISECTIONS_PER_PASS
        for exponent, mass, log_moment in _moments(shares_df, low, step):
            if meets_stop_condition(exponent, mass, log_moment):
                low, low_mass = exponent, mass
        if low == 1:
            break
    weight = F.pow(F.col("held") / total_tokens, low) / low_mass
    budget = F.least(
        F.round(weight * budget_share * total_tokens),
        F.floor(max_epochs * F.col("held")),
    )
    return sources_df.withColumns({"weight": weight, "budget": budget.cast("long")})


def _moments(
    shares_df: DataFrame, low: float, step: float
) -> list[tuple[float, float, float]]:
    """Return ascending exponents above ``low``, each with the sums needed to compute entropy."""
    steps = F.explode(F.sequence(F.lit(1), F.lit(2**_BISECTIONS_PER_PASS)))
    raw_weight = F.pow("share", "exponent")
    moments_df = (
        shares_df.withColumn("step", steps)
        .withColumn("exponent", low + step * F.col("step"))
        .groupBy("exponent")
        .agg(F.sum(raw_weight), F.sum(raw_weight * F.log("share")))
    )
    return sorted(moments_df.collect())


def _sample_units(
    units_df: DataFrame, budgets_df: DataFrame, block_documents: int, seed: int
) -> DataFrame:
    plans_df = materialize(
        budgets_df.withColumn("blocks", F.ceil(F.col("units") / block_documents))
    )
    assigned_df = join_lookup(units_df, plans_df, "stream", "units").where("budget > 0")
    assigned_df = assigned_df.withColumn("block", F.pmod("unit", "blocks"))
    block_epochs_df = (
        assigned_df.groupBy("stream", "block", "budget", "held")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn(
            "epoch", F.explode(F.expr("sequence(0, int(ceil(budget / held)) - 1)"))
        )
        .withColumn("turn", F.xxhash64(F.lit(seed), "stream", "epoch", "block"))
    )
    block_epochs_df = with_positions(
        materialize(block_epochs_df), ["epoch", "turn", "block"], ["stream"], "tokens"
    )
    in_budget_df = block_epochs_df.where("position < budget").select(
        "stream", "block", "epoch", "position"
    )
    block_window = Window.partitionBy("stream", "block", "epoch")
    running_tokens = F.sum("tokens").over(
        block_window.orderBy(F.xxhash64("unit", "epoch"), "unit")
    )
    midpoint = F.col("position") + running_tokens - F.col("tokens") / 2
    return (
        assigned_df.join(in_budget_df, ["stream", "block"])
        .withColumn("progress", midpoint / F.col("budget"))
        .where("progress <= 1")
        .select("stream", "unit", *_ADDED_COLUMNS)
    )
