"""Temperature-based source mixing using only DataFrame operations.

A source's weight is its token share raised to an exponent, then normalised: 1 keeps the natural distribution and 0
is uniform. The exponent is found by bisection, subject to a target entropy and an epoch limit. Each source's
documents are hashed into blocks, and every epoch samples the blocks in a different permutation until the source's
token budget is exhausted.

Only token counts are shuffled. Documents are filtered against a budget cutoff, stored as one row per source.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raillake.operators.joins import lookup
from raillake.runtime import stage

# Each pass over the sources evaluates every midpoint that this many bisection steps could visit.
BISECTIONS_PER_PASS = 6
SEARCH_PASSES = 4
ADDED_COLUMNS = ("n_tokens", "exponent", "weight", "epoch", "block", "position")
# Sort keys within an epoch, from coarse to fine: block bucket (one of 1,024), block hash, document hash.
_ORDER = ("shelf", "draw", "document")


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    The exponent is the largest value in [0, 1] at which the entropy of the weights reaches ``target_entropy`` times
    the uniform entropy. If any source would then exceed ``max_epochs``, the smallest exponent that respects the
    limit is used instead. ``budget`` is the output size in tokens and defaults to the corpus size.
    """

    target_entropy: float = 0.999
    max_epochs: float = 4.0
    budget: int | None = None
    block_tokens: int = 1 << 16
    seed: int = 0


def token_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, plus one end-of-text token. Null is treated as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("bigint") + 1


def compute_source_weights(
    sources: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Add ``exponent``, ``weight`` and token ``budget`` columns to a materialised table of ``tokens`` per source."""
    num_sources, total_tokens, min_tokens = sources.selectExpr(
        "count(*)", "nvl(sum(tokens), 1)", "nvl(min(tokens), 1)"
    ).first()
    budget = total_tokens if config.budget is None else config.budget
    if num_sources and budget > config.max_epochs * total_tokens:
        raise ValueError(
            f"{budget} tokens take more than {config.max_epochs} epochs of a corpus of {total_tokens}."
        )
    share = F.col("tokens") / total_tokens
    target_entropy = config.target_entropy * math.log(num_sources or 1)

    def exceeds_max_epochs(exponent: float, norm: float) -> bool:
        return (
            budget * (min_tokens / total_tokens) ** exponent / norm
            > config.max_epochs * min_tokens
        )

    low, high, norms = 0.0, 1.0, {1.0: 1.0}
    for _ in range(SEARCH_PASSES if num_sources > 1 else 0):
        candidates = [
            low + (high - low) * step / 2**BISECTIONS_PER_PASS
            for step in range(2**BISECTIONS_PER_PASS + 1)
        ]
        norms, entropies = _evaluate_exponents(sources, share, candidates)
        # Both the entropy and the maximum epoch count decrease as the exponent increases.
        lower_bounds = [
            x
            for x in candidates
            if entropies[x] >= target_entropy or exceeds_max_epochs(x, norms[x])
        ]
        low = max(lower_bounds, default=low)
        high = min((x for x in candidates if x > low), default=low)
        if low == high:
            break
    exponent = high if num_sources <= 1 or exceeds_max_epochs(low, norms[low]) else low
    weight = F.pow(share, exponent) / norms[exponent]
    source_budget = F.round(weight * budget).cast("bigint")
    return sources.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "budget": source_budget}
    )


def mix_sources(
    documents: DataFrame, config: MixConfig = MixConfig(), tokens: Column | None = None
) -> DataFrame:
    """Return one row for each occurrence of a document (``doc_id``, ``text``, ``source``) in the mix.

    Input columns are preserved and ``ADDED_COLUMNS`` are appended, replacing any with the same names. Sorting by
    ``position`` (0 to about 1) interleaves the sources evenly at block granularity. No source exceeds its
    budget, and each falls short by less than one document. ``tokens`` overrides :func:`token_count`; counts
    that are null or below 1 are treated as 1.

    A null source is treated as its own source. Rows with the same id and text are sampled or dropped together.
    Empty input produces an empty result.
    """
    derived_cols = {
        "origin": F.to_json(F.array("source")),
        "document": F.xxhash64(F.lit(config.seed), "doc_id", "text"),
        "n_tokens": (
            token_count("text")
            if tokens is None
            else F.greatest(tokens.cast("bigint"), F.lit(1))
        ),
    }
    enriched = documents.select(
        F.struct("*").alias("row"),
        *(col.alias(name) for name, col in derived_cols.items()),
    )
    doc_sizes = stage(enriched.drop("row"), "document-sizes")
    sources = stage(
        doc_sizes.groupBy("origin").agg(F.sum("n_tokens").alias("tokens")),
        "source-sizes",
    )
    plan = compute_source_weights(sources, config).selectExpr(
        "origin",
        "exponent",
        "weight",
        f"ceil(tokens / {config.block_tokens}) as blocks",
        "budget / tokens as epochs",
        "budget div tokens as whole_epochs",
        "budget % tokens as rest",
    )
    plan = _with_budget_cutoffs(stage(plan, "mixing-plan"), doc_sizes, config.seed)

    cutoff = F.struct(*(F.col(f"end_{level}").alias(level) for level in _ORDER))
    in_last_epoch = F.struct(*_places(F.col("whole_epochs"), config.seed)) < cutoff
    num_copies = F.col("whole_epochs") + in_last_epoch.cast("int")
    progress = _places(F.col("epoch"), config.seed)[1] / 2.0**64 + 0.5
    sampled = (
        lookup(enriched, plan, ["origin"])
        .withColumn(
            "epoch",
            F.explode(F.when(num_copies > 0, F.sequence(F.lit(0), num_copies - 1))),
        )
        .withColumns(
            {
                "block": F.pmod("document", "blocks"),
                "position": (F.col("epoch") + progress) / F.col("epochs"),
            }
        )
    )
    input_cols = [
        F.col("row")[name].alias(name)
        for name in documents.columns
        if name.lower() not in ADDED_COLUMNS
    ]
    return sampled.select(*input_cols, *ADDED_COLUMNS)


def _evaluate_exponents(
    sources: DataFrame, share: Column, exponents: list[float]
) -> tuple[dict[float, float], dict[float, float]]:
    """Return the normalising constant (sum of exponentiated shares) and weight entropy for each exponent."""
    raw_weight = F.pow(share, F.col("exponent"))
    sums = sources.withColumn("exponent", F.explode(F.lit(exponents))).groupBy(
        "exponent"
    )
    sums = sums.agg(F.sum(raw_weight), F.sum(raw_weight * F.log(raw_weight))).collect()
    return {x: norm for x, norm, _ in sums}, {
        x: math.log(norm) - log_sum / norm for x, norm, log_sum in sums
    }


def _places(epoch: Column, seed: int) -> list[Column]:
    """Return a document's sort keys in an epoch's permutation, one for each level of ``_ORDER``."""
    block_hash = F.xxhash64(F.lit(seed), "origin", epoch, F.pmod("document", "blocks"))
    return [
        key.alias(level)
        for key, level in zip(
            [F.shiftright(block_hash, 54), block_hash, F.col("document")], _ORDER
        )
    ]


def _with_budget_cutoffs(plan: DataFrame, doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Add the sort keys of the first document in each source that exceeds its remaining budget (``rest``).

    The cutoff is refined level by level, so each finer running sum covers only one bucket or block.
    """
    sort_keys = _places(F.col("whole_epochs"), seed)
    for depth, level in enumerate(_ORDER):
        candidates = lookup(doc_sizes, plan, ["origin"], "inner").select(
            *plan.columns, "n_tokens", *sort_keys
        )
        for parent_level in _ORDER[:depth]:
            candidates = candidates.filter(f"{parent_level} = end_{parent_level}")
        sums = candidates.groupBy(
            *plan.columns, F.col(level).alias(f"end_{level}")
        ).agg(F.sum("n_tokens").alias("tokens"))
        prior_tokens = F.sum("tokens").over(
            Window.partitionBy("origin").orderBy(f"end_{level}")
        ) - F.col("tokens")
        cutoffs = sums.withColumn("rest", F.col("rest") - prior_tokens).filter(
            "rest >= 0 and rest < tokens"
        )
        plan = stage(cutoffs.drop("tokens"), "mixing-plan")
    return plan
