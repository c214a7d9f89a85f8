"""Resample a corpus to target mixture weights using soft domain membership.

A document with ``n`` tokens, domain membership ``p`` and sampling rate ``r`` contributes an
expected ``r * n * p`` tokens to that domain. Rates are fitted to the targets by least squares using
projected gradient descent. Each step is one aggregation that collects one value per target.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vanelake.llm.columns import (
    join_document_results,
    document_key,
    store,
    text_or_empty,
    unique_column_name,
)
from vanelake.llm.domains import DomainClassifier, compute_domain_posteriors

# Materialize the rates after this many steps to keep the expression tree small.
_CHECKPOINT_INTERVAL = 8


@dataclass(frozen=True)
class MixtureConfig:
    """Target size and composition of the mixed corpus.

    The output has ``token_share`` times the input's tokens, with sampling rates capped at
    ``max_rate``. ``domain_weights`` are relative and default to zero. ``source_shares`` are
    fractions of the total for the listed sources; all other sources share the remainder.
    """

    domain_weights: Mapping[str, float]
    source_shares: Mapping[str, float] = field(default_factory=dict)
    token_share: float = 1.0
    max_rate: float = 4.0

    def __post_init__(self) -> None:
        weights = [*self.domain_weights.values(), *self.source_shares.values()]
        if min(self.token_share, self.max_rate, *weights) < 0:
            raise ValueError("weights, shares and rates must not be negative")
        if round(sum(self.source_shares.values()), 9) > 1:
            raise ValueError("the source shares add up to more than the whole")


def mix_documents(
    docs: DataFrame, classifier: DomainClassifier, mixture: MixtureConfig, seed: int = 0
) -> DataFrame:
    """Add each document's sampling ``rate`` for the target mixture.

    Also adds ``n_tokens`` (words), ``posteriors`` by domain, the most likely ``domain``, and
    ``n_copies``: the rate after unbiased stochastic rounding based on a hash of the document.

    The share of a domain or source with no documents is redistributed to the others. Infeasible
    targets are approximated by least squares. A null or empty text has no tokens and gets the
    priors as its posteriors, and a null source counts as unlisted. Duplicate rows each count and
    get the same result. Ties are broken alphabetically by domain.
    """
    key = document_key().withField("source", F.col("source").cast("string"))
    texts = docs.select(key.alias("doc"), text_or_empty().alias("text"))
    source = F.col("doc.source")
    source_names = list(mixture.source_shares)
    source_flags = [source.eqNullSafe(name) for name in source_names]
    source_flags.append(~F.coalesce(source.isin(source_names), F.lit(False)))
    top_domain_index = (
        F.array_position("posteriors", F.array_max("posteriors")).cast("int") - 1
    )
    members = store(
        compute_domain_posteriors(texts, classifier).withColumns(
            {
                "domain": F.lit(classifier.domains)[top_domain_index],
                "weight": F.col("n_rows") * F.col("n_tokens"),
                "membership": F.concat(
                    "posteriors", F.array(*source_flags).cast("array<double>")
                ),
            }
        )
    )
    targets = _compute_token_targets(members, classifier.domains, mixture)
    with_rates = fit_rates(members, targets, mixture.token_share, mixture.max_rate)

    uniform_draw = F.pmod(F.xxhash64(F.lit(seed), "doc"), F.lit(2**40)) / 2**40
    results = with_rates.select(
        *("doc", "n_tokens", "domain"),
        F.map_from_arrays(F.lit(classifier.domains), "posteriors").alias("posteriors"),
        "rate",
        F.floor(F.col("rate") + uniform_draw).cast("int").alias("n_copies"),
    )
    return join_document_results(docs, key, results)


def resample(docs: DataFrame) -> DataFrame:
    """Repeat each row ``n_copies`` times."""
    temp_col = unique_column_name(docs, "_copy")
    return docs.withColumn(
        temp_col, F.explode(F.array_repeat(F.lit(0), "n_copies"))
    ).drop(temp_col)


def find_dominant_sources(docs: DataFrame, share: float) -> list[str]:
    """Return the sources with over ``share`` of all text bytes (fewer than ``1 / share``)."""
    size = F.sum(F.octet_length(text_or_empty())).alias("size")
    sizes = store(
        docs.groupBy(F.col("source").cast("string").alias("source")).agg(size)
    )
    total = sizes.agg(F.sum("size")).first()[0] or 0
    dominant = sizes.filter(F.col("size") > share * total).dropna()
    return sorted(row.source for row in dominant.collect())


def fit_rates(
    members: DataFrame,
    targets: Sequence[float | None],
    start: float,
    max_rate: float,
    tolerance: float = 1e-3,
    max_steps: int = 200,
) -> DataFrame:
    """Fit a ``rate`` column so ``sum(rate * weight * membership[k])`` approximates ``targets[k]``.

    Each squared residual is normalized by its group's size (its sum at rate 1), so small and large
    groups converge at similar speeds. Targets of None are ignored. Projected gradient descent runs
    from the initial rate ``start`` until every sum changes by less than ``tolerance`` times its
    group's size, or ``max_steps`` is reached.
    """

    def compute_totals(df: DataFrame, rate: Column) -> list[float]:
        weighted = df.select((rate * F.col("weight")).alias("weight"), "membership")
        sum_exprs = (f"sum(weight * membership[{k}])" for k in range(len(targets)))
        return [total or 0.0 for total in weighted.selectExpr(*sum_exprs).first()]

    sizes = compute_totals(members, F.lit(1.0))
    active_groups = [
        k for k, target in enumerate(targets) if target is not None and sizes[k] > 0
    ]
    start = min(start, max_rate)
    members = members.withColumn("rate", F.lit(float(start)))
    if not active_groups:
        return members
    # The largest total membership of a row bounds the curvature, and hence the stable step size.
    total_membership = " + ".join(f"membership[{k}]" for k in active_groups)
    step_size = 2 / (1 + members.selectExpr(f"max({total_membership})").first()[0])

    rate, totals = F.col("rate"), [start * size for size in sizes]
    for step in range(1, max_steps + 1):
        residuals = {k: (totals[k] - targets[k]) / sizes[k] for k in active_groups}
        gradient = F.expr(
            " + ".join(f"membership[{k}] * {res!r}D" for k, res in residuals.items())
        )
        rate = F.least(
            F.greatest(rate - step_size * gradient, F.lit(0.0)), F.lit(max_rate)
        )
        if step % _CHECKPOINT_INTERVAL == 0:
            members, rate = store(members.withColumn("rate", rate)), F.col("rate")
        prev_totals, totals = totals, compute_totals(members, rate)
        if all(
            abs(totals[k] - prev_totals[k]) < tolerance * sizes[k]
            for k in active_groups
        ):
            break
    return members.withColumn("rate", rate)


def _compute_token_targets(
    members: DataFrame, domains: list[str], mixture: MixtureConfig
) -> list[float | None]:
    """Return token targets for each domain, each listed source and all other sources combined."""
    n_groups = len(domains) + len(mixture.source_shares) + 1
    in_group = [F.col("domain") == name for name in domains]
    in_group += [F.col("membership")[k] > 0 for k in range(len(domains), n_groups)]
    total, *present = (
        members.filter(F.col("weight") > 0)
        .agg(F.sum("weight"), *map(F.bool_or, in_group))
        .first()
    )
    budget = (total or 0) * mixture.token_share

    def allocate(weights: list[float], present: list[bool]) -> list[float | None]:
        groups = list(zip(weights, present))
        weight_sum = sum(w for w, exists in groups if exists)
        return [
            budget * w / weight_sum if exists and weight_sum else None
            for w, exists in groups
        ]

    by_domain = [mixture.domain_weights.get(name, 0.0) for name in domains]
    by_source = [
        *mixture.source_shares.values(),
        max(0, 1 - sum(mixture.source_shares.values())),
    ]
    return allocate(by_domain, present) + allocate(by_source, present[len(domains) :])
