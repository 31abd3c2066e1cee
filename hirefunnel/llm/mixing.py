"""Resample a corpus to target domain weights using probabilistic domain assignments.

A document with n tokens, posteriors p and sampling rate r contributes r * n * p to the expected tokens per domain. The
rates minimize the squared error between those totals and their targets, subject to 0 <= r <= max_rate. They start
uniform and are fitted by accelerated projected gradient descent (Beck and Teboulle, 2009), so they change only as much
as the targets require. Each step runs one aggregation and collects only one total per domain to the driver.

Each domain's squared error is divided by the larger of its target and its corpus token count, and each document's
gradient by its token count. Because posteriors sum to 1, this scaling makes a step size of 1 stable on any data.
"""

import warnings
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    struct,
)

from hirefunnel.llm.domains import train_domain_classifier
from hirefunnel.llm.learning import hash_uniform
from hirefunnel.llm.staging import stage_to_parquet, row_struct
from hirefunnel.session import materialize

_STEPS_PER_CHECKPOINT = 10


class MixtureConfig(NamedTuple):
    """Target token share per domain, for a mixture `scale` times the size of the corpus.

    Domains missing from `weights` have a target of zero. Weights of domains unknown to the classifier are redistributed
    proportionally; if no weight remains, every document keeps the rate `scale`. Optimization stops when every domain
    is within `tolerance` times the mixture size of its target, or when progress stalls.
    """

    weights: Mapping[str, float]
    scale: float = 1.0
    max_rate: float = 4.0
    tolerance: float = 1e-3
    max_steps: int = 200
    seed: int = 0


class DescentStep(NamedTuple):
    momentum: float
    pull: tuple[float, ...]


class RateFit(NamedTuple):
    """The descent steps that determine any document's sampling rate, and the resulting token totals per domain."""

    recipe: MixtureConfig
    steps: tuple[DescentStep, ...]
    targets: dict[str, float]
    expected: dict[str, float]

    def rate(self, posteriors: Column) -> Column:
        return _apply_descent_steps(
            _initial_rates(self.recipe), posteriors, self.steps, self.recipe.max_rate
        )["rate"]


def build_mixing_plan(
    docs_df: DataFrame, labels_df: DataFrame, n_tokens: Column, config: MixtureConfig
) -> DataFrame:
    """Return `n_tokens`, `domains` (a probability map), `rate` and `copies` for each row (`doc_id`, `text`).

    The domain classifier is trained on `labels_df` (`doc_id`, `domain`), and `n_tokens` is evaluated on `docs_df`.
    `copies` is the rate stochastically rounded using a hash of ID and text, so it equals the rate in expectation. Null
    or negative token counts become 0; these documents and null texts are assigned rates as usual. Duplicate rows are
    counted separately and get the same rate. Other columns are ignored.
    """
    return _build_plan(docs_df, labels_df, n_tokens, config, col("doc_id"))


def mix_documents(
    docs_df: DataFrame, labels_df: DataFrame, n_tokens: Column, config: MixtureConfig
) -> DataFrame:
    """Repeat each row `copies` times, as computed by `build_mixing_plan`, preserving all columns."""
    plan_df = _build_plan(docs_df, labels_df, n_tokens, config, row_struct())
    return plan_df.select(
        "row", explode(array_repeat(lit(0), col("copies").cast("int")))
    ).select("row.*")


def fit_rates(
    scored_df: DataFrame, domains: Sequence[str], config: MixtureConfig
) -> RateFit:
    """Fit sampling rates for documents (`n_tokens`, `posteriors`). Warns if not converged within `max_steps`."""
    if (
        min(config.weights.values(), default=0) < 0
        or not 0 <= config.scale <= config.max_rate
    ):
        raise ValueError(
            "Weights must not be negative, and the scale must lie between 0 and the greatest rate"
        )
    weights = np.array([config.weights.get(domain, 0.0) for domain in domains])
    if not weights.any():
        return RateFit(config, (), {}, {})

    state_df = scored_df.select(
        "n_tokens", "posteriors", _initial_rates(config).alias("rates")
    )
    corpus_tokens = _sum_domain_tokens(state_df, lit(1.0), len(domains))
    targets = config.scale * corpus_tokens.sum() * weights / weights.sum()
    abs_tolerance = config.tolerance * targets.sum()
    step_sizes = 1 / np.maximum(np.maximum(corpus_tokens, targets), 1e-9)
    history = [config.scale * corpus_tokens] * 2
    steps = []
    checkpoint_step = 0
    while np.abs(targets - history[-1]).max() > abs_tolerance and not _has_stalled(
        history, abs_tolerance
    ):
        if len(steps) == config.max_steps:
            warnings.warn(
                f"The mixture was still improving after {config.max_steps} steps",
                stacklevel=2,
            )
            break
        momentum = len(steps) / (len(steps) + 3)
        lookahead_totals = history[-1] + momentum * (history[-1] - history[-2])
        steps.append(
            DescentStep(
                momentum, tuple(((targets - lookahead_totals) * step_sizes).tolist())
            )
        )
        rates = _apply_descent_steps(
            col("rates"), col("posteriors"), steps[checkpoint_step:], config.max_rate
        )
        if len(steps) - checkpoint_step == _STEPS_PER_CHECKPOINT:
            state_df = materialize(state_df.withColumn("rates", rates))
            rates = col("rates")
            checkpoint_step = len(steps)
        history.append(_sum_domain_tokens(state_df, rates["rate"], len(domains)))
    return RateFit(
        config,
        tuple(steps),
        dict(zip(domains, targets.tolist())),
        dict(zip(domains, history[-1].tolist())),
    )


def _build_plan(
    docs_df: DataFrame,
    labels_df: DataFrame,
    n_tokens: Column,
    config: MixtureConfig,
    passthrough_col: Column,
) -> DataFrame:
    classifier = train_domain_classifier(docs_df, labels_df, seed=config.seed)
    scored_df = docs_df.select(
        passthrough_col,
        greatest(n_tokens.cast("bigint"), lit(0)).alias("n_tokens"),
        classifier.posteriors(docs_df.sparkSession, col("text")).alias("posteriors"),
        hash_uniform(lit(config.seed), col("doc_id"), col("text")).alias("draw"),
    )
    scored_df = stage_to_parquet(scored_df, "mixing")
    fit = fit_rates(scored_df, classifier.domains, config)
    domain_names = array(*map(lit, classifier.domains)).cast("array<string>")
    return scored_df.withColumn("rate", fit.rate(col("posteriors"))).select(
        *scored_df.columns[:2],
        map_from_arrays(domain_names, "posteriors").alias("domains"),
        "rate",
        floor(col("rate") + col("draw")).alias("copies"),
    )


def _initial_rates(config: MixtureConfig) -> Column:
    return struct(
        lit(float(config.scale)).alias("rate"),
        lit(float(config.scale)).alias("previous"),
    )


def _apply_descent_steps(
    rates: Column, posteriors: Column, steps: Sequence[DescentStep], max_rate: float
) -> Column:
    """Apply `steps` to a document's (`rate`, `previous`) struct, clipping the rate to [0, `max_rate`] at each step."""
    if not steps:
        return rates

    def apply_step(rates: Column, step: Column) -> Column:
        lookahead_rate = rates["rate"] + step["momentum"] * (
            rates["rate"] - rates["previous"]
        )
        updated_rate = sum(
            (
                posteriors[domain_idx] * step["pull"][domain_idx]
                for domain_idx in range(len(steps[0].pull))
            ),
            lookahead_rate,
        )
        clipped_rate = least(greatest(updated_rate, lit(0.0)), lit(float(max_rate)))
        return struct(clipped_rate.alias("rate"), rates["rate"].alias("previous"))

    step_literals = [
        f"named_struct('momentum', {step.momentum!r}D, 'pull', array({', '.join(f'{update!r}D' for update in step.pull)}))"
        for step in steps
    ]
    return aggregate(expr(f"array({', '.join(step_literals)})"), rates, apply_step)


def _sum_domain_tokens(
    state_df: DataFrame, rate: Column, num_domains: int
) -> np.ndarray:
    weighted_df = state_df.select(
        (rate * col("n_tokens")).alias("tokens"), "posteriors"
    )
    sum_exprs = (
        f"coalesce(sum(tokens * posteriors[{domain_idx}]), 0D)"
        for domain_idx in range(num_domains)
    )
    return np.array(weighted_df.selectExpr(*sum_exprs).first())


def _has_stalled(history: list[np.ndarray], abs_tolerance: float) -> bool:
    """Return whether the totals have plateaued over recent steps, as happens when a target is infeasible."""
    return len(history) > 6 and np.ptp(history[-5:], axis=0).max() <= abs_tolerance / 4
