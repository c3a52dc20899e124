"""Grid search over forest hyperparameters, evaluated by rank stability and AUC against labels."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product
from typing import NamedTuple

import pyarrow.compute as pc
from pyspark.sql import functions as F

from spendrisk.config import (
    BEHAVIORAL_FEATURES,
    DEFAULT_SETTINGS,
    MODEL_FEATURES,
    Settings,
)
from spendrisk.functions.sql_text import round_for_comparison, stack
from spendrisk.model import Forest
from spendrisk.operators.cohorts import Cohorts
from spendrisk.operators.features import with_percentile_ranks
from spendrisk.operators.forest import ForestSpec, fit_forests, path_length
from spendrisk.operators.labels import with_auc_contributions
from spendrisk.operators.split import TEST, TRAIN

FEATURE_SETS = {
    "all": MODEL_FEATURES,
    "without_geography": BEHAVIORAL_FEATURES,
    "financial_strain": (
        "spending_cv",
        "dti_ratio",
        "estimated_savings_rate",
        "distress_txn_count",
        "gambling_spend_ratio",
        "financial_discipline_score",
    ),
}

# Minimum rank correlation between forests with different seeds for a candidate to count as stable.
STABILITY_THRESHOLD = 0.9


class HyperparameterSet(NamedTuple):
    """One hyperparameter combination in the search grid."""

    feature_set: str
    sample_size: int
    n_trees: int


DEFAULT_GRID = tuple(
    HyperparameterSet(*params)
    for params in product(FEATURE_SETS, (128, 256), (50, 150))
)


class Trial(NamedTuple):
    """A candidate's fitted forest and evaluation metrics. Undefined metrics are None."""

    candidate: HyperparameterSet
    forest: Forest
    stability: float | None
    train_auc: float | None
    test_auc: float | None


def run_trials(
    labeled: Cohorts,
    grid: Sequence[HyperparameterSet] = DEFAULT_GRID,
    settings: Settings = DEFAULT_SETTINGS,
) -> list[Trial]:
    """Fit each candidate on the train cohort with two seeds and score every `(point, label)` row.

    Stability is the rank correlation between the two forests' scores on the test cohort.
    """
    seeds = (settings.seed, settings.seed + 1)
    forests = _fit_grid_forests(labeled, grid, seeds, settings)
    spark = labeled.rows.sparkSession
    path_lengths = {
        f"length_{i}_{run}": path_length(spark, forests[candidate, seed])
        for i, candidate in enumerate(grid)
        for run, seed in enumerate(seeds)
    }
    scored = (
        labeled.with_columns(path_lengths)
        .select("client_id", "label", *path_lengths)
        .stored()
    )

    stack_rows = (
        (f"cohort || '/{i}'", f"length_{i}_0", f"length_{i}_1")
        for i in range(len(grid))
    )
    unpivoted_df = scored.rows.selectExpr(
        "client_id", "label", stack(stack_rows, "trial", "first", "second")
    )
    trial_cohorts = Cohorts(
        unpivoted_df.withColumnRenamed("trial", "cohort"), scored.n_rows * len(grid)
    )
    rank_exprs = {
        "first_rank": round_for_comparison("first"),
        "second_rank": round_for_comparison("second"),
    }
    ranked = with_percentile_ranks(trial_cohorts, rank_exprs).stored_if_large()
    stddev_product = "sqrt(var_pop(first_rank) * var_pop(second_rank))"
    metrics_df = (
        with_auc_contributions(ranked, {"auc": "-first_rank"})
        .groupBy("cohort")
        .agg(
            F.expr(
                f"try_divide(covar_pop(first_rank, second_rank), {stddev_product}) AS stability"
            ),
            F.expr("avg(auc) AS auc"),
        )
    )
    metrics_by_cohort = {row.cohort: row for row in metrics_df.collect()}
    results = []
    for i, candidate in enumerate(grid):
        train = metrics_by_cohort[f"{TRAIN}/{i}"]
        test = metrics_by_cohort[f"{TEST}/{i}"]
        forest = forests[candidate, settings.seed]
        results.append(Trial(candidate, forest, test.stability, train.auc, test.auc))
    return results


def select_best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the stable trial with the highest train AUC, falling back to the most stable trial.

    Test labels are not used for selection, so the selected `test_auc` remains unbiased.
    """
    stable_trials = [
        trial for trial in trials if (trial.stability or 0) >= STABILITY_THRESHOLD
    ]
    if stable_trials:
        return max(
            stable_trials, key=lambda trial: (trial.train_auc or 0, trial.stability)
        )
    return max(trials, key=lambda trial: trial.stability or 0)


def _fit_grid_forests(
    labeled: Cohorts,
    grid: Sequence[HyperparameterSet],
    seeds: Sequence[int],
    settings: Settings,
) -> dict[tuple[HyperparameterSet, int], Forest]:
    """Fit all forests in one job. Trees are independent, so smaller forests reuse the first n."""
    n_train = labeled.sizes().get(TRAIN, 0)
    max_trees = max(candidate.n_trees for candidate in grid)
    spec_keys = list(
        dict.fromkeys((c.feature_set, c.sample_size, s) for c in grid for s in seeds)
    )
    specs = [
        ForestSpec(
            n_train,
            replace(settings, seed=seed, sample_size=sample_size, n_trees=max_trees),
            TRAIN,
            tuple(map(MODEL_FEATURES.index, FEATURE_SETS[feature_set])),
        )
        for feature_set, sample_size, seed in spec_keys
    ]
    full_forests = dict(zip(spec_keys, fit_forests(labeled.rows, specs)))
    forests = {}
    for candidate, seed in product(grid, seeds):
        full_forest = full_forests[candidate.feature_set, candidate.sample_size, seed]
        nodes = full_forest.nodes.filter(pc.field("tree_id") < candidate.n_trees)
        forests[candidate, seed] = Forest(nodes, full_forest.sample_size)
    return forests
