"""Benchmarked learners and their hyperparameters. A name refers to the same learner in every report."""

from collections.abc import Mapping
from typing import Literal, NamedTuple

from tabscout.settings import CLASSIFICATION


class Learner(NamedTuple):
    """A named algorithm ``family`` with its parameters and the ``scaling`` applied to its numeric features."""

    name: str
    family: str
    params: Mapping[str, float | bool | None]
    scaling: Literal["none", "centre", "standard"] = "none"


# These boosters split only at quantiles, whereas plain gradient boosting can also isolate a rare outlier.
_BINNED_PARAMS = {"edge_cuts": False}
_STOCHASTIC_PARAMS = {
    "row_share": 0.9,
    "feature_share": 0.85,
    "min_weight": 1,
    **_BINNED_PARAMS,
}
_HISTOGRAM_PARAMS = {
    "rounds": 100,
    "depth": 6,
    "rate": 0.06,
    "min_rows": 20,
    **_BINNED_PARAMS,
}

RANKER = Learner(
    "ranker",
    "boosting",
    {"rounds": 220, "depth": 5, "rate": 0.05, **_STOCHASTIC_PARAMS, "min_weight": 3},
)
BASELINE_BOOSTING = Learner(
    "boosting",
    "boosting",
    {"rounds": 220, "depth": 5, "rate": 0.05, **_STOCHASTIC_PARAMS},
)
STACKED_LEARNERS = (
    Learner("forest", "forest", {"trees": 250, "balanced": True}),
    Learner(
        "boosting",
        "boosting",
        {"rounds": 160, "depth": 4, "rate": 0.06, **_STOCHASTIC_PARAMS},
    ),
)
STACKING_BLENDER = Learner("logistic_regression", "logistic", {"iterations": 1200})
PRECISE_LOGISTIC = Learner(
    "logistic_regression",
    "logistic",
    {"iterations": 1200, "balanced": True, "tolerance": 1e-10},
    "standard",
)
QUICK_FOREST = Learner("random_forest", "forest", {"trees": 50})


def cross_validation_pool(task: str) -> dict[str, Learner]:
    """Return the full benchmark pool, whose scores are used to train the recommender."""
    is_classification = task == CLASSIFICATION
    rounds = 220 if is_classification else 260
    return _index_by_name(
        (
            Learner(
                "logistic_regression",
                "logistic",
                {"iterations": 1200, "balanced": True},
                "standard",
            )
            if is_classification
            else Learner(
                "elastic_net",
                "elastic_net",
                {"strength": 0.05, "l1_share": 0.2},
                "standard",
            )
        ),
        Learner("random_forest", "forest", {"trees": 220}),
        Learner("extra_trees", "forest", {"trees": 220, "random_cuts": True}),
        Learner("histogram_boosting", "boosting", _HISTOGRAM_PARAMS),
        Learner("kernel_svm", "kernel_svm", {"cost": 1.0}, "standard"),
        Learner("knn", "knn", {"neighbours": 7}, "standard"),
        Learner(
            "stochastic_boosting",
            "boosting",
            {"rounds": rounds, "depth": 6, "rate": 0.05, **_STOCHASTIC_PARAMS},
        ),
    )


def holdout_pool(task: str) -> dict[str, Learner]:
    """Return the fast pool, used to validate a recommendation on a single holdout split."""
    sampling_params = _STOCHASTIC_PARAMS | {"feature_share": 0.9}
    return _index_by_name(
        _build_linear_learner(task, iterations=400),
        Learner("random_forest", "forest", {"trees": 120, "depth": 10}),
        Learner(
            "gradient_boosting", "boosting", {"rounds": 100, "depth": 3, "rate": 0.1}
        ),
        Learner("decision_tree", "tree", {"depth": 8}),
        Learner(
            "stochastic_boosting",
            "boosting",
            {"rounds": 80, "depth": 4, "rate": 0.1, **sampling_params},
        ),
    )


def selectable_pool(task: str) -> dict[str, Learner]:
    """Return the untuned learners that a user can choose from."""
    return _index_by_name(
        _build_linear_learner(task, iterations=1000),
        Learner("decision_tree", "tree", {}),
        Learner("random_forest", "forest", {"trees": 100}),
        holdout_pool(task)["gradient_boosting"],
        Learner("histogram_boosting", "boosting", _HISTOGRAM_PARAMS),
        Learner(
            "stochastic_boosting",
            "boosting",
            _HISTOGRAM_PARAMS | {"rate": 0.3, "min_rows": 1, "min_weight": 1},
        ),
        Learner("kernel_svm", "kernel_svm", {"cost": 1.0}),
        Learner("knn", "knn", {"neighbours": 5}),
        Learner("naive_bayes", "naive_bayes", {}, "centre"),
    )


def _build_linear_learner(task: str, iterations: int) -> Learner:
    """Build the linear learner for ``task``, with centred features.

    Centring doesn't change predictions, but keeps the fit numerically stable for large values with low variance.
    """
    if task == CLASSIFICATION:
        return Learner(
            "logistic_regression", "logistic", {"iterations": iterations}, "centre"
        )
    return Learner("linear_regression", "least_squares", {}, "centre")


def _index_by_name(*learners: Learner) -> dict[str, Learner]:
    return {learner.name: learner for learner in learners}
