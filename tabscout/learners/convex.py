"""Linear models and RBF support-vector machines, fitted with Newton's method until the gradient converges.

Each iteration solves for the Newton direction by conjugate gradients, at one pass over the blocks per Hessian-vector
product, and then runs a line search. Blocks therefore return one vector per class, plus one preconditioner matrix per
set. Multi-block sets are solved together in shared passes. A single-block set runs the same solver inside its task.

The kernel uses a Nystroem approximation with a few hundred landmark rows (Williams and Seeger, 2001). SVMs are trained
one-vs-rest, with the squared hinge or squared epsilon-insensitive loss (Chapelle, 2007). With few classes, each SVM
gets its own preconditioner. That matrix is its Hessian, so a step takes one pass and no Hessian-vector products.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscout.learners.arrays import softmax, uniform
from tabscout.learners.sets import Blocks, SetMetadata, TaskTracker, get_feature_matrix
from tabscout.operators.iteration import (
    Solver,
    sum_vectors_by_key,
    run_solvers_in_lockstep,
)
from tabscout.operators.neighbours import one_hot_squared_distance
from tabscout.operators.records import (
    Record,
    records_to_dataframe,
    map_records,
    records,
)
from tabscout.runtime import materialize

LANDMARKS = 300
TUBE = 0.1
# The preconditioner is a full matrix for up to this many dense columns, and diagonal for all other features.
MAX_DENSE = 512
# Up to this many classes, one Hessian per SVM is cheaper than the Hessian-vector products it avoids.
FEW_CLASSES = 4
MAX_PRODUCTS = 200
MAX_HALVINGS = 20
ROWS_PER_STEP = 2048
MODELS = """set_id bigint, n_classes int, loss string, centre array<double>, categories array<int>,
    landmarks array<double>, gamma double, weights array<double>, n_steps int, gradient double"""


class ConvexProblem(NamedTuple):
    """An objective of ``loss`` summed over the rows plus penalties, which scale with the row count if ``averaged``.

    The solver converges when the preconditioned gradient norm falls to ``tolerance`` times its initial value.
    """

    loss: str
    ridge: float = 0.0
    lasso: float = 0.0
    averaged: bool = False
    with_kernel: bool = False
    tolerance: float = 1e-6
    iterations: int = 200


def logistic(*, iterations: int, tolerance: float = 1e-5) -> ConvexProblem:
    return ConvexProblem(
        "logistic", ridge=1.0, tolerance=tolerance, iterations=iterations
    )


def least_squares(*, strength: float = 0.0, l1_share: float = 0.0) -> ConvexProblem:
    return ConvexProblem(
        "squares", strength * (1 - l1_share), strength * l1_share, averaged=True
    )


def kernel_svm(*, cost: float, tolerance: float = 1e-3) -> ConvexProblem:
    return ConvexProblem(
        "hinge", ridge=1 / (2 * cost), with_kernel=True, tolerance=tolerance
    )


def row_cells(problem: ConvexProblem, facts: SetMetadata) -> int:
    return facts.n_columns + 8 * (facts.n_classes + LANDMARKS * problem.with_kernel)


def fit(problem: ConvexProblem, blocks: Blocks, ledger: TaskTracker) -> DataFrame:
    """Fit one model per set and return ``MODELS`` rows, with the Newton step count and final relative gradient norm."""
    metadata = blocks.facts

    def sample_landmarks(block: Record) -> Iterator[Record]:
        set_metadata = metadata[block["set_id"]]
        is_sampled = (
            uniform(block["row_id"], set_metadata.seed)
            < problem.with_kernel * LANDMARKS / set_metadata.n_rows
        )
        yield {
            "set_id": block["set_id"],
            "x": get_feature_matrix(block)[is_sampled].ravel(),
        }

    def fit_block(block: Record) -> Iterator[Record]:
        set_id = block["set_id"]
        evaluator = _BlockEvaluator(block)
        check_timeout = ledger.timer()

        def evaluate_locally(
            requests: dict[int, _SolverRequest],
        ) -> dict[int, np.ndarray]:
            check_timeout()
            return {set_id: evaluator.answer(requests[set_id])}

        solver = _solver(
            problem, set_id, metadata[set_id], next(sample_landmarks(block))["x"]
        )
        yield run_solvers_in_lockstep({set_id: solver}, evaluate_locally)[set_id]

    if blocks.most == 1:
        return materialize(map_records(blocks.table, ledger.charged(fit_block), MODELS))

    def evaluate_block(
        requests: dict[int, _SolverRequest], block: Record
    ) -> Iterator[tuple[int, np.ndarray]]:
        if block["set_id"] in requests:
            yield block["set_id"], _BlockEvaluator(block).answer(
                requests[block["set_id"]]
            )

    def evaluate_distributed(
        requests: dict[int, _SolverRequest],
    ) -> dict[int, np.ndarray]:
        check_shared_timeout()
        return sum_vectors_by_key(
            blocks.table, ledger.charged(partial(evaluate_block, requests))
        )

    def try_solve(set_id: int) -> Solver[_SolverRequest, Record | None]:
        try:
            return (
                yield from _solver(
                    problem, set_id, metadata[set_id], landmarks_by_set[set_id]
                )
            )
        except ValueError as error:
            return ledger.fail([set_id], error)

    check_shared_timeout, landmarks_by_set = ledger.timer(len(metadata)), dict.fromkeys(
        metadata, np.empty(0)
    )
    if problem.with_kernel:
        sample_df = map_records(
            blocks.table,
            ledger.charged(sample_landmarks),
            "set_id bigint, x array<double>",
        )
        sample_df = (
            sample_df.filter("size(x) > 0")
            .groupBy("set_id")
            .agg(F.flatten(F.collect_list("x")).alias("x"))
        )
        landmarks_by_set |= {
            row["set_id"]: row["x"] for row in records(sample_df.toArrow())
        }
    models = run_solvers_in_lockstep(
        {set_id: try_solve(set_id) for set_id in metadata}, evaluate_distributed
    )
    return materialize(
        records_to_dataframe(
            blocks.table.sparkSession, filter(None, models.values()), MODELS
        )
    )


def score(model: Record, x: np.ndarray) -> np.ndarray:
    """Return class probabilities for the logistic loss, and otherwise per-class margins or predicted values."""
    weights = model["weights"].reshape(-1, max(model["n_classes"], 1))
    designs = (
        DesignMatrix(model, x[start : start + ROWS_PER_STEP])
        for start in range(0, len(x), ROWS_PER_STEP)
    )
    # Use einsum because matmul can round identical rows differently, depending on their position in the batch.
    margins = np.vstack(
        [design.times(weights, partial(np.einsum, "rn,no->ro")) for design in designs]
    )
    return softmax(margins, axis=1) if model["loss"] == "logistic" else margins


def importances(models: DataFrame) -> DataFrame:
    """Return each feature's mean absolute coefficient in linear models, keyed by ``column`` and category ``code``."""

    def compute_importances(model: Record) -> Iterator[Record]:
        sizes = np.array([*[1] * len(model["centre"]), *model["categories"]])
        column = np.arange(len(sizes)).repeat(sizes)
        code = np.arange(len(column)) - (sizes.cumsum() - sizes)[column]
        weights = np.abs(model["weights"].reshape(len(column) + 1, -1)[1:]).mean(axis=1)
        yield {
            "set_id": model["set_id"],
            "column": column,
            "code": code,
            "importance": weights,
        }

    return map_records(
        models,
        compute_importances,
        "set_id bigint, column int, code int, importance double",
    )


class DesignMatrix:
    """A model's design matrix: an intercept, then either numeric and one-hot features or RBF landmark similarities."""

    def __init__(self, model: Record, x: np.ndarray):
        n_numeric = len(model["centre"])
        dense = x[:, :n_numeric] - model["centre"]
        codes = x[:, n_numeric:]
        cardinalities = model["categories"]
        if len(model["landmarks"]):
            landmarks = model["landmarks"].reshape(-1, x.shape[1])
            centred = landmarks[:, :n_numeric] - model["centre"]
            sq_distances = (
                (dense**2).sum(axis=1)[:, None]
                - 2 * dense @ centred.T
                + (centred**2).sum(axis=1)
            )
            sq_distances = sq_distances.clip(min=0) + one_hot_squared_distance(
                codes[:, None], landmarks[:, n_numeric:]
            )
            dense = np.exp(-model["gamma"] * sq_distances)
            codes = codes[:, :0]
            cardinalities = []
        self.dense = np.hstack([np.ones((len(x), 1)), dense])
        offsets = np.cumsum([self.dense.shape[1], *cardinalities])
        self.width = int(offsets[-1])
        self.ones = np.where(codes >= 0, codes + offsets[:-1], self.width).astype(int).T

    def times(self, weights: np.ndarray, matmul: Callable = np.matmul) -> np.ndarray:
        padded = np.vstack([weights, np.zeros(weights.shape[1])])
        return matmul(self.dense, weights[: self.dense.shape[1]]) + sum(
            padded[indices] for indices in self.ones
        )

    def transposed_times(
        self, values: np.ndarray, dense: np.ndarray | None = None
    ) -> np.ndarray:
        n_outputs = values.shape[1]
        sums = np.zeros((self.width + 1, n_outputs))
        for indices in self.ones:
            np.add.at(
                sums.ravel(),
                (indices[:, None] * n_outputs + np.arange(n_outputs)).ravel(),
                values.ravel(),
            )
        sums[: self.dense.shape[1]] = (
            self.dense if dense is None else dense
        ).T @ values
        return sums[:-1]


class _SolverRequest(NamedTuple):
    """A request for data moments, the gradient at ``weights``, or the Hessian at ``weights`` times ``direction``."""

    model: Record
    weights: np.ndarray | None = None
    direction: np.ndarray | None = None


class _BlockEvaluator:
    """Evaluates solver requests on a single block."""

    def __init__(self, block: Record):
        self.x = get_feature_matrix(block)
        self.y = block["y"][:, None]
        self.weight = block["weight"][:, None]
        self.design = None

    def answer(self, request: _SolverRequest) -> np.ndarray:
        model, weights, direction = request
        if weights is None:
            numeric, codes = np.hsplit(self.x, [model["n_numbers"]])
            return np.array(
                [
                    self.y.sum(),
                    np.count_nonzero(codes >= 0),
                    (numeric**2).sum(),
                    *numeric.sum(axis=0),
                ]
            )
        design = self.design = self.design or DesignMatrix(model, self.x)
        loss, gradient, curvature = self._derivatives(model, design.times(weights))
        if direction is not None:
            hessian_product = curvature * design.times(direction)
            if model["loss"] == "logistic":
                hessian_product -= curvature * hessian_product.sum(
                    axis=1, keepdims=True
                )
            return design.transposed_times(self.weight * hessian_product).ravel()
        if model["loss"] == "logistic":
            curvature = curvature * (1 - curvature)
        mean_curvature = self.weight * curvature.mean(axis=1, keepdims=True)
        # With two classes, the one-vs-rest SVMs are symmetric, so the mean curvature is exact for both.
        gram_weights = (
            self.weight * curvature
            if model["few_machines"] and model["n_classes"] > 2
            else mean_curvature
        )
        grams = [
            _upper_gram(design.dense[:, :MAX_DENSE], row_weights)
            for row_weights in gram_weights.T
        ]
        sums = design.transposed_times(self.weight * gradient), design.transposed_times(
            mean_curvature, design.dense**2
        )
        return np.concatenate(
            [[(self.weight * loss).sum()], *map(np.ravel, sums), *grams]
        )

    def _derivatives(
        self, model: Record, margins: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the loss and its first and second derivatives at each margin.

        For the logistic loss, class probabilities are returned in place of the second derivative.
        """
        is_class = self.y == np.arange(model["n_classes"])
        if model["loss"] == "logistic":
            margins = margins - margins.max(axis=1, keepdims=True)
            log_probs = margins - np.log(np.exp(margins).sum(axis=1, keepdims=True))
            probs = np.exp(log_probs)
            return -log_probs * is_class, probs - is_class, probs
        if model["n_classes"]:
            error = np.where(
                is_class, np.minimum(margins - 1, 0), np.maximum(margins + 1, 0)
            )
        else:
            error = margins - (self.y - model["offset"])
            error -= error.clip(-TUBE, TUBE) if model["loss"] == "hinge" else 0
        return error**2 / 2, error, (error != 0) | (model["loss"] == "squares")


def _upper_gram(x: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Return the flattened upper triangle of the weighted Gram matrix, skipping zero-weight rows."""
    active = weight > 0
    scaled = x[active] * np.sqrt(weight[active, None])
    return (scaled.T @ scaled)[np.tri(x.shape[1], dtype=bool).T]


def _inverse_matrix_root(upper: np.ndarray, penalty_matrix: np.ndarray) -> np.ndarray:
    """Return ``root`` such that ``root.T @ root`` inverts the sum of an ``_upper_gram`` and a symmetric matrix."""
    gram = np.zeros_like(penalty_matrix)
    gram[np.tri(len(gram), dtype=bool).T] = upper
    gram += np.triu(gram, 1).T + penalty_matrix
    scale = np.sqrt(np.where(gram.diagonal() > 0, gram.diagonal(), 1.0))
    return (
        np.linalg.inv(
            np.linalg.cholesky(
                gram / np.outer(scale, scale) + 1e-10 * np.eye(len(scale))
            )
        )
        / scale
    )


def _solver(
    problem: ConvexProblem, set_id: int, facts: SetMetadata, landmarks: np.ndarray
) -> Solver[_SolverRequest, Record]:
    """Centre the numeric features, set the kernel's gamma to ``1 / (n_features * X.var())``, and fit the model."""
    model = facts._asdict() | {"set_id": set_id, "loss": problem.loss}
    mean_target, mean_one_hot_count, mean_sq_norm, *centre = (
        yield _SolverRequest(model)
    ) / facts.n_rows
    inv_gamma = (
        mean_one_hot_count
        + mean_sq_norm
        - (mean_one_hot_count + sum(centre)) ** 2 / facts.n_features
    )
    basis = np.unique(landmarks.reshape(-1, facts.n_columns), axis=0)
    model |= {
        "centre": np.array(centre),
        "landmarks": basis.ravel(),
        "gamma": 1 / inv_gamma if inv_gamma > 0 else 1.0,
    }
    model["offset"] = 0.0 if facts.n_classes else mean_target
    model["few_machines"] = problem.loss == "hinge" and facts.n_classes <= FEW_CLASSES

    ridge, lasso = (
        factor * (facts.n_rows if problem.averaged else 1)
        for factor in (problem.ridge, problem.lasso)
    )
    design = DesignMatrix(model, basis)
    penalty_matrix = np.eye(min(design.dense.shape[1], MAX_DENSE))
    if len(basis):
        # The diagonal jitter only keeps the matrix invertible when landmarks are nearly identical.
        penalty_matrix[1:, 1:] = design.dense[:, 1:] + 1e-8 * penalty_matrix[1:, 1:]
    penalty_matrix[0, 0] = 1e-8
    # Without regularisation, damp the one-hot features so that the numeric features explain as much as possible.
    penalty = _Penalty(
        ridge * penalty_matrix, ridge, lasso, damping=ridge or facts.n_rows
    )
    weights, n_steps, grad_ratio = yield from _newton(
        problem, model, penalty, (design.width, max(facts.n_classes, 1))
    )
    weights[0] += model["offset"]
    return model | {
        "weights": weights.ravel(),
        "n_steps": n_steps,
        "gradient": grad_ratio,
    }


class _Penalty(NamedTuple):
    """A quadratic penalty plus an L1 penalty.

    The quadratic term uses the matrix ``leading`` for the first weights and the scalar ``ridge`` for the rest.
    ``lasso`` applies to all weights except the intercept.
    """

    leading: np.ndarray
    ridge: float
    lasso: float
    damping: float

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.vstack(
            [
                self.leading @ weights[: len(self.leading)],
                self.ridge * weights[len(self.leading) :],
            ]
        )


class _Iterate(NamedTuple):
    """Solver state: weights, objective value, minimum-norm subgradient, mask of ``free`` weights and preconditioner."""

    weights: np.ndarray
    value: float
    slope: np.ndarray
    free: np.ndarray
    rescale: Callable[[np.ndarray], np.ndarray]


def _evaluate(
    model: Record, penalty: _Penalty, weights: np.ndarray
) -> Solver[_SolverRequest, _Iterate]:
    sums = np.asarray_chkfinite((yield _SolverRequest(model, weights)))
    (loss,), gradient, diagonal, grams = np.split(
        sums, np.cumsum([1, weights.size, len(weights)])
    )
    lasso = penalty.lasso * (np.arange(len(weights)) > 0)[:, None]
    objective = (
        loss
        + np.vdot(weights, penalty.times(weights)) / 2
        + (lasso * np.abs(weights)).sum()
    )
    gradient = gradient.reshape(weights.shape) + penalty.times(weights)
    gradient = np.where(
        weights == 0,
        gradient - gradient.clip(-lasso, lasso),
        gradient + lasso * np.sign(weights),
    )
    is_free = (lasso == 0) | (weights != 0) | (gradient != 0)

    n_dense = len(penalty.leading)
    roots = [
        _inverse_matrix_root(upper, penalty.leading)
        for upper in grams.reshape(-1, n_dense * (n_dense + 1) // 2)
    ]
    diagonal = diagonal[n_dense:, None] + penalty.damping

    def precondition(residual: np.ndarray) -> np.ndarray:
        dense_parts = [
            root.T @ (root @ part)
            for root, part in zip(roots, np.hsplit(residual[:n_dense], len(roots)))
        ]
        return is_free * np.vstack(
            [np.hstack(dense_parts), residual[n_dense:] / diagonal]
        )

    return _Iterate(weights, objective, gradient, is_free, precondition)


def _newton(
    problem: ConvexProblem, model: Record, penalty: _Penalty, shape: tuple
) -> Solver[_SolverRequest, tuple]:
    """Run Newton's method with backtracking line search. Return the weights, step count and relative gradient norm."""
    iterate, initial_sq_norm = (
        yield from _evaluate(model, penalty, np.zeros(shape))
    ), None
    for n_steps in range(problem.iterations + 1):
        sq_norm = np.vdot(iterate.slope, iterate.rescale(iterate.slope))
        initial_sq_norm = initial_sq_norm or sq_norm or 1.0
        if (
            sq_norm
            <= max(problem.tolerance**2 * initial_sq_norm, 1e-15 * iterate.value)
            or n_steps == problem.iterations
        ):
            break
        direction = yield from _newton_direction(model, penalty, iterate)
        for n_halvings in range(MAX_HALVINGS):
            weights = iterate.weights + direction / 2**n_halvings
            if penalty.lasso:
                # Project onto the current orthant: weights that would change sign are set to zero.
                weights[1:] *= (
                    weights
                    * np.where(iterate.weights == 0, -iterate.slope, iterate.weights)
                    > 0
                )[1:]
            candidate = yield from _evaluate(model, penalty, weights)
            if candidate.value < iterate.value + 1e-4 * min(
                np.vdot(iterate.slope, weights - iterate.weights), 0
            ):
                iterate = candidate
                break
        else:
            break
    return iterate.weights, n_steps, np.sqrt(sq_norm / initial_sq_norm)


def _newton_direction(
    model: Record, penalty: _Penalty, iterate: _Iterate
) -> Solver[_SolverRequest, np.ndarray]:
    """Solve for the Newton direction by preconditioned conjugate gradients, to 10% of the initial residual norm.

    If the preconditioner is the exact Hessian, the direction is returned without iterating.
    """
    direction = np.zeros_like(iterate.weights)
    residual = -iterate.slope
    search_dir = iterate.rescale(residual)
    if model["few_machines"] and len(search_dir) == len(penalty.leading):
        return search_dir
    sq_norm = initial_sq_norm = np.vdot(residual, search_dir)
    for _ in range(MAX_PRODUCTS):
        product = (yield _SolverRequest(model, iterate.weights, search_dir)).reshape(
            search_dir.shape
        )
        product = iterate.free * (product + penalty.times(search_dir))
        if (curvature := np.vdot(search_dir, product)) <= 0:
            return direction if direction.any() else search_dir
        direction = direction + sq_norm / curvature * search_dir
        residual = residual - sq_norm / curvature * product
        preconditioned = iterate.rescale(residual)
        prev_sq_norm = sq_norm
        if (sq_norm := np.vdot(residual, preconditioned)) <= 0.01 * initial_sq_norm:
            break
        search_dir = preconditioned + sq_norm / prev_sq_norm * search_dir
    return direction
