"""Column expressions that convert scores to ranking labels and probabilities."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from tabscout.functions.values import finite

# Relevance grade assigned to a score of 1.
RELEVANCE_SCALE = 20
# Fast mode penalizes a run by COST_RATE per log-second, weighting inference time more than training time.
COST_RATE = 0.05
INFERENCE_WEIGHT = 5.0


def cost_penalty(training_time: Column, inference_time: Column) -> Column:
    """Compute the score penalty for training and inference time. Missing and negative times count as zero."""
    training, inference = (
        F.greatest(finite(time), F.lit(0.0)) for time in (training_time, inference_time)
    )
    return COST_RATE * F.log1p(training + INFERENCE_WEIGHT * inference)


def relevance_grade(score: Column) -> Column:
    """Convert a score to a non-negative integer relevance grade, rounding half to even."""
    return F.greatest(F.rint(RELEVANCE_SCALE * score), F.lit(0.0)).try_cast("bigint")


def softmax(score: Column, window: WindowSpec) -> Column:
    """Compute the softmax of scores over a window, subtracting the maximum to avoid overflow."""
    weight = F.exp(score - F.max(score).over(window))
    return weight / F.sum(weight).over(window)
