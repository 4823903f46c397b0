"""Heuristics for inferring a dataset's target column and task type."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabscout.settings import CLASSIFICATION, REGRESSION

# Common target column names, highest priority first.
TARGET_NAMES = (
    "target",
    "label",
    "class",
    "y",
    "output",
    "prediction",
    "response",
    "outcome",
)

MAX_NUMERIC_CLASSES = 20
MIN_ROWS_PER_CLASS = 5


def parse_single_target(target_list: Column) -> Column:
    """Return the only name in a comma-separated target list, or null if there are several or none."""
    trimmed = F.transform(
        F.split(target_list, ","),
        lambda name: F.regexp_replace(name, r"(?U)\A\s+|\s+\z", ""),
    )
    names = F.array_remove(trimmed, "")
    return F.when(F.size(names) == 1, F.get(names, 0))


def target_priority(col_name: Column, col_index: Column) -> Column:
    """Build a sort key that is highest for the most likely target. Ties in name priority go to the last column."""
    name_priority = F.array_position(
        F.reverse(F.lit(list(TARGET_NAMES))), F.lower(col_name)
    )
    return F.struct(name_priority.alias("telling"), col_index.alias("col_no"))


def guess_target_index(columns: Sequence[str]) -> int:
    """Return the index of the most likely target column, using the same ordering as ``target_priority``."""
    priorities = {
        name: rank for rank, name in enumerate(reversed(TARGET_NAMES), start=1)
    }
    return max(
        range(len(columns)),
        key=lambda col_index: (
            priorities.get(columns[col_index].lower(), 0),
            col_index,
        ),
    )


def guess_target(columns: Sequence[str]) -> str:
    return columns[guess_target_index(columns)]


def task_type(is_numeric: Column, n_unique: Column, n_labelled_rows: Column) -> Column:
    """Infer classification or regression from the target's type and cardinality.

    A numeric target implies classification only if it is empty or has a few distinct values that repeat often.
    A non-numeric target always implies classification.
    """
    is_low_cardinality = (n_unique <= MAX_NUMERIC_CLASSES) & (
        n_unique * MIN_ROWS_PER_CLASS < n_labelled_rows
    )
    return F.when(
        ~is_numeric | (n_unique == 0) | is_low_cardinality, CLASSIFICATION
    ).otherwise(REGRESSION)


def is_classification() -> Column:
    return F.col("task_type") == CLASSIFICATION
