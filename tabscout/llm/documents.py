"""Column expressions over documents, and carrying a caller's columns through an operator."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def text_digest(text: Column) -> Column:
    """16 bytes that stand for a text in joins, where ids can't because they may be null or repeated."""
    # A key that is known not to be null gets no inferred filter, so two joins on it can share one shuffle.
    return F.coalesce(F.substring(F.unhex(F.sha2(text, 256)), 1, 16), F.lit(b""))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, even where ``body`` reads it inside a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_fields(frame: DataFrame, record: Column) -> DataFrame:
    """Add the fields of a costly struct as columns. A later filter on them doesn't compute it again."""
    return frame.select("*", F.inline(F.array(record)))


def packed(docs: DataFrame, **columns: Column) -> DataFrame:
    """The caller's columns inside the struct ``row``, where no working column can clash with them."""
    return docs.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items())
    )


def isolate_inputs(docs: DataFrame, *inputs: str) -> DataFrame:
    """An operator's ``inputs`` beside the struct ``row``, from which the rows come back without anything replaced."""
    return packed(docs, **{name: F.col(name) for name in inputs})


def unpack_columns(frame: DataFrame, *results: str) -> DataFrame:
    """The columns that ``packed`` put away, then the ``results``, which replace those of the same name."""
    replaced = {name.lower() for name in results}
    carried = [
        name
        for name in frame.schema["row"].dataType.names
        if name.lower() not in replaced
    ]
    return frame.select(*(F.col("row")[name].alias(name) for name in carried), *results)
