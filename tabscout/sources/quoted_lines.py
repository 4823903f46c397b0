"""Read records with multiline quoted fields in parallel, without assigning a whole file to one task.

Spark splits a file at line breaks without knowing whether they are inside quotes. Each line either sets, preserves or
toggles the quote state, so the state can be recovered with a running count: first over the lines in each chunk (the
``run`` column), then over the chunks in each file.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tabscout.runtime import RECORDS_PER_RUN, materialize

_BYTE_ORDER_MARK_BYTES = 3


class UnclosedQuoteError(ValueError):
    pass


def read_records(
    spark: SparkSession, path: str, ends_in_quotes: Callable[[Column], Column]
) -> DataFrame:
    """Return the ``file``, ``position`` and ``line`` of each record, splitting on LF or CRLF outside quotes.

    ``ends_in_quotes`` tests whether a string, parsed from the start of a record, ends inside a quoted field.
    """
    position = F.struct(
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("no"),
    )
    line = F.col("line")
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_size").alias("size"),
        position.alias("position"),
        F.col("value").alias("line"),
    )
    lines = materialize(lines.withColumn("opens", ends_in_quotes(line)))

    # A bare CR at the end of a file is data, not a line ending. Only the file size shows whether an LF followed it.
    extra_bytes = F.sum(F.octet_length(line) + 1) - F.col("size")
    ends_with_bare_cr = F.max_by(line.endswith("\r"), "position") & extra_bytes.isin(
        1, 1 - _BYTE_ORDER_MARK_BYTES
    )
    files = lines.groupBy("file", "size").agg(
        F.bool_or("opens").alias("opens"),
        F.when(ends_with_bare_cr, F.max("position").no).alias("loose_end"),
    )
    has_multiline, bare_cr_line_ids = files.agg(
        F.bool_or("opens"), F.collect_list("loose_end")
    ).first()
    has_crlf = line.endswith("\r") & ~F.col("position.no").isin(bare_cr_line_ids)
    trimmed = F.when(has_crlf, F.left(line, F.length(line) - 1)).otherwise(line)
    return (
        _merge_multiline_records(lines, ends_in_quotes) if has_multiline else lines
    ).select("file", "position", trimmed.alias("line"))


def _merge_multiline_records(
    lines: DataFrame, ends_in_quotes: Callable[[Column], Column]
) -> DataFrame:
    chunk_id = F.struct("position.split", F.expr(f"position.no div {RECORDS_PER_RUN}"))
    lines = lines.withColumns(
        {"run": chunk_id, "stays_open": ends_in_quotes(F.concat(F.lit('"'), "line"))}
    )
    chunk_window = _cumulative_window(["file", "run"], "position")
    file_window = _cumulative_window(["file"], "run")
    lines = _accumulate_quote_state(lines, chunk_window).withColumns(
        {
            "ends_if_closed": F.count_if(~F.col("opens")).over(chunk_window),
            "ends_if_open": F.count_if(~F.col("stays_open")).over(chunk_window),
        }
    )
    lines = materialize(lines)

    state_cols = ("opens", "stays_open", "ends_if_closed", "ends_if_open")
    chunks = lines.groupBy("file", "run").agg(
        *(F.max_by(name, "position").alias(name) for name in state_cols)
    )
    starts_in_quotes = F.lag("opens", 1, False).over(
        Window.partitionBy("file").orderBy("run")
    )
    chunks = _accumulate_quote_state(chunks, file_window).withColumn(
        "was_open", starts_in_quotes
    )
    n_completed_records = F.when(F.col("was_open"), F.col("ends_if_open")).otherwise(
        F.col("ends_if_closed")
    )
    chunks = materialize(
        chunks.withColumn(
            "earlier",
            F.sum(n_completed_records).over(file_window) - n_completed_records,
        )
    )
    if (
        not chunks.groupBy("file")
        .agg(F.max_by("opens", "run").alias("opens"))
        .filter("opens")
        .isEmpty()
    ):
        raise UnclosedQuoteError

    in_quotes = F.when(F.col("was_open"), F.col("stays_open")).otherwise(F.col("opens"))
    record_no = F.col("earlier") + n_completed_records + in_quotes.cast("int")
    record_lines = F.sort_array(F.collect_list(F.struct("position", "line"))).line
    return (
        lines.join(chunks.select("file", "run", "was_open", "earlier"), ["file", "run"])
        .groupBy("file", record_no)
        .agg(
            F.max("position").alias("position"),
            F.array_join(record_lines, "\n").alias("line"),
        )
    )


def _cumulative_window(partition_by: list[str], order_by: str) -> WindowSpec:
    return (
        Window.partitionBy(partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _accumulate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Convert ``opens`` and ``stays_open`` from per-row quote state transitions to cumulative ones over ``window``."""
    opens = F.col("opens")
    stays_open = F.col("stays_open")
    flipped = F.col("flipped")
    transitions = transitions.withColumn(
        "flipped", F.count_if(opens & ~stays_open).over(window) % 2 == 1
    )
    transitions = transitions.withColumn(
        "fixed",
        F.last(F.when(opens == stays_open, opens != flipped), True).over(window),
    )
    end_states = {
        name: F.coalesce("fixed", F.lit(name == "stays_open")) != flipped
        for name in ("opens", "stays_open")
    }
    return transitions.withColumns(end_states).drop("flipped", "fixed")
