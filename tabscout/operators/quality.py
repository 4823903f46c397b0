"""Data quality checks for every dataset, computed on the raw rows including the target column."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabscout.functions.targets import target_priority
from tabscout.functions.values import zero_if_null, within_iqr_bounds
from tabscout.operators.corpus import COLUMN, Corpus, is_feature, is_number, is_numeric
from tabscout.operators.correlation import find_redundant_pairs
from tabscout.operators.quantiles import QUARTILES, exact_quantiles
from tabscout.operators.skew import HotKeys
from tabscout.runtime import run_concurrently, materialize
from tabscout.settings import CLASSIFICATION, MIN_ROWS

TOP_MISSING_COLUMNS = 12
# 2^13 HyperLogLog registers give a standard error of about 1.1%.
SKETCH_BITS = 13

# Health check warnings: name -> (SQL condition, readiness score penalty).
WARNINGS = {
    "small": (f"n_rows < {MIN_ROWS}", 20),
    "missing": ("missing_ratio >= 0.15D", 18),
    "duplicates": ("duplicate_rows > 0", 10),
    "cardinality": ("high_cardinality_columns > 0", 10),
    "imbalance": ("class_balance < 0.35D", 12),
    "unlabelled": ("target_missing > 0", 10),
}
# Moderate missingness lowers the score without triggering a warning.
MODERATE_MISSING_RULE = ("missing_ratio >= 0.05D AND missing_ratio < 0.15D", 8)

# Thresholds for cleaning advice, as percentages of a dataset's rows.
DROP_ABOVE_PERCENT = 40
OUTLIERS_ABOVE_PERCENT = 5


def assign_column_roles(columns: DataFrame) -> DataFrame:
    """Add ``role``: 'target' for the target inferred from the column names, otherwise 'numeric' or 'categorical'."""
    inferred_target = F.max(
        target_priority(F.col("column_name"), F.col("col_no"))
    ).over(Window.partitionBy("dataset_id"))
    role = (
        F.when(inferred_target.col_no == F.col("col_no"), "target")
        .when(is_numeric(), "numeric")
        .otherwise("categorical")
    )
    return columns.withColumn("role", role)


def summarize_datasets(corpus: Corpus) -> DataFrame:
    """Count each dataset's rows, columns, missing values, duplicates and bytes in one pass over the distinct rows."""
    distinct_rows = (
        corpus.packed(corpus.rows, corpus.columns)
        .groupBy("dataset_id", "nums", "txts")
        .count()
    )
    numeric_count = F.size(F.array_compact("nums"))
    texts = F.array_compact("txts")
    frequency = F.col("count")
    text_bytes = F.aggregate(
        texts, F.lit(0).cast("bigint"), lambda acc, text: acc + F.octet_length(text)
    )
    n_columns = F.size("nums") + F.size("txts")
    return distinct_rows.groupBy("dataset_id").agg(
        F.sum(frequency).alias("n_rows"),
        F.max(n_columns).alias("n_columns"),
        F.max(F.size("nums")).alias("numeric_columns"),
        F.max(F.size("txts")).alias("categorical_columns"),
        F.sum(frequency * (n_columns - numeric_count - F.size(texts))).alias(
            "missing_values"
        ),
        F.sum(frequency - 1).alias("duplicate_rows"),
        F.sum(frequency * (8 * numeric_count + text_bytes)).alias("logical_bytes"),
    )


def coverage(corpus: Corpus) -> DataFrame:
    """Return each column's missing ratio and exact distinct count, ranking the columns with the most missing values."""
    numeric_counts = _count_distinct_values(corpus.numbers()).withColumn(
        "numeric", F.lit(True)
    )
    distinct_counts = numeric_counts.union(
        _count_distinct_values(corpus.texts()).withColumn("numeric", F.lit(False))
    )
    missing_count = F.col("n_rows") - F.col("non_null")
    rank = F.row_number().over(
        Window.partitionBy("dataset_id").orderBy("non_null", "col_no")
    )
    return (
        corpus.columns.join(corpus.sizes(), "dataset_id")
        .withColumn("numeric", is_numeric())
        .join(distinct_counts, [*COLUMN, "numeric"], "left")
        .fillna(0, ["non_null", "distinct_values"])
        .select(
            *COLUMN,
            "column_name",
            "data_type",
            "non_null",
            (missing_count / F.col("n_rows")).alias("missing_ratio"),
            F.when((missing_count > 0) & (rank <= TOP_MISSING_COLUMNS), rank).alias(
                "missing_rank"
            ),
            "distinct_values",
            (~is_numeric() & (F.col("distinct_values") > cardinality_limit())).alias(
                "high_cardinality"
            ),
        )
    )


def estimated_cardinality(corpus: Corpus) -> DataFrame:
    """Estimate the distinct counts of categorical columns with HyperLogLog, without shuffling their values."""
    # Hash the values first: the sketch ignores empty strings, which are valid values here.
    hll_estimate = F.hll_sketch_estimate(
        F.hll_sketch_agg(F.xxhash64("value"), SKETCH_BITS)
    )
    counts = (
        corpus.texts()
        .groupBy(COLUMN)
        .agg(F.count("*").alias("non_null"), hll_estimate.alias("estimate"))
    )
    estimate = zero_if_null(F.least("estimate", "non_null"))
    return (
        corpus.columns.filter(~is_numeric())
        .join(corpus.sizes(), "dataset_id")
        .join(counts, COLUMN, "left")
        .select(
            *COLUMN,
            zero_if_null("non_null").alias("non_null"),
            cardinality_limit().alias("threshold"),
            estimate.alias("distinct_estimate"),
            (estimate > cardinality_limit()).alias("high_cardinality"),
        )
    )


def cardinality_limit() -> Column:
    """Return the maximum cardinality for one-hot encoding: 10% of the row count, clamped to [10, 40]."""
    return F.expr("int(least(40, greatest(10, n_rows div 10)))")


def health(corpus: Corpus) -> DataFrame:
    """Extend ``summarize_datasets`` with target statistics, warnings and a readiness score (100 minus penalties)."""
    summary, targets = run_concurrently(
        corpus.spark,
        [lambda: materialize(summarize_datasets(corpus)), lambda: corpus.targets],
    )
    high_cardinality = (
        _count_distinct_values(corpus.texts())
        .join(summary.select("dataset_id", "n_rows"), "dataset_id")
        .filter(F.col("distinct_values") > cardinality_limit())
        .join(corpus.columns.filter(~is_numeric()), COLUMN)
        .groupBy("dataset_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("col_no", "column_name"))
            ).column_name.alias("names")
        )
    )
    high_cardinality_names = F.coalesce("names", F.array())
    metrics = (
        summary.join(targets.drop("n_rows"), "dataset_id", "left")
        .join(high_cardinality, "dataset_id", "left")
        .select(
            *summary.columns,
            F.coalesce("task_type", F.lit(CLASSIFICATION)).alias("task_type"),
            (F.col("missing_values") / (F.col("n_rows") * F.col("n_columns"))).alias(
                "missing_ratio"
            ),
            F.size(high_cardinality_names).alias("high_cardinality_columns"),
            high_cardinality_names.alias("high_cardinality_names"),
            zero_if_null("missing_targets").alias("target_missing"),
            zero_if_null("n_unique").alias("target_unique"),
            "class_balance",
        )
    )
    penalties = sum(
        F.when(F.expr(condition), penalty).otherwise(0)
        for condition, penalty in (*WARNINGS.values(), MODERATE_MISSING_RULE)
    )
    warnings = F.concat_ws(
        ",",
        *[F.when(F.expr(condition), name) for name, (condition, _) in WARNINGS.items()],
    )
    return metrics.withColumns(
        {"readiness_score": 100 - penalties, "warnings": warnings}
    )


def feature_quartiles(corpus: Corpus) -> DataFrame:
    """Compute the exact ``q1`` and ``q3`` of each numeric feature. Both are null if the feature has no values."""
    features = corpus.columns.filter(is_number() & is_feature()).select(COLUMN)
    return features.join(
        exact_quantiles(corpus.numbers(), COLUMN, QUARTILES, corpus.hot), COLUMN, "left"
    )


def count_iqr_outliers(corpus: Corpus) -> DataFrame:
    """Count each numeric feature's values outside the IQR bounds, both in total and as a percentage of rows."""
    quartiles = materialize(feature_quartiles(corpus))
    outliers = corpus.numbers_of(quartiles).filter(
        ~within_iqr_bounds(F.col("value"), F.col("q1"), F.col("q3"))
    )
    return (
        quartiles.join(corpus.sizes(), "dataset_id")
        .join(outliers.groupBy(COLUMN).count(), COLUMN, "left")
        .select(
            *COLUMN,
            "q1",
            "q3",
            zero_if_null("count").alias("outlier_count"),
            (100 * zero_if_null("count") / F.col("n_rows")).alias("outlier_pct"),
        )
    )


def cleaning_advice(corpus: Corpus) -> DataFrame:
    """Recommend columns to drop, impute or treat for outliers, each with a supporting ``measure`` and ``sentence``."""
    stats, outliers = run_concurrently(
        corpus.spark, [lambda: corpus.stats, lambda: count_iqr_outliers(corpus)]
    )
    id_cols = (
        *COLUMN,
        F.col("col_no").alias("other_col_no"),
        "column_name",
        F.col("column_name").alias("other_name"),
    )
    missing_advice = stats.filter(_missing_percent() > 0).select(
        *id_cols,
        F.when(_missing_percent() > DROP_ABOVE_PERCENT, "drop")
        .otherwise("impute")
        .alias("advice"),
        _missing_percent().alias("measure"),
    )
    redundancy_advice = find_redundant_pairs(corpus).select(
        "dataset_id",
        "col_no_a",
        "col_no_b",
        "name_a",
        "name_b",
        F.lit("drop_one"),
        "correlation",
    )
    outlier_features = outliers.filter(
        F.col("outlier_pct") > OUTLIERS_ABOVE_PERCENT
    ).join(corpus.columns, COLUMN)
    advice = missing_advice.union(redundancy_advice).union(
        outlier_features.select(*id_cols, F.lit("outliers"), "outlier_pct")
    )
    templates = {
        "drop": "Drop '%1$s': %3$.1f%% of its cells are missing.",
        "impute": "Fill the gaps of '%1$s': %3$.1f%% of its cells are missing.",
        "drop_one": "Keep only one of '%1$s' and '%2$s': their correlation is %3$.2f.",
        "outliers": "Treat the outliers of '%1$s': they occur in %3$.1f%% of the rows.",
    }
    messages = [
        F.when(
            F.col("advice") == advice_type,
            F.format_string(template, "column_name", "other_name", "measure"),
        )
        for advice_type, template in templates.items()
    ]
    return advice.withColumn("sentence", F.coalesce(*messages))


def build_advice_reports(corpus: Corpus, advice: DataFrame) -> DataFrame:
    """Build a text report per dataset as ordered ``line`` rows: missingness by column, then the cleaning advice."""
    headings = "stack(3, 0, concat('Dataset ', dataset_id), 1, 'Missing cells', 3, 'Advice') AS (section, line)"
    datasets = corpus.stats.select("dataset_id").distinct()
    missingness_line = F.format_string(
        "  %s: %.1f%%", "column_name", _missing_percent()
    )
    sections = (
        datasets.selectExpr("dataset_id", headings),
        corpus.stats.select(
            *COLUMN, F.lit(2).alias("section"), missingness_line.alias("line")
        ),
        advice.selectExpr(
            *COLUMN,
            "4 AS section",
            "advice",
            "other_col_no",
            "concat('  ', sentence) AS line",
        ),
        datasets.join(advice, "dataset_id", "left_anti").selectExpr(
            "dataset_id", "4 AS section", "'  None.' AS line"
        ),
    )
    lines = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), sections)
    return lines.orderBy(
        "dataset_id", "section", "advice", "col_no", "other_col_no"
    ).select("dataset_id", "line")


def compute_fingerprints(corpus: Corpus) -> DataFrame:
    """Hash each dataset's schema and rows, ignoring row order, IDs and how missing values are represented.

    Row hashes are summed, so partial aggregates merge in any order and duplicate rows don't cancel out as with XOR.
    """
    rows = corpus.packed(corpus.rows, corpus.columns)
    digests = rows.select(
        "dataset_id", F.sha2(F.to_json(F.struct("nums", "txts")), 256).alias("digest")
    )
    digest_chunks = [
        F.conv(F.substring("digest", start, 15), 16, 10).cast("decimal(28, 0)")
        for start in (1, 16, 31)
    ]
    checksums = digests.groupBy("dataset_id").agg(
        F.count("*").alias("n_rows"), F.array(*map(F.sum, digest_chunks)).alias("sums")
    )
    schema_fields = F.sort_array(
        F.collect_list(F.struct("col_no", "column_name", "data_type"))
    )
    schemas = corpus.columns.groupBy("dataset_id").agg(schema_fields.alias("layout"))
    fingerprint = F.sha2(F.to_json(F.struct("layout", "n_rows", "sums")), 256)
    return checksums.join(schemas, "dataset_id").select(
        "dataset_id", "n_rows", fingerprint.alias("fingerprint")
    )


def with_canonical_dataset_id(fingerprints: DataFrame) -> DataFrame:
    """Add ``same_as``, the lowest dataset ID with the same fingerprint. Heavily duplicated fingerprints are salted."""
    keyed = materialize(fingerprints.withColumn("key", F.xxhash64("fingerprint")))
    canonical_ids = keyed.groupBy("key", "fingerprint").agg(
        F.min("dataset_id").alias("same_as")
    )
    joined = HotKeys.find(keyed, "key").join(
        keyed, canonical_ids, ["key", "fingerprint"], "dataset_id"
    )
    return joined.select(*fingerprints.columns, "same_as")


def feature_counts(corpus: Corpus) -> DataFrame:
    """Return each dataset's row count, whether it has a target, and its counts of populated and all-null features."""
    has_value = F.col("non_null") > 0
    return corpus.stats.groupBy("dataset_id").agg(
        F.max("n_rows").alias("n_rows"),
        F.bool_or("is_target").alias("has_target"),
        F.count_if(is_feature() & has_value).cast("int").alias("features_kept"),
        F.count_if(is_feature() & ~has_value).cast("int").alias("features_dropped"),
    )


def _count_distinct_values(values: DataFrame) -> DataFrame:
    distinct_count = F.count_distinct("value").alias("distinct_values")
    return values.groupBy(COLUMN).agg(F.count("*").alias("non_null"), distinct_count)


def _missing_percent() -> Column:
    return 100 * (F.col("n_rows") - F.col("non_null")) / F.col("n_rows")
