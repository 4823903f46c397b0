"""Constants and thresholds shared across jobs."""

SEED = 42

CLASSIFICATION = "classification"
REGRESSION = "regression"

# Recommendation modes: ACCURATE ignores runtime cost, while FAST penalizes it.
ACCURATE = "accurate"
FAST = "fast"
MODES = (ACCURATE, FAST)

# Sizes of datasets, splits and reports.
MIN_ROWS = 50
MAX_ROWS = 100_000
MIN_HOLDOUT_ROWS = 5
TEST_SIZE = 0.2
FOLDS = 5
TOP_K = 3

# Limit on per-learner results collected to the driver. The number of learners doesn't grow with the data.
MAX_LEARNERS = 1000

# Floating-point tolerance, so that rounding error doesn't move a value across an IQR fence or a bin edge.
TOLERANCE = 1e-9

# Declared column types: NUMBER_TYPES hold numbers, and NUMERIC_TYPES adds booleans, which are read as numbers.
NUMBER_TYPES = ("integer", "real")
NUMERIC_TYPES = (*NUMBER_TYPES, "boolean")

# Dataset meta-features, in the order the recommender expects.
META_FEATURES = (
    "n_samples",
    "n_features",
    "missing_ratio",
    "n_numeric",
    "n_categorical",
    "mean_variance",
    "mean_skewness",
    "mean_kurtosis",
    "mean_entropy",
    "mean_abs_correlation",
    "pca_component_1_var",
    "pca_component_2_var",
    "feature_sparsity",
    "outlier_percentage",
    "feature_importance_var",
    "class_imbalance_ratio",
)
META_COLUMNS = tuple(f"meta_{name}" for name in META_FEATURES)
