"""Public API for running tabscout on your own tables."""

from tabscout.learners.holdout import Holdout, benchmark
from tabscout.learners.recommender import Recommender
from tabscout.learners.winners import predict_rows
from tabscout.operators.meta_features import describe
from tabscout.operators.preprocessing import preprocess
from tabscout.operators.quality import cleaning_advice, health
from tabscout.plans.analysis import analyze, audit_csv, audit_table, report_is_stale
from tabscout.plans.benchmarks import cross_validate_tables, train_selected
from tabscout.plans.modelling import train_named
from tabscout.plans.recommending import (
    recommend_csv,
    recommend_table,
    saved_recommender,
)
from tabscout.plans.training import train_from_catalog, update_store
from tabscout.runtime import build_session
from tabscout.sources.csv_files import UnusableFile, read_csv
from tabscout.sources.datasets import read_corpus, tables_as_corpus
from tabscout.sources.store import Store

__all__ = [
    "Holdout",
    "Recommender",
    "Store",
    "UnusableFile",
    "analyze",
    "audit_csv",
    "audit_table",
    "benchmark",
    "build_session",
    "cleaning_advice",
    "cross_validate_tables",
    "describe",
    "health",
    "predict_rows",
    "preprocess",
    "read_corpus",
    "read_csv",
    "recommend_csv",
    "recommend_table",
    "report_is_stale",
    "saved_recommender",
    "tables_as_corpus",
    "train_from_catalog",
    "train_named",
    "train_selected",
    "update_store",
]
