"""Audit tabular datasets, benchmark learners and recommend learners for new datasets using Spark."""
