"""Benchmarked learners and the recommender that ranks them."""
