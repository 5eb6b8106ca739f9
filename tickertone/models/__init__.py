"""Sentiment scorers and price models."""

from collections.abc import Callable

from pyspark.sql import DataFrame

# Takes a DataFrame and the name of its text column, and returns the same rows with added columns
# ``sentiment_label`` (string) and ``sentiment_score`` (double, the confidence in that label).
Scorer = Callable[[DataFrame, str], DataFrame]
