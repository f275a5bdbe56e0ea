"""Tweet sentiment on Spark: text features, classifier training and evaluation,
stream scoring and word counts, written as DataFrame, MLlib and Structured
Streaming jobs."""

__version__ = "0.1.0"
