"""Column expressions shared by batch jobs, streaming jobs and saved models."""

from sentiloom.functions.split import SPLIT_SEED, holdout_bucket, is_holdout
from sentiloom.functions.text import (
    STOP_WORDS,
    TERMS_SQL,
    lower_text,
    regex_tokens,
    space_words,
    terms,
    terms_sql,
)

__all__ = [
    "STOP_WORDS",
    "TERMS_SQL",
    "SPLIT_SEED",
    "holdout_bucket",
    "is_holdout",
    "lower_text",
    "space_words",
    "terms",
    "terms_sql",
]
