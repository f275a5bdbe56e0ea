"""Text rules as built-in Spark expressions.

There are two tokenizers, kept apart on purpose:

* word-count words: lower-case, drop trailing spaces, split at every single
  space (empty strings before or between spaces are words; tabs and line
  breaks do not split);
* classifier terms: lower-case, split at every character that is not an ASCII
  letter, digit or underscore, drop empty pieces and the stop words.  A
  :class:`TermRule` sets other characters and stop words.

Both are pure JVM expressions, so they stay inside whole-stage codegen and can
be used unchanged on batch and streaming DataFrames and inside a saved
``SQLTransformer`` stage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# The classifiers' stop words, in the order the project lists them.  The last
# three (a space, a full stop and a semicolon) can never survive tokenizing and
# are kept only so the list stays the project's own.
STOP_WORDS = ["quot", "a", "and", "for", "in", "of", "on", "the", "with", "s", "t", " ", ".", ";"]

# A token is a maximal run of ASCII letters, digits and underscore.
TOKEN_PATTERN = "[a-z0-9_]+"


@dataclass(frozen=True)
class TermRule:
    """What the classifiers take for terms.

    ``token_pattern`` matches a token in lower-cased text (Java syntax);
    ``stop_words``, compared without case, are left out.
    """

    token_pattern: str = TOKEN_PATTERN
    stop_words: tuple[str, ...] = tuple(STOP_WORDS)


PROJECT_TERMS = TermRule()
#: Words of any script, without what is left of HTML entities.
UNICODE_TERMS = TermRule(r"[\p{L}\p{N}_]+", ("quot", "amp", "lt", "gt"))


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lower_text(c: str | Column) -> Column:
    """Full Unicode lower-casing, independent of locale; null stays null."""
    return F.lower(_col(c))


def space_words(c: str | Column) -> Column:
    """Word-count words of a text.

    Lower-case, remove trailing spaces, split at single spaces keeping empty
    strings.  A non-empty text of spaces only and a null text have no words;
    the empty text has one word, the empty string.
    """
    text = _col(c)
    trimmed = F.rtrim(text)
    return (
        F.when(text.isNull() | ((text != F.lit("")) & (trimmed == F.lit(""))), F.array().cast("array<string>"))
        .otherwise(F.split(F.lower(trimmed), " ", -1))
    )


def regex_tokens(c: str | Column, rule: TermRule = PROJECT_TERMS) -> Column:
    """Classifier tokens: lower-cased runs of word characters; null gives []."""
    return F.regexp_extract_all(F.lower(F.coalesce(_col(c), F.lit(""))), F.lit(rule.token_pattern), 0)


def terms(c: str | Column, rule: TermRule = PROJECT_TERMS) -> Column:
    """Classifier terms: tokens without the stop words, order and repeats kept."""
    tokens = regex_tokens(c, rule)
    # Tokens come from lower-cased text, and constants in a list are looked up by hash.
    return F.filter(tokens, lambda t: ~t.isin(*[F.lower(F.lit(w)) for w in rule.stop_words])) if rule.stop_words else tokens


def hashtags(c: str | Column) -> Column:
    """The distinct hashtags of a text, lower-cased, without the ``#``; null gives []."""
    found = F.regexp_extract_all(F.coalesce(_col(c), F.lit("")), F.lit(r"#([\p{L}\p{N}_]+)"), F.lit(1))
    return F.array_distinct(F.transform(found, F.lower))


def _sql_string(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def terms_sql(text_col: str, rule: TermRule = PROJECT_TERMS) -> str:
    """The same rule as :func:`terms`, as Spark SQL text for a saved model stage."""
    tokens = f"regexp_extract_all(lower(coalesce({text_col}, '')), {_sql_string(rule.token_pattern)}, 0)"
    stop = ", ".join(f"lower({_sql_string(w)})" for w in rule.stop_words)
    return f"filter({tokens}, t -> t NOT IN ({stop}))" if stop else tokens


TERMS_SQL = terms_sql("features_raw")
