"""Native Spark column expressions used by the operators.

Everything here returns a :class:`pyspark.sql.Column` built from built-in
functions, so the work stays in the JVM (no Python UDF on the hot path).
"""

from larder.functions.dates import parse_review_date
from larder.functions.text import (
    FILLER_WORDS, STOP_WORDS, clean_term, count_list_items, head_word, literal_elements, parse_list_literal, py_strip,
    split_tokens,
)

__all__ = [
    "FILLER_WORDS", "STOP_WORDS", "clean_term", "count_list_items", "head_word", "literal_elements", "parse_list_literal",
    "parse_review_date", "py_strip", "split_tokens",
]
