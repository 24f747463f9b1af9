"""Lenient parsing of review dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.functions.text import py_strip

DATE_ONLY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_review_date(c: Column) -> Column:
    """``timestamp_ntz`` of a ``YYYY-MM-DD`` or ``YYYY-MM-DD HH:MM:SS`` text.

    The text is stripped first. Anything else, or a day or time that does not
    exist (``2011-02-30``), gives null. The cast to ``timestamp_ntz`` is
    independent of the session time zone.
    """
    s = py_strip(c)
    return F.when(s.rlike(DATE_ONLY) | s.rlike(DATE_TIME), s.try_cast("timestamp_ntz"))
