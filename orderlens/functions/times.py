"""Strict timestamp parsing for raw export text.

Only ``YYYY-MM-DD HH:MM:SS`` naming a real calendar time parses; anything
else (``bad``, ``N/A``, empty text, ``31/12/2017``, ``2018-02-30 10:00:00``,
``0000-00-00 00:00:00``) becomes null instead of failing the job.  The result
is ``timestamp_ntz``: export times carry no zone, so the session time zone
never shifts them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def parse_timestamp(c: str | Column) -> Column:
    """Parse strict ``YYYY-MM-DD HH:MM:SS`` text to ``timestamp_ntz`` or null."""
    text = F.col(c) if isinstance(c, str) else c
    return F.when(text.rlike(STRICT_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
