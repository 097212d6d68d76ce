"""String cleanup."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(c: Column) -> Column:
    """Strip leading and trailing U+0020 spaces only.

    Tabs, no-break spaces and case are kept: Spark's ``trim`` removes the
    ASCII space and nothing else, which is the behaviour the models need.
    """
    return F.trim(c)
