"""Code normalisation used to spot broker codes stored in several spellings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalized_broker_code(code: Column) -> Column:
    """Strip surrounding white space and upper-case ASCII letters."""
    stripped = F.regexp_replace(code, r"^\s+|\s+$", "")
    return F.translate(stripped, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
