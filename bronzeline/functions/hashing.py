"""Row fingerprints for change detection."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator placed between values before hashing.
HASH_SEPARATOR = "||"


def sha256_of_values(values: list[Column]) -> Column:
    """Lower-case hex SHA-256 of the text values joined by ``||``.

    NULL values are skipped by ``concat_ws`` and empty strings are kept, so
    ``('a', NULL, 'b')`` and ``('a', 'b', NULL)`` hash alike. The hash depends
    on the order of ``values``; never use it alone as a row identity.
    """
    return F.sha2(F.concat_ws(HASH_SEPARATOR, *values), 256)
