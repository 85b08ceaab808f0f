"""Overall audit status for checks that compare stored and recomputed amounts."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import when


def verdict(*checks: Column) -> Column:
    """Return ``mismatch`` if any check fails, else ``unknown`` if any check is null, else ``ok``."""
    all_passed = reduce(and_, checks)
    return (
        when(all_passed, "ok")
        .when(~all_passed, "mismatch")
        .otherwise("unknown")
        .alias("verdict")
    )
