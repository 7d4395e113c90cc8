"""Validation rules for promoting bronze rows to silver.

Intentionally less strict than the gateway's: any id is valid, as are whitespace-only headlines.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, when


def silver_checks() -> dict[str, Column]:
    """Return one predicate per field. They are never null, so every row either passes or fails."""
    return {
        "headline": col("headline").isNotNull() & (col("headline") != ""),
        "source": col("source").isNotNull(),
        "timestamp": col("timestamp").isNotNull(),
    }


def is_valid_for_silver() -> Column:
    """Return whether a row passes every check."""
    return reduce(and_, silver_checks().values())


def silver_failure_reasons() -> Column:
    """Return the comma-separated names of the fields that fail validation."""
    return concat_ws(
        ",",
        *[
            when(~is_valid, field_name)
            for field_name, is_valid in silver_checks().items()
        ]
    )
