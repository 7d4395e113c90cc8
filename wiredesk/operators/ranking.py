"""Top-N selection and global row numbering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, row_number

from wiredesk.operators.ordered import OrderedGroups, sum_before
from wiredesk.sources.files import materialise


def top(
    df: DataFrame, limit: int, order_by: Sequence[Column], per: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``limit`` rows overall or per group, with a 1-based ``position``.

    Spark applies the per-group limit within each task before the shuffle.
    """
    if not per:
        df = df.orderBy(*order_by).limit(limit)
    position = row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    return df.withColumn("position", position).where(col("position") <= limit)


def with_global_row_number(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Number all rows from 1 by ascending ``order_by``, nulls first, using as many tasks as needed."""
    ordered = OrderedGroups(materialise(df, "ranked"), [], order_by)
    numbered = ordered.scan(position=sum_before(lit(1))).rows()
    return numbered.withColumn("position", col("position") + 1)
