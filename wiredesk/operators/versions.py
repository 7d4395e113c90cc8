"""Version history of event headline corrections."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, unix_micros

from wiredesk.functions.rules import is_valid_for_silver
from wiredesk.operators import ordered
from wiredesk.schemas import EVENT_FIELDS


def build_version_history(bronze: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per event headline version, with its validity period.

    Rows are ordered by timestamp, then arrival. Reverting to an earlier headline is a new version.
    """
    valid_events = bronze.where(is_valid_for_silver() & isnotnull("id")).select(
        "arrival_seq", *EVENT_FIELDS
    )
    version_starts = (
        ordered.OrderedGroups(
            valid_events, ["id"], [unix_micros("timestamp"), col("arrival_seq")]
        )
        .scan(
            previous=ordered.last_before("headline"),
            rows_before=ordered.sum_before(lit(1)),
            rows_of_id=ordered.sum_overall(lit(1)),
        )
        .where(~col("headline").eqNullSafe(col("previous")))
        .scan(
            versions_before=ordered.sum_before(lit(1)),
            successor=ordered.lead_value(struct("timestamp", "rows_before")),
        )
        .rows()
    )
    rows_before_next_version = coalesce("successor.rows_before", "rows_of_id")
    return version_starts.select(
        "id",
        (col("versions_before") + 1).alias("version"),
        "headline",
        "source",
        col("timestamp").alias("valid_from"),
        col("successor.timestamp").alias("valid_to"),
        (rows_before_next_version - col("rows_before")).alias("row_count"),
    )
