"""Incrementally refreshed daily sentiment counts per source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wiredesk.jobs.silver import select_valid_events
from wiredesk.operators.dedup import earliest_per_id, exclude_existing_keys
from wiredesk.operators.sentiment import Scorer
from wiredesk.sinks.batches import BatchTable, KeyedTable

_GROUP_KEYS = ("event_date", "source", "sentiment")
_GROUP_SCHEMA = "event_date date, source string, sentiment string"


class DailySentiment:
    """Daily counts seeded from the distinct rows of ``history`` and updated from bronze.

    Each new event is written to a ledger before it is counted. The ledger prevents double
    counting and lets the next refresh complete an interrupted one.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, history: DataFrame, scorer: Scorer
    ):
        self._history = history
        self._scorer = scorer
        self._ledger = BatchTable(
            spark, f"{base_dir}/ledger", f"id string, {_GROUP_SCHEMA}"
        )
        self._counts = KeyedTable(
            spark,
            f"{base_dir}/counts",
            f"{_GROUP_SCHEMA}, count bigint, added bigint",
            _GROUP_KEYS,
        )

    def refresh(self, bronze: DataFrame) -> "DailySentiment":
        """Count valid events with new ids by event date, however late they arrive."""
        if self._counts.next_batch() == 0:
            initial_counts = (
                self._scorer.label(self._history.distinct())
                .groupBy(*_GROUP_KEYS)
                .count()
            )
            self._counts.upsert(
                0, initial_counts.withColumn("added", lit(0).cast("bigint"))
            )
        existing_ids = self._history.select("id").union(
            self._ledger.read().select("id")
        )
        new_events = exclude_existing_keys(
            earliest_per_id(select_valid_events(bronze)), existing_ids, ["id"]
        )
        self._ledger.add(self._scorer.label(new_events))
        for batch_id in range(self._counts.next_batch(), self._ledger.next_batch() + 1):
            batch_counts = (
                self._ledger.read_batch(batch_id - 1).groupBy(*_GROUP_KEYS).count()
            )
            self._counts.increase(
                batch_id, batch_counts.withColumn("added", col("count"))
            )
        return self

    def read(self) -> DataFrame:
        """Return each group's current ``count`` and the portion ``added`` by refreshes."""
        return self._counts.read()
