"""Batch gateway job that validates and deduplicates requests, then publishes accepted events."""

import uuid
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from wiredesk import schemas
from wiredesk.functions.ids import canonical_uuid, is_uuid
from wiredesk.operators import admission
from wiredesk.operators.dedup import exclude_existing_keys
from wiredesk.sinks.batches import BatchTable
from wiredesk.sinks.table import Table
from wiredesk.sources import files
from wiredesk.sources.topic import ParquetTopic, KafkaTopic

REJECT_SCHEMA = f"{schemas.REQUEST}, reasons string"
_VALIDATED_SCHEMA = f"{REJECT_SCHEMA}, {schemas.EVENT}"


class Publisher(Protocol):
    """Sink for accepted events: a topic or a JSON Lines directory."""

    def publish(self, events: DataFrame, name: str | None = None) -> None:
        """Publish a batch of events. A repeated batch name is treated as a retry."""


class DecisionLog:
    """Per-batch log of gateway decisions and the outputs derived from them.

    Validated requests are written once, and duplicates are tracked in a separate table. Replies,
    counters and published events derive from both tables, so they stay consistent after a failure.
    """

    def __init__(self, spark: SparkSession, base_dir: str, publisher: Publisher):
        self._output = publisher
        self._producer = files.get_or_create_marker(
            spark, f"{base_dir}/producer", uuid.uuid4
        )
        self._checked = BatchTable(spark, f"{base_dir}/checked", _VALIDATED_SCHEMA)
        self._duplicates = BatchTable(
            spark, f"{base_dir}/duplicates", "request_id bigint"
        )
        self._counters = BatchTable(spark, f"{base_dir}/counters", admission.COUNTERS)

    def replies(self) -> DataFrame:
        """Return the reply to every request processed so far."""
        is_processed = col("batch") < self._duplicates.next_batch()
        processed = self._checked.read_numbered().where(is_processed)
        return admission.replies(
            admission.with_outcome(processed, self._duplicates.read())
        )

    def rejects(self) -> DataFrame:
        """Return all invalid requests with their raw bodies and rejection reasons."""
        return (
            self._checked.read()
            .where(~admission.is_valid())
            .drop(*schemas.EVENT_FIELDS)
        )

    def counters(self) -> DataFrame:
        """Return one row of cumulative total, accepted, rejected and duplicate request counts."""
        return _sum_counters(self._counters.read_latest())

    def _carry_out(self, batch_id: int) -> None:
        """Publish a batch's accepted events. Counters are written last as the commit marker."""
        duplicates = self._duplicates.read_batch(batch_id)
        outcomes = admission.with_outcome(
            self._checked.read_batch(batch_id), duplicates
        )
        accepted = outcomes.where(col("outcome") == admission.ACCEPTED)
        self._output.publish(accepted, f"{self._producer}-{batch_id}")
        counts = admission.count_outcomes(outcomes).union(
            self._counters.read_batch(batch_id - 1)
        )
        self._counters.write(batch_id, _sum_counters(counts))


class Gateway(DecisionLog):
    """Validates requests and accepts each UUID once across all runs that share a directory.

    A retried request gets its original reply. If a run fails before publishing, the next run
    completes it, so the event for every accepted id is eventually published.
    """

    def ingest(self, requests: DataFrame) -> "Gateway":
        """Process new requests and publish the accepted events."""
        new_requests = exclude_existing_keys(
            requests, self._checked.read(), ["request_id"]
        )
        self._checked.add(
            admission.clear_valid_bodies(admission.validate(new_requests))
        )
        for batch_id in range(self._counters.next_batch(), self._checked.next_batch()):
            validated = self._checked.read_batch(batch_id)
            prior_valid = self._checked.read_numbered(range(batch_id)).where(
                admission.is_valid()
            )
            accepted = admission.find_accepted_requests(validated, prior_valid)
            self._duplicates.write(
                batch_id, admission.find_duplicate_requests(validated, accepted)
            )
            self._carry_out(batch_id)
        return self


class DedupStore:
    """Persistent set of canonical ids for deduplication across restarts.

    Each id is stored in the same row as its event, so the two are written atomically.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = BatchTable(spark, path, f"request_id bigint, {schemas.EVENT}")

    def learn(self, stored_events: DataFrame) -> None:
        """Register the UUIDs of externally stored events, normalised to canonical form."""
        raw_id = col("id")
        ids = stored_events.where(is_uuid(raw_id)).select(
            canonical_uuid(raw_id).alias("id")
        )
        existing = self._table.read()
        new_ids = exclude_existing_keys(ids.distinct(), existing, ["id"])
        self._table.add(
            new_ids.unionByName(existing.limit(0), allowMissingColumns=True)
        )

    def accept(self, requests: DataFrame) -> DataFrame:
        """Store and return the first valid request for each new id."""
        candidates = admission.get_first_valid_requests(requests)
        return self._table.add(
            exclude_existing_keys(candidates, self._table.read(), ["id"])
        )


def store_rejects(requests: DataFrame, path: str) -> Table:
    """Append invalid requests not already in the table, with their raw bodies and reasons."""
    table = Table(requests.sparkSession, path, REJECT_SCHEMA)
    table.append_missing(
        admission.validate(requests).where(~admission.is_valid()), ["request_id"]
    )
    return table


def republish_missing_events(
    requests: DataFrame, topic: ParquetTopic | KafkaTopic
) -> DataFrame:
    """Publish and return the accepted events that are missing from the topic.

    Clients cannot recover these events themselves, because retries are rejected as duplicates.
    """
    published = admission.filter_records_with_uuid(topic.read())
    missing = files.materialise(
        exclude_existing_keys(
            admission.get_first_valid_requests(requests), published, ["id"]
        ),
        "lost",
    )
    topic.publish(missing)
    return missing.select(*schemas.EVENT_FIELDS)


def _sum_counters(counters: DataFrame) -> DataFrame:
    return counters.agg(
        *[zeroifnull(F.sum(name)).alias(name) for name in counters.columns]
    )
