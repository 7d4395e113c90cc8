"""Audits of the feed's quality, completeness and timing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set

from wiredesk.operators import delivery, quality, timing
from wiredesk.operators.decode import decode_events, decode_records
from wiredesk.sources.files import new_workspace
from wiredesk.sources.inputs import read_repartitioned, read_table, stream_repartitioned
from wiredesk.streaming.delivery import DeliveryMatch


def validity_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per source that pass silver validation but would fail gateway validation."""
    return quality.compare_validation_rules(read_table(spark, data_dir, "bronze_news"))


def source_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily scorecard of missing fields, late rows and duplicates per source."""
    return quality.build_daily_scorecard(read_table(spark, data_dir, "bronze_news"))


def quarantine_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each invalid row is resolved by a valid row with its id or is still open."""
    return quality.quarantine_resolution(read_table(spark, data_dir, "bronze_news"))


def gateway_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events lost or duplicated between gateway and topic, or that bypassed the gateway."""
    return delivery.audit_delivery(
        read_repartitioned(spark, data_dir, "ingest_requests"),
        read_repartitioned(spark, data_dir, "topic_records"),
    )


def delivery_latency_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly gateway-to-topic latency for accepted events."""
    return delivery.compute_hourly_latency(
        read_repartitioned(spark, data_dir, "ingest_requests"),
        read_repartitioned(spark, data_dir, "topic_records"),
    )


def stream_delivery_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the request and topic streams, flagging requests not delivered within ten minutes."""
    match = DeliveryMatch(
        stream_repartitioned(spark, data_dir, "ingest_requests"),
        stream_repartitioned(spark, data_dir, "topic_records"),
        read_table(spark, data_dir, "topic_records")
        .agg(collect_set("partition_id"))
        .first()[0],
        new_workspace(spark, "delivery"),
    )
    return match.close().verdicts()


def topic_archive_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile archive and topic to find missing, unexpected, altered and duplicate events."""
    return delivery.reconcile(
        decode_records(read_repartitioned(spark, data_dir, "topic_records")),
        decode_events(
            read_repartitioned(spark, data_dir, "archive_lines"), col("line")
        ),
    )


def archive_replay_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each partition's replay offset for backfilling events missing from the archive."""
    return delivery.find_replay_offsets(
        decode_records(read_repartitioned(spark, data_dir, "topic_records")),
        decode_events(
            read_repartitioned(spark, data_dir, "archive_lines"), col("line")
        ),
    )


def topic_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hourly distribution of records and bytes across topic partitions."""
    return delivery.compute_partition_load(read_table(spark, data_dir, "topic_records"))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the offset ranges missing from the topic."""
    return delivery.find_offset_gaps(read_table(spark, data_dir, "topic_records"))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and JSON types observed in producer payloads."""
    return delivery.detect_schema_drift(
        read_repartitioned(spark, data_dir, "topic_records")
    )


def watermark_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per source that watermarks of 1, 10 and 60 minutes would drop."""
    return timing.compute_watermark_losses(read_table(spark, data_dir, "bronze_news"))


def dedup_horizon_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare duplicates caught and deduplication state size across four retention periods."""
    return timing.evaluate_dedup_horizons(read_table(spark, data_dir, "bronze_news"))


def source_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods of more than an hour in which a source published nothing."""
    return timing.find_inactive_periods(read_table(spark, data_dir, "bronze_news"))
