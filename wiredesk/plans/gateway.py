"""Gateway ingestion plans: responses, rejected requests, counters and accepted events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wiredesk.jobs.gateway import (
    Gateway,
    DedupStore,
    republish_missing_events,
    store_rejects,
)
from wiredesk.operators import admission
from wiredesk.operators.decode import decode_records
from wiredesk.operators.sentiment import LexiconScorer
from wiredesk.schemas import EVENT_FIELDS
from wiredesk.sources.files import new_workspace
from wiredesk.sources.inputs import read_repartitioned, read_table, stream_repartitioned
from wiredesk.sources.json_lines import EventFolder
from wiredesk.sources.topic import ParquetTopic
from wiredesk.streaming.gateway import StreamingGateway, live_counters
from wiredesk.streaming.sentiment import sentiment_by_source


def gateway_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate requests, publish new events to a topic, and return all responses."""
    workspace = new_workspace(spark, "gateway")
    gateway = Gateway(spark, workspace, ParquetTopic(spark, f"{workspace}/topic"))
    responses = gateway.ingest(
        read_repartitioned(spark, data_dir, "ingest_requests")
    ).replies()
    return responses.drop("status_code", "details")


def gateway_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append accepted events to a JSON Lines directory and return its contents."""
    workspace = new_workspace(spark, "gateway")
    sink = EventFolder(spark, f"{workspace}/events")
    Gateway(spark, workspace, sink).ingest(
        read_repartitioned(spark, data_dir, "ingest_requests")
    )
    return sink.read()


def request_reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store invalid requests and return the agent and all validation errors for each."""
    requests = read_repartitioned(spark, data_dir, "ingest_requests")
    rejects = store_rejects(requests, new_workspace(spark, "rejects"))
    return rejects.read().select("request_id", "agent", "reasons")


def agent_fault_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and rate of each validation error per agent."""
    return admission.count_errors_per_agent(
        read_repartitioned(spark, data_dir, "ingest_requests")
    )


def ingest_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, accepted, invalid and duplicate requests."""
    return admission.count_requests(
        read_repartitioned(spark, data_dir, "ingest_requests")
    )


def ingest_drop_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept only events whose canonical UUID is not already in silver."""
    dedup_store = DedupStore(spark, new_workspace(spark, "known-ids"))
    dedup_store.learn(read_table(spark, data_dir, "silver_history"))
    accepted = dedup_store.accept(
        read_repartitioned(spark, data_dir, "ingest_requests")
    )
    return accepted.select("id", "request_id", "headline", "source", "timestamp")


def lost_event_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish missing accepted events to a copy of the topic and return them."""
    topic = ParquetTopic(spark, new_workspace(spark, "topic"))
    read_repartitioned(spark, data_dir, "topic_records").write.parquet(topic.path)
    return republish_missing_events(
        read_repartitioned(spark, data_dir, "ingest_requests"), topic
    )


def requests_to_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw requests into the topic and compute running sentiment counts per source."""
    workspace = new_workspace(spark, "chain")
    topic = ParquetTopic(spark, f"{workspace}/topic")
    requests = read_repartitioned(spark, data_dir, "ingest_requests")
    Gateway(spark, f"{workspace}/gateway", topic).ingest(requests)
    scorer = LexiconScorer(read_table(spark, data_dir, "sentiment_lexicon"))
    return (
        sentiment_by_source(topic.stream(), scorer, f"{workspace}/sentiment")
        .catch_up()
        .result()
    )


def stream_gateway_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gateway on the request stream and return the published events."""
    workspace = new_workspace(spark, "gateway")
    topic = ParquetTopic(spark, f"{workspace}/topic")
    StreamingGateway(
        stream_repartitioned(spark, data_dir, "ingest_requests"), topic, workspace
    ).job.catch_up()
    return decode_records(topic.read()).select(*EVENT_FIELDS)


def stream_gateway_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming gateway and return its stored responses and four counters."""
    workspace = new_workspace(spark, "gateway")
    requests = stream_repartitioned(spark, data_dir, "ingest_requests")
    gateway = StreamingGateway(
        requests, ParquetTopic(spark, f"{workspace}/topic"), workspace
    )
    responses = gateway.job.catch_up().result().drop("outcome")
    metrics = gateway.counters().withColumn("report", lit("metrics"))
    return responses.select(lit("reply").alias("report"), "*").unionByName(
        metrics, True
    )


def stream_gateway_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the request stream into gateway counters per agent and hour."""
    requests = stream_repartitioned(spark, data_dir, "ingest_requests")
    return live_counters(requests, new_workspace(spark, "counters")).catch_up().result()
