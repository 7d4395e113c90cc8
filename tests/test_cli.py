"""End-to-end CLI tests that chain commands so each reads another's output."""

import pytest

from tests.odd_tables import LEXICON, write_tables
from tests.support import NOON, body, collect_rows, uuid
from wiredesk import cli
from wiredesk.plans.catalog import all_plans

BODIES = [
    body(1),
    body(1),
    body(2, headline="ACME sinks", timestamp="2025-03-11T09:00:00Z"),
    "{}",
]
ACCEPTED_IDS = [(uuid(1),), (uuid(2),)]


@pytest.fixture
def wiredesk(spark, tmp_path, capsys):
    """Return a CLI runner that expands ~ to ``tmp_path`` and parses stdout into rows of cells."""
    tables = {
        "ingest_requests": [(n, NOON, "a", text) for n, text in enumerate(BODIES)],
        "labeled_headlines": [(n, "ACME gains", "positive", n == 0) for n in range(4)],
        "sentiment_lexicon": LEXICON,
    }
    write_tables(tmp_path, tables)

    def run_command(command):
        cli.main([arg.replace("~", str(tmp_path)) for arg in command.split()], spark)
        return [
            row.replace("|", " ").split()
            for row in capsys.readouterr().out.splitlines()
        ]

    return run_command


def test_pipeline_from_requests_through_lakehouse_to_export(spark, tmp_path, wiredesk):
    counters = wiredesk(
        "gateway --requests ~/ingest_requests.parquet --state ~/s --topic ~/topic"
    )
    assert ["4", "2", "1", "1"] in counters
    wiredesk("bronze --topic ~/topic --bronze ~/bronze --progress ~/progress --once")
    wiredesk("silver --bronze ~/bronze --silver ~/silver --quarantine ~/quarantine")
    wiredesk("backfill --bronze ~/bronze --silver ~/silver 2025-03-11")
    assert ["2025-03-11", "1", "0", "0", "1"] in wiredesk(
        "repair --silver ~/silver --out ~/clean"
    )
    wiredesk("export --silver ~/clean --out ~/export 2025-03-10 2025-03-11")
    assert collect_rows(spark.read.json(f"{tmp_path}/export"), "id") == ACCEPTED_IDS
    wiredesk("compact --bronze ~/bronze --out ~/compacted")
    assert collect_rows(spark.read.parquet(f"{tmp_path}/compacted"), "arrival_seq") == [
        (1,),
        (2,),
    ]
    assert ["2025-03-11", "1", "0"] in wiredesk("takedown --path ~/clean silver wire")


def test_pipeline_from_requests_to_archive_and_live_counts(spark, tmp_path, wiredesk):
    wiredesk(
        "live-gateway --requests ~/ingest_requests.parquet --state ~/s --topic ~/topic --once"
    )
    wiredesk("archive --topic ~/topic --out ~/archive --once")
    profile = wiredesk("profile --archive ~/archive/lines")
    assert ["keyword", "acme", "2"] in profile
    assert [row[1] for row in profile if row[:1] == ["hour"]] == ["9", "12"]
    wiredesk("load-archive --archive ~/archive/lines --out ~/loaded --once")
    assert (
        collect_rows(spark.read.parquet(f"{tmp_path}/loaded/bronze"), "id")
        == ACCEPTED_IDS
    )
    assert ["Wire", "2"] in wiredesk("counts --topic ~/topic --out ~/counts --once")
    scorer_args = "--lexicon ~/sentiment_lexicon.parquet"
    sentiment_counts = wiredesk(
        f"sentiment --topic ~/topic --out ~/tone {scorer_args} --once"
    )
    assert ["Wire", "negative", "1"] in sentiment_counts
    for command in (
        "counts --out ~/late",
        f"sentiment --out ~/late-tone {scorer_args}",
    ):
        output_rows = wiredesk(f"{command} --topic ~/topic --once --from-latest")
        assert not any("Wire" in row for row in output_rows)


def test_training_prints_the_holdout_accuracy(wiredesk):
    assert ["1", "1.0"] in wiredesk(
        "train --labels ~/labeled_headlines.parquet --out ~/model"
    )


def test_plans_are_listed_and_run_by_name(spark, tmp_path, wiredesk):
    assert [row[0] for row in wiredesk("plans")] == list(all_plans())
    wiredesk("run ingest_counters --data ~ --out ~/result")
    assert collect_rows(spark.read.parquet(f"{tmp_path}/result")) == [(4, 2, 1, 1)]
