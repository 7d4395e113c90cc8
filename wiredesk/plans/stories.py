"""Plans that analyse headlines reported by multiple sources."""

from pyspark.sql import DataFrame, SparkSession

from wiredesk.operators import outlets, stories
from wiredesk.sources.inputs import read_table


def source_first_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often each source reports a shared headline first, and its mean delay if not."""
    return outlets.compute_first_report_stats(
        read_table(spark, data_dir, "silver_history")
    )


def story_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster bronze events into stories: connected components of duplicates and corrections."""
    return stories.story_clusters(read_table(spark, data_dir, "bronze_news"))
