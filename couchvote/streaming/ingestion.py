"""Streaming ingestion of raw lines from ratings files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from couchvote.sources.csv_files import RATINGS
from couchvote.sources.deliveries import IngestionTables
from couchvote.sources.stored import StoredTable
from couchvote.streaming.job import StreamJob


class RatingsLoader(StreamJob):
    """Routes each line to the typed table or the quarantine and maintains a per-file report."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.intake = IngestionTables(spark, folder, RATINGS)
        self.table = self.intake.accepted
        self.report = StoredTable(spark, f"{folder}/report")

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(F.col("file_kind") == RATINGS.kind)

    def store(self, batch_df: DataFrame, label: str) -> None:
        self.intake.add(batch_df, label)
        # Count the written rows, not the input, to keep the report consistent with the tables.
        written_df = self.intake.accepted.changes(label).unionByName(
            self.intake.quarantine.changes(label), allowMissingColumns=True
        )
        file_stats_df = written_df.groupBy("file_name").agg(
            F.count("rating").alias("n_accepted"),
            F.count("reason").alias("n_rejected"),
            F.sum("rating").alias("rating_sum"),
        )
        self.report.add(file_stats_df, label)

    def result(self) -> DataFrame:
        return (
            self.report.read()
            .groupBy("file_name")
            .agg(
                F.sum("n_accepted").alias("n_accepted"),
                F.sum("n_rejected").alias("n_rejected"),
                F.try_divide(F.sum("rating_sum"), F.sum("n_accepted")).alias(
                    "mean_rating"
                ),
            )
        )
