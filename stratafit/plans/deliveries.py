"""Jobs that ingest delivered article CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratafit.execution import cached, new_scratch_path, ensure_min_partitions
from stratafit.sources import deliveries
from stratafit.sources.tables import read_table, write_table
from stratafit.sources.versioned import publish


def ingest_article_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse every valid line of the delivered files into a typed article record.

    Stores the raw files under ``landing``, then loads all files in that directory. Writes the
    typed ``articles``, and quarantines ``rejected_files`` and ``rejected_lines`` with their
    rejection reasons.
    """
    output_dir = output_dir or new_scratch_path(spark, "ingest_article_files")
    deliveries.land_files(_read_article_files(spark, data_dir), f"{output_dir}/landing")
    files_df = deliveries.read_landed_files(spark, f"{output_dir}/landing")
    with cached(files_df), cached(deliveries.check_lines(files_df)) as lines_df:
        write_table(deliveries.rejected_files(files_df), f"{output_dir}/rejected_files")
        write_table(deliveries.rejected_lines(lines_df), f"{output_dir}/rejected_lines")
        articles_df = write_table(
            deliveries.accepted_articles(lines_df), f"{output_dir}/articles"
        )
    return deliveries.pack_counts(articles_df)


def quarantine_article_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the delivered lines that fail validation, so that the sender can fix them.

    Writes ``rejected_lines`` partitioned by reason.
    """
    output_dir = output_dir or new_scratch_path(spark, "quarantine_article_lines")
    rejected_df = deliveries.rejected_lines(
        deliveries.check_lines(_read_article_files(spark, data_dir))
    )
    return write_table(rejected_df, f"{output_dir}/rejected_lines", ["reason"])


def infer_file_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each delivered file from all of its lines."""
    return deliveries.infer_columns(_read_article_files(spark, data_dir))


def upsert_articles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the delivered articles into the article table and return the result.

    Publishes the result as the next version of ``articles``, so an interrupted run leaves the
    previous version intact. Also writes ``rejected_lines``.
    """
    output_dir = output_dir or new_scratch_path(spark, "upsert_articles")
    articles_df = read_table(spark, data_dir, "articles")
    with cached(
        deliveries.check_lines(_read_article_files(spark, data_dir))
    ) as lines_df:
        write_table(deliveries.rejected_lines(lines_df), f"{output_dir}/rejected_lines")
        merged_df = deliveries.merge_articles(
            articles_df, deliveries.accepted_articles(lines_df)
        )
        return deliveries.pack_counts(publish(merged_df, f"{output_dir}/articles"))


def _read_article_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_table(spark, data_dir, "article_files"))
