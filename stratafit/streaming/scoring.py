"""Streaming inference that scores incoming articles with the stored networks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, when

from stratafit.execution import new_scratch_path
from stratafit.learners.stored import load_networks, score_networks
from stratafit.operators.features import is_complete, build_raw_vectors
from stratafit.sources.tables import read_table
from stratafit.streaming.files import TriggerConfig, read_stream, run_stream


def stream_score_articles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append each network's prediction for each new article to ``scores`` and return that table.

    Articles with missing values get the status ``incomplete`` and a null score. The query is
    stateless, and the file sink's metadata log prevents duplicate rows after a restart.
    """
    output_dir = output_dir or new_scratch_path(spark, "stream_score_articles")
    articles_df = read_stream(spark, data_dir, "articles", pace).withColumn(
        "status", when(is_complete(), "scored").otherwise("incomplete")
    )
    vectors_df = build_raw_vectors(articles_df, "text_id", "status").withColumn(
        "features", expr("if(status = 'scored', features, NULL)")
    )
    scores_df = score_networks(
        vectors_df, load_networks(read_table(spark, data_dir, "networks"))
    )
    path = f"{output_dir}/scores"
    run_stream(
        scores_df.writeStream.format("parquet").option("path", path), output_dir, pace
    )
    return spark.read.schema(scores_df.schema).parquet(path)
