import pytest

from stratafit.execution import create_local_df
from stratafit.plans import deliveries as jobs
from stratafit.plans.experiment_logs import grid_results_report, search_trace_report
from stratafit.sources.tables import (
    SchemaError,
    read_csv,
    read_table,
    write_csv,
    write_if_absent,
)
from stratafit.sources.versioned import publish, read_published
from tests.builders import ARTICLE_HEADERS, make_article, make_csv_line, table


def test_read_table_supports_csv_with_header(spark, tmp_path):
    (tmp_path / "articles.csv").write_text(
        f"more,{','.join(ARTICLE_HEADERS)}\nx,{make_csv_line(7)}\n"
    )
    assert read_table(
        spark, str(tmp_path), "articles"
    ).first().asDict() == make_article(7)


def test_schema_error_lists_missing_and_mistyped_columns(spark, tmp_path):
    spark.range(1).selectExpr("string(id) AS src").write.parquet(
        f"{tmp_path}/graph_edges.parquet"
    )
    with pytest.raises(SchemaError, match="src is string, not bigint; dst is missing"):
        read_table(spark, str(tmp_path), "graph_edges")
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path), "reviews")


def test_read_table_upcasts_numeric_types_and_ignores_column_case(spark, tmp_path):
    edges_df = spark.range(1).selectExpr(
        "int(id) AS DST", "smallint(id) AS Src", "id AS more"
    )
    edges_df.write.parquet(f"{tmp_path}/graph_edges.parquet")
    result_df = read_table(spark, str(tmp_path), "graph_edges")
    assert result_df.dtypes == [("src", "bigint"), ("dst", "bigint")]


def test_csv_report_round_trip(spark, tmp_path):
    records = [(1, ' a,"b" ', 0.1 + 0.2), (2, None, None)]
    df = create_local_df(spark, records, "n int, text string, x double")
    assert sorted(write_csv(df, str(tmp_path / "report")).collect()) == records
    assert read_csv(spark, str(tmp_path / "report")).dtypes == df.dtypes


def test_write_if_absent_overwrites_only_incomplete_output(spark, tmp_path):
    path = tmp_path / "table"
    (path / "_temporary").mkdir(parents=True)
    assert write_if_absent(spark, str(path), lambda: spark.range(3)).count() == 3
    assert write_if_absent(spark, str(path), lambda: spark.range(9)).count() == 3


def test_failed_publish_preserves_previous_version(spark, tmp_path):
    publish(spark.range(3), str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        publish(
            spark.range(9).filter("assert_true(id < 8, 'stopped') IS NULL"),
            str(tmp_path),
        )
    assert read_published(spark, str(tmp_path)).count() == 3
