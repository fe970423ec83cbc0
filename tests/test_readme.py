import re
from pathlib import Path

from stratafit.catalog import JOBS

README = (Path(__file__).parents[1] / "README.md").read_text()


def test_readme_lists_every_job():
    assert [name for name in JOBS if f"`{name}`" not in README] == []


def test_readme_example_runs(spark):
    customers_df = spark.range(400).selectExpr(
        "id",
        "double(id % 50) AS age",
        "double(id % 7) AS spend",
        "id % 50 > 30 AS churned",
    )
    namespace = {"customers": customers_df}
    exec(re.search(r"```python\n(.*?)```", README, re.DOTALL)[1], namespace)
    assert [row.test_auc > 0.95 for row in namespace["means"].collect()] == [True] * 4
