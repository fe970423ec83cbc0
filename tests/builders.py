"""Builders for small synthetic test tables, covering both valid data and edge cases."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stratafit.execution import create_local_df, materialize
from stratafit.operators.splits import FIT, TEST, VALIDATE, Resampling, Split
from stratafit.sources.schemas import COUNT_COLUMNS, CSV_HEADERS, TABLE_SCHEMAS, to_ddl

NAN, INF = float("nan"), float("inf")
BASE_TIMESTAMP = datetime(2024, 3, 1)
ARTICLE_HEADERS = [CSV_HEADERS.get(name, name) for name in TABLE_SCHEMAS["articles"]]


def write_rows(data_dir: Path, name: str, rows: Iterable[dict], part: int = 0) -> None:
    """Write ``rows`` as a Parquet part file of the table ``name``. Omitted columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(to_ddl(TABLE_SCHEMAS[name])))
    (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(list(rows), schema)
    pq.write_table(arrow_table, data_dir / f"{name}.parquet" / f"part-{part}.parquet")


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    records = [[row.get(column) for column in TABLE_SCHEMAS[name]] for row in rows]
    return create_local_df(spark, records, to_ddl(TABLE_SCHEMAS[name]))


def make_article(text_id: int | str, **overrides: object) -> dict:
    defaults = {"url": "u", "label": "objective", "totalwordscount": 100}
    sentence_features = {"sentence1st": 0, "sentencelast": 1, "txtcomplexity": 12.5}
    return {
        "text_id": text_id,
        **defaults,
        **dict.fromkeys(COUNT_COLUMNS, 1),
        **sentence_features,
        **overrides,
    }


def make_csv_line(text_id: int | str, **overrides: object) -> str:
    return ",".join(map(str, make_article(text_id, **overrides).values()))


def make_csv_file(
    file_id: int, *lines: str, day: int = 0, header: Sequence[str] = ARTICLE_HEADERS
) -> dict:
    text = "\n".join([",".join(header), *lines])
    return {
        "file_id": file_id,
        "sent_at": BASE_TIMESTAMP + timedelta(day),
        "csv_text": text,
    }


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def make_noisy_dataset(
    n_rows: int, n_features: int = 9, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Generate a binary dataset with two informative features, a constant one and duplicate rows."""
    rng = np.random.default_rng(seed)
    features = rng.normal(size=(n_rows, n_features)).round(2)
    features[:, -1] = 0.5
    features[::10] = features[0]
    logits = 3 * features[:, 0] - 2 * features[:, 1]
    return features, (logits + rng.logistic(size=n_rows) > 0).astype(int)


def make_fold_roles(n_rows: int, n_folds: int = 3) -> np.ndarray:
    """Return a row-by-split role matrix that assigns rows to test folds round-robin."""
    return np.where(
        np.arange(n_rows)[:, None] % n_folds == np.arange(n_folds), TEST, FIT
    )


def make_resampling(
    spark: SparkSession, features: np.ndarray, targets: np.ndarray, roles: np.ndarray
) -> Resampling:
    """Build a ``Resampling`` for the single task ``t``, using the row index as ``text_id``."""
    ids = range(len(targets))
    records = zip(
        ["t"] * len(ids), ids, targets.tolist(), features.tolist(), roles.tolist()
    )
    ddl = "task string, text_id bigint, target int, features array<double>, roles array<tinyint>"
    splits = [
        Split(
            "t",
            i,
            {"fold": i},
            int(np.isin(fold_roles, [FIT, VALIDATE]).sum()),
            int((fold_roles == TEST).sum()),
        )
        for i, fold_roles in enumerate(roles.T)
    ]
    return Resampling(materialize(create_local_df(spark, records, ddl)), splits)


def make_malformed_files() -> list[dict]:
    """Return synthetic CSV files with deliberately malformed lines and headers."""
    reversed_line = ",".join(reversed(make_csv_line(4, url="backwards").split(",")))
    crlf_file = make_csv_file(3, make_csv_line(5), "", make_csv_line(900), "", day=2)
    return [
        make_csv_file(
            1,
            make_csv_line(4, url='"a,""b"""', label='""'),
            "",
            make_csv_line(900, cc="", txtcomplexity="-3"),
            make_csv_line(900, url=" padded "),
            make_csv_line(6, url='"open'),
            make_csv_line(6, url='half"quoted'),
            make_csv_line(6) + ",",
            make_csv_line(6)[:20],
            make_csv_line(6, cc="1.5"),
            make_csv_line(6, cc=" 1"),
            make_csv_line(6, cc="+1"),
            make_csv_line(6, cc="٣"),
            make_csv_line(6, cc=2**63),
            make_csv_line(6, sentence1st=2**31),
            make_csv_line(6, txtcomplexity="1e3"),
            make_csv_line(6, txtcomplexity="9" * 400),
            make_csv_line(""),
            ",".join(ARTICLE_HEADERS),
            day=1,
        ),
        make_csv_file(
            2,
            reversed_line + ",x",
            day=1,
            header=[*map(str.upper, ARTICLE_HEADERS[::-1]), '"more"'],
        ),
        {**crlf_file, "csv_text": crlf_file["csv_text"].replace("\n", "\r\n")},
        make_csv_file(4, make_csv_line(7), header=[" TextID", *ARTICLE_HEADERS[1:]]),
        make_csv_file(5, make_csv_line(7) + ",1", header=[*ARTICLE_HEADERS, "CC"]),
        make_csv_file(6, make_csv_line(7), header=['"TextID', *ARTICLE_HEADERS[1:]]),
        make_csv_file(7),
        make_csv_file(8, header=[]),
        make_csv_file(9, ",".join(ARTICLE_HEADERS), make_csv_line(7), header=[]),
        make_csv_file(10, make_csv_line(5, url="late"), make_csv_line(8) + "\r"),
    ]
