import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

import corpus_pipeline
from stratafit.execution import scratch_scope
from stratafit.llm.tokenization import default_tokenizer_file
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    apply_random_edits,
    generate_words,
    table,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TOXIC = set(range(0, 200, 5))
COPIES = {201, 202}
LEAK = 203
PRIVATE = 204


@pytest.fixture(autouse=True)
def own_scope():
    with scratch_scope():
        yield


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    rng = random.Random(0)
    data_dir = tmp_path_factory.mktemp("corpus")
    # The insult and the email address are synthetic test data.
    words_by_id = {
        doc_id: generate_words(rng, 80) + ["wazzyquack"] * 3 * (doc_id in TOXIC)
        for doc_id in range(200)
    }
    benchmark_words = generate_words(rng, 30)
    words_by_id |= {
        201: words_by_id[1],
        202: apply_random_edits(rng, words_by_id[1], 1),
        LEAK: generate_words(rng, 50) + benchmark_words,
    }
    texts = {doc_id: " ".join(words) for doc_id, words in words_by_id.items()} | {
        PRIVATE: "Ask ann@mail.example now"
    }
    rows = [
        *texts.items(),
        (2, texts[2]),
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS, 300),
    ]
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in range(150)]
    tables = {
        "documents": table(
            spark,
            [(doc_id, text, None, None, -1) for doc_id, text in rows],
            DOCUMENT_SCHEMA,
        ),
        "labels": table(spark, labels, "doc_id long, toxic int"),
        "benchmark": table(
            spark, [(1, " ".join(benchmark_words))], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_drops_or_redacts_expected_documents_and_preserves_schema(
    spark, corpus_dir, tmp_path
):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    expected_dtypes, rows = docs_df.dtypes, docs_df.collect()
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [TOXIC, COPIES, {LEAK}, set()]
    ):
        stage(spark, docs_df, corpus_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        previous_rows, rows = rows, docs_df.collect()
        assert {row.doc_id for row in previous_rows} - {
            row.doc_id for row in rows
        } == dropped_ids
        assert docs_df.dtypes == expected_dtypes
    [redacted] = set(rows) - set(previous_rows)
    assert (redacted.doc_id, redacted.text, redacted.n_chars) == (
        PRIVATE,
        "Ask [EMAIL] now",
        15,
    )
    assert len({row.doc_id for row in rows}) == len(rows)
    assert_extra_columns_preserved(redacted)


def test_run_packs_retained_documents_and_resumes_from_saved_output(
    spark, corpus_dir, tmp_path, monkeypatch
):
    chunks = (
        corpus_pipeline.run(spark, corpus_dir, str(tmp_path)).orderBy("start").collect()
    )
    retained_rows = spark.read.parquet(f"{tmp_path}/4_personal_data").collect()
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    assert len(retained_rows) == 168
    for row in retained_rows:
        ids = np.frombuffer(
            b"".join(chunk.ids for chunk in chunks if chunk.doc_id == row.doc_id), "<u4"
        )
        assert tokenizer.decode(ids[:-1].tolist()) == (row.text or "")
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, print) for name, _ in corpus_pipeline.STAGES]
    )
    assert corpus_pipeline.run(spark, corpus_dir, str(tmp_path)).count() == len(chunks)


@pytest.mark.parametrize(
    "name", ["toxicity", "near_duplicates", "decontamination", "packing"]
)
def test_stage_limits_arrow_batch_size_for_long_texts(spark, corpus_dir, name):
    dict(corpus_pipeline.STAGES)[name](
        spark, table(spark, [], DOCUMENT_SCHEMA), corpus_dir
    )
    batch_bytes_udf = arrow_udf(
        lambda texts: pa.repeat(texts.nbytes, len(texts)), "long"
    )
    texts_df = spark.range(200, numPartitions=1).selectExpr(
        "rpad(id, 100000, 'x') AS text"
    )
    assert texts_df.select(F.max(batch_bytes_udf("text"))).first()[0] < 5_000_000


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, corpus_dir, name, stage):
    assert stage(spark, table(spark, [], DOCUMENT_SCHEMA), corpus_dir).collect() == []
