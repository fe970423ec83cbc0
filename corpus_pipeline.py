"""Pipeline that turns raw documents into packed training sequences.

Run it as ``spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER``. The input directory holds
``documents``, ``labels`` and ``benchmark`` as Parquet tables. Each stage's output is written before
the next stage reads it, so a restarted run resumes after the last completed stage.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from stratafit.execution import new_scratch_path, limit_batch_bytes, scratch_scope
from stratafit.llm.decontamination import find_contamination
from stratafit.llm.frames import pack_row_struct
from stratafit.llm.jaccard import JaccardJoin, drop_near_duplicates
from stratafit.llm.packing import pack_documents
from stratafit.llm.pii import detect_pii, redact_text
from stratafit.llm.tables import read_corpus_table
from stratafit.llm.tokenization import default_tokenizer_file
from stratafit.llm.toxicity import fit_toxicity_model, score_toxicity
from stratafit.session import build_session
from stratafit.sources.tables import write_if_absent


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop those predicted toxic.

    Rows with null or empty text are kept. Like the next three stages, this one preserves the input
    columns regardless of their names, and returns no rows for empty input.
    """
    limit_batch_bytes(spark)
    model = fit_toxicity_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    scored_df = score_toxicity(docs.select(pack_row_struct(), "text"), model)
    return scored_df.filter("predicted = 0 OR coalesce(text, '') = ''").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose five-word shingles have a Jaccard similarity of at least 0.8.

    Each group keeps the document with the smallest id, exactly once even if its row is duplicated.
    Rows with no words or no id are kept.
    """
    limit_batch_bytes(spark)
    return drop_near_duplicates(docs, JaccardJoin(shingle_words=5, threshold=0.8))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Rows with null or empty text are kept."""
    limit_batch_bytes(spark)
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    flagged_df = find_contamination(
        docs.select(pack_row_struct(), "text"), benchmark_df
    )
    return flagged_df.filter("NOT contaminated").select("row.*")


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with tags such as ``[EMAIL]`` and recompute ``n_chars`` where the text changed.

    No rows are dropped, and null text remains null.
    """
    pii_df = detect_pii(docs.select(pack_row_struct(), "doc_id", "text"))
    redacted_df = pii_df.select("row", redact_text().alias("text"))
    is_changed = col("text") != col("row.text")
    n_chars = when(is_changed, length("text")).otherwise(col("row.n_chars"))
    row = col("row").withField("text", col("text")).withField("n_chars", n_chars)
    return redacted_df.select(row.alias("row")).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its chunks with their positions in 1,024-token sequences.

    Null or empty text produces only the end-of-text token. Other columns are ignored.
    """
    limit_batch_bytes(spark)
    chunks_df = pack_documents(docs, default_tokenizer_file(), window=1024)
    return chunks_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks.

    Each stage writes to a subdirectory of ``output_dir``, which defaults to a new path in the
    shared directory.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    df = read_corpus_table(spark, sf_dir, "documents")
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        with scratch_scope():
            path = f"{output_dir}/{stage_number}_{name}"
            df = write_if_absent(spark, path, partial(stage, spark, df, sf_dir))
    return df


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("input_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    run(build_session(), arguments.input_dir, arguments.output_dir)
