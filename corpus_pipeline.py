"""Pipeline that turns raw documents into packed training sequences.

Filters toxic and low-quality documents, removes near-duplicates, redacts secrets, and packs the
remaining documents. Each stage reads the Parquet output of the previous stage, so losing an
executor only requires recomputing part of one stage.

Every stage handles null, empty and very long texts, empty tables and extra columns. From
deduplication onward, `doc_id` is a unique key: null IDs are dropped and duplicate IDs count once.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.near_duplicates import drop_near_duplicates
from tillroll.llm.quality import drop_low_quality
from tillroll.llm.queries import (
    packing_layout,
    train_quality_model,
    train_toxicity_model,
)
from tillroll.llm.secret_scan import PLACEHOLDER, redact_secrets
from tillroll.llm.toxicity import drop_toxic
from tillroll.session import build_session
from tillroll.sources import folders
from tillroll.sources.scratch import new_scratch_path
from tillroll.sources.tables import read_table, write_output


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a weakly supervised toxicity classifier on `docs` and drop the documents it flags."""
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir))


def without_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using rules learned from the labelled subset of `docs`."""
    return drop_low_quality(docs, train_quality_model(docs, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each group linked by Jaccard similarity >= 0.8 on 5-word shingles."""
    return drop_near_duplicates(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute `n_chars` for redacted documents."""
    redacted_df = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    n_chars = F.when(F.col("text").contains(PLACEHOLDER), F.length("text"))
    return redacted_df.withColumn("n_chars", n_chars.otherwise(F.col("n_chars")))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into pieces and pack them into 1,024-token sequences."""
    return packing_layout(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("quality", without_low_quality),
    ("near_duplicates", without_near_duplicates),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(
    spark: SparkSession, sf_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, which must also contain `labels`.

    Each stage writes a table named after it to `output_folder`, which defaults to a new path in
    the shared scratch directory. Rerunning with the same `output_folder` resumes after the last
    completed stage.
    """
    output_path = output_folder or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if folders.exists(spark, f"{output_path}/{name}/_SUCCESS"):
            docs = spark.read.parquet(f"{output_path}/{name}")
        else:
            docs = write_output(stage(spark, docs, sf_dir), output_path, name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="folder for the table of each stage; reuse it to resume"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output).show()
