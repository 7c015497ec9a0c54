"""From raw documents to a training mix: quality, near duplicates, benchmark leaks, personal data, mixing.

Each stage consumes the previous stage's output and preserves its columns, including any extra ones. Text is
processed without truncation, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py hdfs:///tables hdfs:///mix
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from wayfold.llm.decontamination import drop_contaminated
from wayfold.llm.jaccard import drop_near_duplicates
from wayfold.llm.mixing import balanced_mixture
from wayfold.llm.pii import fit_pii_finder
from wayfold.llm.quality import fit_quality_classifier
from wayfold.llm.queries import read_table
from wayfold.scratch import materialize_to_parquet, load_or_compute
from wayfold.session import build_session


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter rows with a quality classifier trained on the labelled documents. Null text is treated as empty."""
    classifier = fit_quality_classifier(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return classifier.keep_good(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the lowest id per group. Rows with no words are all kept."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped, and nulls are preserved."""
    redacted_df = docs.withColumn("text", fit_pii_finder(docs).redact("text"))
    return redacted_df.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the corpus by word count, flattening the source, language and topic distributions.

    A null source or language is treated as a separate category, and duplicate rows share one sampling decision.
    """
    return balanced_mixture(docs).sample(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("personal_data", mask_personal_data),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str, workspace: str | None = None) -> DataFrame:
    """Apply all stages to the ``documents`` table, materializing each stage's output to shared storage.

    If ``workspace`` is set, outputs persist after the application exits, and an interrupted run resumes from the
    first incomplete stage. Completed stages are reused as is, so use a new workspace if the input tables change.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        compute = partial(stage, spark, docs, sf_dir)
        docs = (
            load_or_compute(spark, f"{workspace}/{name}", compute)
            if workspace
            else materialize_to_parquet(compute(), name)
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the mix")
    parser.add_argument(
        "--workspace",
        help="a shared folder that keeps each stage's result, to resume a stopped run",
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.workspace).write.parquet(
        arguments.output
    )
