"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes the previous stage's output and the directory containing the ``labels`` and
``benchmark`` tables. All columns are preserved, and empty input produces empty output. Null and
empty texts are never flagged or deduplicated, so they reach the mixing stage with zero weight.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sqlinlay.distributed.evaluation import repartition_if_small
from sqlinlay.llm import decontamination, line_dedup, near_dedup, queries, toxicity
from sqlinlay.llm.corpus import read_table, unique_column_name
from sqlinlay.sources.scratch import new_scratch_path, scratch_scope
from sqlinlay.sources.storage import literal_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the rows whose text scores as toxic, whatever their other columns hold."""
    docs = repartition_if_small(docs)
    return toxicity.drop_toxic(
        docs, queries.train_toxicity_model(docs, sf_dir), queries.TOXICITY_THRESHOLD
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove three-line spans that occur earlier, and drop documents left empty as a result.

    ``n_chars``, if present, is recomputed for modified texts. Duplicate rows get identical edits
    and are left for the next stage to deduplicate.
    """
    cuts_column = unique_column_name(docs, "cuts")
    cleaned_df = line_dedup.remove_repeated_lines(docs, cuts_column=cuts_column)
    is_modified = F.size(cuts_column) > 0
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cleaned_df = cleaned_df.withColumn(
            "n_chars", F.when(is_modified, length).otherwise(F.col("n_chars"))
        )
    return cleaned_df.filter(~is_modified | (F.col("text") != "")).drop(cuts_column)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each group of near-duplicates (80% overlap of five-word shingles)."""
    return near_dedup.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark passage, including rows with a null id."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows according to the source mix, treating null as a separate source.

    Copies are numbered in an appended column: ``epoch``, or ``epoch_`` if that name is taken.
    """
    return queries.plan_source_mix(docs).take(docs, queries.MIX_BUDGET)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output to shared scratch storage as Parquet.

    A stage's intermediate tables are deleted as soon as its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(literal_path(output_path))
    return docs
