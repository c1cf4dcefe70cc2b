"""Training corpus pipeline: language filtering, exact and near deduplication, decontamination and source mixing.

Each stage consumes the output of the previous one. The first four only filter rows and preserve all input columns,
regardless of name. Null text is treated as empty, null ids and sources are treated as regular values, long texts are
not truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwright.llm.decontamination import drop_contaminated
from shelfwright.llm.exact_dedup import drop_exact_duplicates
from shelfwright.llm.language import LanguageModel, filter_by_language_confidence
from shelfwright.llm.mixing import SourceMixer, assign_cyclic_weights
from shelfwright.llm.queries import WEIGHT_CYCLE
from shelfwright.llm.simhash import drop_near_duplicates
from shelfwright.llm.tables import read_corpus_table
from shelfwright.storage.scratch import scratch_folder, scratch_scope


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by language confidence, training on the labelled documents in ``sf_dir``. Drops texts without letters."""
    model = LanguageModel.train(read_corpus_table(spark, sf_dir, "documents"))
    return filter_by_language_confidence(docs, model, host=F.col("source"))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping one row with the largest id per group."""
    return drop_exact_duplicates(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs)


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the target source weights. Each copy is a separate row, numbered in ``copy``."""
    return SourceMixer().mix(docs, assign_cyclic_weights(docs, WEIGHT_CYCLE))


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("source_mix", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output as Parquet to shared scratch storage.

    Intermediate outputs are deleted afterwards; only the final output is retained.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    output_dir = scratch_folder(spark)
    with scratch_scope():
        for stage_number, (_, stage) in enumerate(STAGES, 1):
            stage_dir = (
                output_dir if stage_number == len(STAGES) else scratch_folder(spark)
            )
            with scratch_scope():
                stage(spark, docs, sf_dir).write.parquet(stage_dir)
            docs = spark.read.parquet(stage_dir)
    return docs
