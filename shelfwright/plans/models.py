"""Models trained on the catalog to automate manual curation checks: data types, file sizes and missing uploads.

Files that first appear in the latest release are held out as the test split, because the models will be
used to score new files.
"""

import math
from fractions import Fraction

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.fpm import FPGrowth
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwright.errors import CatalogError
from shelfwright.functions.values import null_if_empty_string
from shelfwright.operators.flat import (
    get_live_releases_with_metadata,
    get_participant_links,
)
from shelfwright.operators.joins import skew_join
from shelfwright.operators.releases import (
    get_live_file_metadata_types,
    latest_release_subquery,
)
from shelfwright.schemas import METADATA_FIELDS
from shelfwright.sources.staging import Staging, read_staging
from shelfwright.storage.scratch import materialize, materialize_with_metrics
from shelfwright.storage.workspace import Workspace

# Number of hashed features; the classifier stores this many weights per data type.
N_NAME_FEATURES = 1 << 14

# A file more than this many orders of magnitude below its expected size is probably corrupt.
SUSPECT_SHORTFALL = 2

# The size model uses the median of the first of these groups that has enough training files.
SIZE_GROUPS = (
    METADATA_FIELDS,
    ("data_type", "data_format"),
    ("data_type",),
    ("data_format",),
    (),
)
MIN_GROUP_FILES = 5

_UUID_PREFIX = r"\A[0-9a-f]{8}(-[0-9a-f]{4}){3}-[^_]*_"


def data_type_suggestion(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train a classifier on file names and sizes to suggest a data type where metadata is missing or conflicting.

    The model is naive Bayes over file name tokens, the extension and the bucketed log size.
    It trains in one pass and scores without a shuffle.
    """
    is_train = F.col("split") == "train"
    files, metrics = materialize_with_metrics(
        _labelled_files(read_staging(spark, data_dir)), n_train=F.count_if(is_train)
    )
    base_columns = ("file_id", "split", "known_type")
    if not metrics["n_train"]:
        return files.selectExpr(
            *base_columns,
            "string(NULL) AS suggested_type",
            "double(NULL) AS confidence",
        )

    with Workspace(spark, work_dir).export("data_type_model").publishing() as draft:
        _fit_type_model(files.where(is_train)).save(draft.folder)
    predictions = PipelineModel.load(draft.folder).transform(files)
    return predictions.select(
        *base_columns,
        "suggested_type",
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


def file_size_model(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate the expected file size per metadata type, and flag live files that are abnormally small.

    The model is a table of medians, which are robust to corrupt uploads in the training data. Rare
    or unseen types fall back to progressively broader groups.
    """
    staging = read_staging(spark, data_dir)
    is_train = F.col("split") == "train"
    files, metrics = materialize_with_metrics(
        _files_with_sizes(staging), n_train=F.count_if(is_train)
    )
    if not metrics["n_train"]:
        raise CatalogError(
            "there are no live files from before the newest release to learn sizes from"
        )

    groups = staging.metadata_type.select(
        "metadata_type_id", F.posexplode(_size_groups()).alias("breadth", "group")
    )
    model = Workspace(spark, work_dir).table("file_size_model")
    model.replace(
        files.where(is_train)
        .join(groups, "metadata_type_id")
        .groupBy("breadth", "group")
        .agg(
            F.percentile_approx("log_size", 0.5, 1_000).alias("median"),
            F.count("*").alias("n_files"),
        )
        .where(
            (F.col("n_files") >= MIN_GROUP_FILES)
            | (F.col("breadth") == len(SIZE_GROUPS) - 1)
        )
    )
    expected_sizes = (
        groups.join(model.read(), ["breadth", "group"])
        .groupBy("metadata_type_id")
        .agg(F.min_by("median", "breadth").alias("expected_log_size"))
    )
    is_suspect = F.col("log_size") < F.col("expected_log_size") - SUSPECT_SHORTFALL
    predictions = skew_join(files, expected_sizes, "metadata_type_id")
    return predictions.select(
        *files.columns, "expected_log_size", is_suspect.alias("suspect")
    )


def strategy_association_rules(
    spark: SparkSession,
    data_dir: str,
    min_support: float = 0.05,
    min_confidence: float = 0.6,
) -> DataFrame:
    """Mine association rules from participants' experimental strategies; violations may indicate missing uploads."""
    baskets, metrics = materialize_with_metrics(
        _strategy_baskets(read_staging(spark, data_dir)), count=F.count("*")
    )
    n_baskets = max(metrics["count"], 1)
    # Subtract 0.5 from the minimum count so floating-point error cannot raise the threshold by one.
    min_count = max(math.ceil(Fraction(str(min_support)) * n_baskets), 1)
    itemsets = (
        FPGrowth(itemsCol="strategies", minSupport=(min_count - 0.5) / n_baskets)
        .fit(baskets)
        .freqItemsets
    )
    itemsets = materialize(itemsets.withColumn("items", F.sort_array("items")))

    rules = (
        itemsets.select(
            "items",
            F.col("freq").alias("n_both"),
            F.explode("items").alias("consequent"),
        )
        .withColumn("antecedent", F.array_remove("items", F.col("consequent")))
        .join(itemsets.toDF("antecedent", "n_antecedent"), "antecedent")
        .join(
            itemsets.toDF("single", "n_consequent"),
            F.col("single") == F.array("consequent"),
        )
    )
    confidence = F.col("n_both") / F.col("n_antecedent")
    return rules.where(confidence >= min_confidence).select(
        "antecedent",
        "consequent",
        "n_both",
        (F.col("n_antecedent") - F.col("n_both")).alias("n_lacking"),
        confidence.alias("confidence"),
        (confidence / (F.col("n_consequent") / n_baskets)).alias("lift"),
    )


def _train_test_split(staging: Staging) -> Column:
    """Assign a file to the test split if its ``first_release`` is the latest release, otherwise to train."""
    return F.when(
        F.col("first_release") == latest_release_subquery(staging), "test"
    ).otherwise("train")


def _labelled_files(staging: Staging) -> DataFrame:
    """Return each file's feature tokens (``clues``), split, and data type label if its release rows agree on one."""
    data_type = null_if_empty_string("data_type")
    labels = (
        staging.ar_file_info.join(staging.metadata_type, "metadata_type_id", "left")
        .groupBy("file_id")
        .agg(
            F.when(F.min(data_type) == F.max(data_type), F.min(data_type)).alias(
                "known_type"
            ),
            F.min("release_version").alias("first_release"),
        )
    )
    split = F.when(F.col("known_type").isNull(), "unlabelled").otherwise(
        _train_test_split(staging)
    )
    files = staging.data_file.join(labels, "file_id", "left")
    return files.select(
        "file_id", split.alias("split"), "known_type", _feature_tokens().alias("clues")
    )


def _feature_tokens() -> Column:
    """Tokenize the uploaded file name and add a size bucket (three per power of ten), alone and with the extension."""
    name = F.regexp_replace(
        F.lower(F.coalesce("file_name", F.lit(""))), _UUID_PREFIX, ""
    )
    size_bucket = F.floor(
        3 * F.log10(F.when(F.col("file_size") > 0, F.col("file_size")))
    )
    size_token = F.concat_ws(":", F.lit("size"), size_bucket.cast("string"))
    size_extension_token = F.concat_ws(
        ":", size_token, F.substring_index(name, ".", -1)
    )
    return F.concat(
        F.regexp_extract_all(name, F.lit(r"\p{L}+"), 0),
        F.array(size_token, size_extension_token),
    )


def _fit_type_model(train_df: DataFrame) -> PipelineModel:
    """Fit the data type classifier. The model needs only ``clues``, so it can also score unlabelled files."""
    label_indexer = StringIndexer(
        inputCol="known_type", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(train_df)
    stages = [
        HashingTF(
            inputCol="clues",
            outputCol="features",
            numFeatures=N_NAME_FEATURES,
            binary=True,
        ),
        NaiveBayes(smoothing=0.05),
        IndexToString(
            inputCol="prediction",
            outputCol="suggested_type",
            labels=label_indexer.labels,
        ),
    ]
    return Pipeline(stages=stages).fit(label_indexer.transform(train_df))


def _files_with_sizes(staging: Staging) -> DataFrame:
    first_releases = staging.ar_file_info.groupBy("file_id").agg(
        F.min("release_version").alias("first_release")
    )
    return (
        get_live_file_metadata_types(staging)
        .where(F.col("file_size") > 0)
        .join(first_releases, "file_id")
        .join(staging.metadata_type, "metadata_type_id", "left_semi")
        .select(
            "file_id",
            "metadata_type_id",
            _train_test_split(staging).alias("split"),
            F.log10("file_size").alias("log_size"),
        )
    )


def _size_groups() -> Column:
    """Return a metadata type's group key for each level of ``SIZE_GROUPS``."""
    return F.array(
        *(F.to_json(F.array(*columns).cast("array<string>")) for columns in SIZE_GROUPS)
    )


def _strategy_baskets(staging: Staging) -> DataFrame:
    """Collect the distinct strategies of each participant's live files. The metadata table bounds the basket size."""
    strategies = (
        get_live_releases_with_metadata(staging)
        .where(F.col("experimental_strategy") != "")
        .select("file_id", "experimental_strategy")
        .distinct()
        .join(staging.data_file, "file_id", "left_semi")
    )
    return (
        skew_join(get_participant_links(staging), strategies, "file_id")
        .groupBy("participant_id")
        .agg(F.collect_set("experimental_strategy").alias("strategies"))
    )
