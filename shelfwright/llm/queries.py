"""Corpus jobs. Each applies one operator, with production settings, to the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwright.llm import web
from shelfwright.llm.decontamination import build_contamination_report
from shelfwright.llm.exact_dedup import deduplicate_files
from shelfwright.llm.language import LanguageModel, identify_languages
from shelfwright.llm.line_dedup import remove_boilerplate
from shelfwright.llm.mixing import SourceMixer, assign_cyclic_weights
from shelfwright.llm.personal_data import PII_KINDS, find_personal_data
from shelfwright.llm.ppm import PpmModel
from shelfwright.llm.quality import QualityModel, classify_quality
from shelfwright.llm.simhash import find_near_duplicate_groups
from shelfwright.llm.tables import read_corpus_table
from shelfwright.llm.unigram import UnigramModel
from shelfwright.llm.url_filter import (
    ALLOW,
    BLOCK,
    SiteRule,
    classify_urls,
    mine_rules,
    match_site_rule,
)
from shelfwright.operators.joins import skew_join
from shelfwright.sources.tables import table_path

WEIGHT_CYCLE = (1, 2, 3)

SITE_RULES = (
    SiteRule(BLOCK, "net"),
    SiteRule(ALLOW, "example.net", "/en/"),
    SiteRule(BLOCK, "example.com", "/de/"),
    SiteRule(ALLOW, "org", "/fr/"),
)

# Documents are assigned to folds by the CRC-32 of their id. One fold is held out from language model training.
N_FOLDS, HELD_OUT_FOLD = 7, 2


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and which one."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return build_contamination_report(docs, items)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document and every page.

    The documents' ``lang`` column is the text model's training label, so it is not used as a prediction input. Each
    row has either a ``doc_id`` or a ``page_id``.
    """
    model = LanguageModel.train(read_corpus_table(spark, data_dir, "documents"))
    return (
        identify_languages(_read_documents_and_pages(spark, data_dir), model)
        .select("id.*", "*")
        .drop("id")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines shared by many sources from every document."""
    return remove_boilerplate(read_corpus_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix with source weights cycling through 1, 2 and 3."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return SourceMixer().plan(docs, assign_cyclic_weights(docs, WEIGHT_CYCLE))


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def exact_dedup(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report which exact duplicate is kept for each document. With a ``work_dir``, reruns hash only new files."""
    report = deduplicate_files(
        spark, table_path(data_dir, "documents"), work_dir and f"{work_dir}/exact_dedup"
    )
    return report.drop("locator").withColumnRenamed("digest", "text_sha256")


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a PPM model and an add-one unigram model, both trained with one fold held out.

    Documents with a null id are never held out.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    train_docs = docs.where(~_is_held_out(F.col("doc_id")))
    unigram_model = UnigramModel.train(train_docs)
    baseline_scores = unigram_model.score(docs).withColumnRenamed("score", "base_score")
    ppm_scores = PpmModel.train(train_docs).score(docs).dropDuplicates(["key"])
    return skew_join(baseline_scores, ppm_scores, "key").select(
        "key.doc_id",
        _is_held_out(F.col("key.doc_id")).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(unigram_model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify documents and pages by quality and toxicity. Each row has either a ``doc_id`` or a ``page_id``."""
    classified = classify_quality(
        _read_documents_and_pages(spark, data_dir),
        _train_quality_model(spark, data_dir),
    )
    return classified.select("id.*", "*").drop("id")


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    Rules are mined from all pages. Each page is labelled by a matching manual rule, falling back to the text
    classifier trained on the labels table, which blocks low-quality and toxic pages.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    texts = pages.select("url", web.visible_text("html").alias("text"))
    scored = _train_quality_model(spark, data_dir).log_odds(texts, "url")
    content_verdict = F.when(
        (F.col("log_odds") < 0) | (F.col("toxic_log_odds") > 0), BLOCK
    ).otherwise(ALLOW)
    labelled = scored.select(
        "url",
        F.coalesce(
            match_site_rule("url", SITE_RULES)["verdict"], content_verdict
        ).alias("verdict"),
    )
    return classify_urls(pages, mine_rules(labelled), SITE_RULES)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document, with counts and a digest of the unobfuscated spans."""
    plain_spans = F.filter("spans", lambda span: ~span["disguised"])

    def count_plain_spans(kind: str) -> Column:
        return (
            F.size(F.filter(plain_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_plain_spans, PII_KINDS),
        F.sha2(_format_spans(plain_spans), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def _read_documents_and_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union documents and pages into one schema. Documents use their source as host and have no path or markup."""
    null_id = F.lit(None).cast("long")
    docs = read_corpus_table(spark, data_dir, "documents").select(
        F.struct("doc_id", null_id.alias("page_id")).alias("id"),
        "text",
        F.col("source").alias("host"),
    )
    pages = read_corpus_table(spark, data_dir, "pages").select(
        F.struct(null_id.alias("doc_id"), "page_id").alias("id"),
        web.visible_text("html").alias("text"),
        web.url_host("url").alias("host"),
        web.url_path("url").alias("path"),
        web.declared_language("html").alias("declared"),
    )
    return docs.unionByName(pages, allowMissingColumns=True)


def _train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    return QualityModel.train(
        *(read_corpus_table(spark, data_dir, name) for name in ("documents", "labels"))
    )


def _is_held_out(doc_id: Column) -> Column:
    return (F.crc32(doc_id.cast("string").cast("binary")) % N_FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )


def _format_spans(spans: Column) -> Column:
    entries = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(entries, ",")
