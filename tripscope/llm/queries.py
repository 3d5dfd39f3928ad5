"""Reports of the text and web operators over the tables documents, labels, benchmark and pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripscope.llm import byte_pair, decontaminate, html_text, jaccard_join, language_id, quality_classifier, quality_rules, suffix_dedup, token_alignment, toxicity, url_filter, warc
from tripscope.session import scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word n-grams."""
    return jaccard_join.similar_groups(spark, _table(spark, folder, "documents"), size=4, percent=85)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the decoded text."""
    return byte_pair.encoding_report(spark, _table(spark, folder, "documents"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Records of a new WARC archive of all pages, as read back."""
    return warc.archive_report(spark, _table(spark, folder, "pages"), scratch_path(spark, "warc"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of all documents and whether fixed and learned quality rules keep them."""
    return quality_rules.quality_report(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Learned quality score of all documents."""
    return quality_classifier.classifier_report(spark, _table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of all documents."""
    return language_id.language_report(spark, _table(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of all documents that lie in benchmark passages."""
    return decontaminate.contamination_report(spark, _table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the URL rules allow."""
    return url_filter.judge_urls(spark, _table(spark, folder, "pages"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages."""
    return html_text.extract_main_text(_table(spark, folder, "pages"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is a repeat of earlier text, and a digest of the rest."""
    return suffix_dedup.repeats_report(spark, _table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, from its toxic passages."""
    return toxicity.toxicity_report(spark, _table(spark, folder, "documents"), _table(spark, folder, "labels"))


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how common those pairs are."""
    return token_alignment.alignment_report(spark, _table(spark, folder, "documents"))
