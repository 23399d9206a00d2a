"""Queries that run the operators on a directory of tables and return a row per document or page."""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.llm.decontamination import decontaminate
from cartlake.llm.extraction import extract_main_text, fit_block_labeller
from cartlake.llm.jaccard_join import SimilarityConfig, jaccard_join
from cartlake.llm.language_model import score_texts
from cartlake.llm.learning import deduplicate_labels
from cartlake.llm.mixing import MixConfig, mix_sources
from cartlake.llm.passages import remove_repeated_passages
from cartlake.llm.quality import REPORTED_STATS, fit_quality_model, score_quality
from cartlake.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES, read
from cartlake.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from cartlake.llm.url_filter import (
    ALLOW,
    BLOCK,
    RULE_COLUMNS,
    extract_alias_links,
    filter_urls,
)
from cartlake.sources.local_rows import create_local_df

TRAINING_MIX = MixConfig(scale=1.5, max_epochs=2)
SOURCE_WEIGHTS = (5, 2, 1)
MAX_SOURCES = 1_000_000

URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each document's contribution to the training mix."""
    docs = read(spark, source_dir, DOCUMENTS)
    mixed = mix_sources(docs, source_weights(docs), TRAINING_MIX)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality rules and model."""
    docs = read(spark, source_dir, DOCUMENTS)
    scored = score_quality(
        docs, fit_quality_model(docs, read(spark, source_dir, LABELS))
    )
    return scored.select(
        "doc_id", *REPORTED_STATS, "base_failed", "kept", "quality_score"
    )


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign documents to connected components at 0.85 Jaccard similarity of four-word shingles."""
    joined = jaccard_join(read(spark, source_dir, DOCUMENTS), SimilarityConfig(4, 0.85))
    return joined.select("doc_id", "n_shingles", "component_id", "n_links")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove passages of at least 50 words that also occur in an earlier document."""
    deduplicated = remove_repeated_passages(read(spark, source_dir, DOCUMENTS))
    passage_count = F.size("passages").cast("bigint").alias("n_passages")
    return deduplicated.select("doc_id", "text", "n_words", "n_removed", passage_count)


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    overlap = decontaminate(
        read(spark, source_dir, DOCUMENTS), read(spark, source_dir, BENCHMARK)
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check whether each page is allowed, using the URL rules and the pages' declared aliases."""
    pages = read(spark, source_dir, PAGES)
    verdicts = filter_urls(
        pages,
        create_local_df(spark, URL_RULES, RULE_COLUMNS),
        extract_alias_links(pages),
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "alias_class", "blocked_by"
    )


def language_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's likelihood under a language model trained on a 90% split."""
    return score_texts(read(spark, source_dir, DOCUMENTS), ~held_out(10))


def main_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the main text from each page."""
    pages = read(spark, source_dir, PAGES)
    extracted = extract_main_text(pages, fit_block_labeller(pages))
    return extracted.select(
        "page_id", "url", "text", "n_chars", "n_blocks", "n_kept_blocks"
    )


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on an 80% split."""
    docs = read(spark, source_dir, DOCUMENTS)
    labels = read(spark, source_dir, LABELS)
    model = toxicity_model(docs.filter(~held_out(5)), labels.filter(~held_out(5)))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out(5).alias("held_out"), "score", "predicted")


def held_out(num_folds: int) -> Column:
    """Return a predicate selecting the one fold out of ``num_folds`` held out from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(0)


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on the documents labelled toxic, using the positive label rate as the class prior."""
    unique_labels = deduplicate_labels(labels, "toxic")
    prior = unique_labels.agg(F.avg("label")).first()[0] or 0.0
    return fit_toxicity_model(docs, unique_labels.filter(F.col("label") == 1), prior)


def source_weights(docs: DataFrame) -> dict[str | None, int]:
    """Assign ``SOURCE_WEIGHTS`` round-robin to the sources in code point order, nulls last."""
    names = [name for (name,) in docs.select("source").distinct().take(MAX_SOURCES + 1)]
    if len(names) > MAX_SOURCES:
        raise ValueError(f"a mix takes at most {MAX_SOURCES} sources; group them first")
    return dict(
        zip(sorted(names, key=lambda name: (name is None, name)), cycle(SOURCE_WEIGHTS))
    )
