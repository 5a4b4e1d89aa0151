"""Queries that run each operator on a full table in a data directory, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tripflow.llm import bpe
from tripflow.llm.html_templates import extract_main_text
from tripflow.llm.katz import train_katz
from tripflow.llm.katz_scoring import score_texts
from tripflow.llm.merge_list import MergeList
from tripflow.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from tripflow.llm.pii import replace_pii
from tripflow.llm.quality import BASE_RULES, evaluate_quality
from tripflow.llm.rows import repartition_small_input
from tripflow.llm.tables import (
    BYTE_BPE_FILE,
    WORD_BPE_FILE,
    read_text_table,
    get_surrogate_key,
    get_tokenizer_path,
)
from tripflow.llm.token_shards import read_documents, write_token_store
from tripflow.llm.toxicity import ClassifierChain, score_categories, train_chain
from tripflow.llm.url_templates import ALLOW, BLOCK, UrlRule, filter_urls
from tripflow.llm.winnowing import find_leaks
from tripflow.staging import create_scratch_folder

URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
# Keywords that label a URL as spam when no rule matches it.
SPAM_WORDS = "adult bets casino pills porn spam viagra xxx"


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to its learned path template."""
    pages = read_text_table(spark, data_dir, "pages").select("page_id", "url")
    is_spam = f"lower(host || path) RLIKE '(?<![a-z])({'|'.join(SPAM_WORDS.split())})(?![a-z])'"
    classified = filter_urls(
        pages, URL_RULES, f"coalesce(verdict = '{BLOCK}', nullif({is_spam}, false))"
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing its host's template boilerplate."""
    pages = read_text_table(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted = extract_main_text(pages)
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a Katz trigram model trained on an 80% split."""
    docs = read_text_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = expr("crc32(string(doc_id)) % 5 <=> 1")
    model = train_katz(docs.filter(~held_out), order=3)
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report contamination per document: words covered by benchmark 10-grams, and items matched."""
    docs = read_text_table(spark, data_dir, "documents")
    return find_leaks(docs, read_text_table(spark, data_dir, "benchmark")).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS bigint) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's byte-level BPE token IDs and of the decoded text."""
    merges = MergeList.read(get_tokenizer_path(BYTE_BPE_FILE))
    docs = repartition_small_input(
        read_text_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return bpe.encode_and_decode(docs, merges, "decoded", packed=True).selectExpr(
        "doc_id",
        "length(token_ids) DIV 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length and repetition measures and whether it passes the rules."""
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    docs = repartition_small_input(
        read_text_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    base_failed = " OR ".join(rule.condition(measures) for rule in BASE_RULES)
    return evaluate_quality(docs, measures=measures).selectExpr(
        "doc_id", *measures, f"{base_failed} AS base_failed", "kept"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's spam and toxicity probabilities and whether it is classified as toxic."""
    docs = repartition_small_input(
        read_text_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return score_categories(docs, train_toxicity_chain(spark, data_dir)).selectExpr(
        "doc_id", "p_spam", "p_toxic", "p_toxic >= 0.5 AS toxic"
    )


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with surrogates, and add the replacement count and PII kinds."""
    docs = read_text_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_pii(docs, get_surrogate_key(spark))


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a compressed token store and read back their offsets and token IDs."""
    store_dir = create_scratch_folder(spark)
    docs = read_text_table(spark, data_dir, "documents")
    write_token_store(docs, store_dir, get_tokenizer_path(WORD_BPE_FILE), end_id=2)
    stored_docs = read_documents(spark, store_dir)
    return stored_docs.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity over three-word shingles."""
    docs = read_text_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, SimilarityConfig(shingle_words=3, percent=85))


def train_toxicity_chain(spark: SparkSession, data_dir: str) -> ClassifierChain:
    """Train a classifier chain on the `labels` table: first spam (low quality), then toxicity."""
    labels = read_text_table(spark, data_dir, "labels")
    categories = labels.selectExpr("doc_id", "1 - quality AS spam", "toxic")
    return train_chain(
        read_text_table(spark, data_dir, "documents"), categories, ["spam", "toxic"]
    )
