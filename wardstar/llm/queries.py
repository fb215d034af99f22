"""Queries that run each operator on the `documents`, `labels` or `pages` tables in a directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from wardstar.llm import toxicity
from wardstar.llm.corpus import in_fold, read_table
from wardstar.llm.exact_dedup import exact_duplicate_groups
from wardstar.llm.kneser_ney import score_documents, train_ngram_model
from wardstar.llm.packing import pack_documents
from wardstar.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from wardstar.llm.sentence_pieces import encode_documents
from wardstar.llm.simhash import near_duplicate_groups
from wardstar.llm.token_files import read_token_files, write_token_files
from wardstar.llm.token_ids import tokenizer_file
from wardstar.llm.url_filter import apply_listed_rules, classify_urls, mine_url_rules
from wardstar.llm.urls import ALLOW, BLOCK, ListedRule
from wardstar.runtime.scratch import create_scratch_dir

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 1

# (remainder, modulus) of the fold held out from each model's training data.
TOXICITY_HOLDOUT = (0, 5)
LANGUAGE_MODEL_HOLDOUT = (2, 7)

# Manually curated URL allow and block rules.
URL_LIST = (
    ListedRule(ALLOW, "com", "/"),
    ListedRule(BLOCK, "example.com", "/en/"),
    ListedRule(ALLOW, "www.example.com", "/en/"),
    ListedRule(BLOCK, "net", "/es/"),
    ListedRule(BLOCK, "net", "/fr/"),
)


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(*TOXICITY_HOLDOUT))
    return toxicity.train_toxicity_model(
        read_table(spark, data_dir, "documents"), labels
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and locate its offending sentences.

    One fifth of the documents are held out from training so they can be used to measure accuracy.
    """
    docs = read_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(docs, toxicity_model(spark, data_dir)).select(
        "doc_id",
        in_fold(*TOXICITY_HOLDOUT).alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        _format_spans(col("sentences"), "start", "end").alias("offending_sentences"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a Kneser-Ney model trained on six sevenths of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(*LANGUAGE_MODEL_HOLDOUT)
    model = train_ngram_model(docs.filter(~is_held_out))
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def _format_spans(spans: Column, *fields: str) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", *(span[name] for name in fields))
    )
    return array_join(formatted, ",")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts of live and copied findings.

    Each document is treated as a separate repository, with its `source` as the owner.
    """

    def filter_findings(field: str, value: object) -> Column:
        return F.filter("findings", lambda finding: finding[field] == value)

    def count_findings(field: str, value: str) -> Column:
        return size(filter_findings(field, value)).cast("long").alias(f"n_{value}")

    base_spans = _format_spans(filter_findings("is_base", True), "kind", "start", "end")
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            count_findings("kind", rule.name)
            for rule in SECRET_PATTERNS
            if rule.is_base
        ),
        sha2(base_spans, 256).alias("base_sha256"),
        _format_spans(col("findings"), "kind", "start", "end").alias("spans"),
        count_findings("verdict", "live"),
        count_findings("verdict", "copied"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every page as allowed or blocked, using `URL_LIST` matches as training labels."""
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(
        pages, mine_url_rules(apply_listed_rules(pages, URL_LIST)), URL_LIST
    ).drop("url")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    pieces = pack_documents(docs, tokenizer_file(WORD_TOKENIZER), END_ID)
    return pieces.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, then read them back and return each document's offset and checksum."""
    output_uri = create_scratch_dir(spark, "tokens").uri
    docs = read_table(spark, data_dir, "documents")
    write_token_files(docs, output_uri, tokenizer_file(WORD_TOKENIZER), END_ID)
    stored = read_token_files(spark, output_uri)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate component."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document as SentencePiece ids and flag whether the round trip is lossless."""
    encoded = encode_documents(
        read_table(spark, data_dir, "documents"), tokenizer_file(PIECE_MODEL)
    )
    return encoded.select(
        "doc_id", size("ids").cast("long").alias("n_tokens"), "ids", "lossless"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained when deduplicating on whitespace-normalized text."""
    return exact_duplicate_groups(read_table(spark, data_dir, "documents")).drop(
        "identity"
    )
