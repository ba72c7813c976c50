"""Queries that run each operator on a corpus directory with its production settings.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality) for
a subset of the documents, and ``pages`` (page_id, url, html), each stored as ``<name>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
    xxhash64,
)

from recoup.llm import mixing, quality_rules, resampling, winnowing
from recoup.llm.identifiers import PII_KINDS
from recoup.llm.packing import pack_documents, explode_pieces
from recoup.llm.sanitising import sanitise
from recoup.llm.simhash import find_near_duplicate_groups
from recoup.llm.style_tree import extract_main_text
from recoup.llm.token_files import read_tokens, write_tokens
from recoup.llm.tokens import Vocabulary
from recoup.llm.urls import ALLOW, BLOCK, SiteRule, apply_url_rules
from recoup.sources.tables import table_path
from recoup.workspace import new_staging_path, stage

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_END_ID = 1
FILE_END_ID = 2
SITE_RULES = (
    SiteRule(ALLOW, "com", "/"),
    SiteRule(BLOCK, "example.com", "/en/"),
    SiteRule(ALLOW, "www.example.com", "/en/"),
    SiteRule(BLOCK, "net", "/es/"),
    SiteRule(BLOCK, "net", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from the corpus directory."""
    return spark.read.parquet(table_path(data_dir, table))


def word_vocabulary(end_id: int, tokenizer_dir: str | None = None) -> Vocabulary:
    """Return the word-level BPE vocabulary from ``tokenizer_dir`` (default ``$TOKENIZER_DIR``)."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Vocabulary(
        os.path.join(directory, TOKENIZER_FILE), end_id, word_by_word=True
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of PII and of revealing terms in each document."""
    sanitised_df = sanitise(read_corpus_table(spark, data_dir, "documents"))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return sanitised_df.select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PII_KINDS
        ],
        sha2(format_spans(filter_spans(*PII_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def raked_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sampling probabilities and outcomes that rebalance sources, languages and topics."""
    docs = mixing.with_topics(read_corpus_table(spark, data_dir, "documents"))
    # Sampling only hashes the text, so a hash can be staged instead of the full text.
    text_hash = xxhash64("text").alias("text")
    docs = stage(
        docs.select("doc_id", text_hash, "source", "lang", "topic", "n_tokens"),
        "topics",
    )
    return mixing.sample(docs, mixing.rake(docs)).drop("text")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.select("page_id", "url", "text", "n_chars")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed 2,048-token sequences."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return explode_pieces(
        pack_documents(docs, word_vocabulary(SEQUENCE_END_ID, tokenizer_dir))
    )


def huffman_token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the token files, then read back each document's offset, length and checksum."""
    output_path = output_dir or new_staging_path(spark, "token-files")
    docs = read_corpus_table(spark, data_dir, "documents")
    write_tokens(docs, word_vocabulary(FILE_END_ID, tokenizer_dir), output_path)
    tokens_df = read_tokens(spark, output_path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's winnowing hashes and their positions."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return winnowing.with_fingerprints(docs).select("doc_id", "fingerprint")


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the rules calibrated for its language."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "lang", "text"
    )
    counts_df = stage(quality_rules.with_counts(docs).drop("text"), "text-counts")
    cutoffs = quality_rules.calibrate_cutoffs(
        counts_df, read_corpus_table(spark, data_dir, "labels")
    )
    verdicts = quality_rules.apply_quality_rules(counts_df, cutoffs)
    return verdicts.select(
        "doc_id", *quality_rules.COUNT_COLUMNS, "base_failed", "kept", "failed_rules"
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log importance weight and sample flag, targeting good documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sampled_df = resampling.resample_by_labels(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    return sampled_df.select("doc_id", "kept", "log_weight", "sample_key")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed, and the matching rule."""
    verdicts = apply_url_rules(read_corpus_table(spark, data_dir, "pages"), SITE_RULES)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")
