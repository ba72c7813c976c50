"""Select documents similar to a target corpus using importance resampling (Xie et al., 2023).

Target and raw text are each modelled as a bag of hashed unigrams and bigrams. A document's weight
is its likelihood ratio under the two models. Adding Gumbel noise to the log weights and keeping
the top k samples k documents without replacement in proportion to their weights.
"""

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    expr,
    log,
    xxhash64,
)
from xxhash import xxh64_intdigest

from recoup.llm.carrying import restore_columns, stash_columns
from recoup.llm.texts import (
    WORD,
    limit_arrow_batch_size,
    map_text_slices,
    summarize_texts,
    deterministic_uniform,
)
from recoup.operators.running import BLOCK, assign_range_blocks
from recoup.workspace import staging_scope

_TOKEN = re.compile(f"{WORD.pattern}|[^\\w\\s]+")
_TWICE, _THRICE = (
    np.uint64(xxh64_intdigest(marker)) for marker in ("<twice>", "<thrice>")
)
# 2^64 divided by the golden ratio, the usual multiplier for mixing hashes.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def resample_by_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Run ``resample`` with the documents labelled good as the target."""
    return resample(docs, fit_log_ratios(docs, sample_positive_examples(docs, labels)))


def sample_positive_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> DataFrame:
    """Return the texts for up to ``max_examples`` ids whose labels all have ``quality`` 1.

    The ids are sampled by hash. The cap lets them be broadcast, so no text is shuffled.
    """
    doc_labels = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    positive_ids = doc_labels.filter(
        (col("quality") == 1) & col("doc_id").isNotNull()
    ).select("doc_id")
    sampled_ids = positive_ids.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    return docs.select("doc_id", "text").join(
        broadcast(sampled_ids), "doc_id", "left_semi"
    )


def fit_log_ratios(
    raw: DataFrame,
    target: DataFrame,
    n_buckets: int = 1 << 16,
    prior_count: float = 20.0,
    slack: float = 0.5,
) -> np.ndarray:
    """Return the log probability ratio of ``target`` to ``raw`` for each n-gram bucket.

    Both models are fitted on the full ``text``. ``prior_count`` is added to both a bucket's target
    count and its expected count under the raw model, which smooths the ratios of rare buckets
    towards 1. N-grams are clustered by document, so a small target can underrepresent a whole
    language by chance; negative log ratios are therefore shrunk towards 0 by up to ``slack`` nats.
    If either corpus has no text, all ratios are 1.
    """
    if n_buckets < 1 or prior_count <= 0:
        raise ValueError("the buckets and the prior count must be positive")
    raw_counts = _count_ngram_buckets(raw, n_buckets)
    target_counts = _count_ngram_buckets(target, n_buckets)
    if not raw_counts.any():
        return np.zeros(n_buckets)
    expected_counts = raw_counts * (target_counts.sum() / raw_counts.sum())
    log_ratios = np.log((target_counts + prior_count) / (expected_counts + prior_count))
    return log_ratios - np.clip(log_ratios, -slack, 0)


def resample(
    docs: DataFrame,
    log_ratios: np.ndarray,
    size: int | None = None,
    tolerance: float = 0.2,
    seed: int = 0,
) -> DataFrame:
    """Add ``log_weight``, the noisy ``sample_key``, and a ``kept`` flag for the top ``size`` rows.

    ``size`` defaults to the number of documents whose log likelihood under the target model is at
    most ``tolerance`` nats per n-gram below that under the raw model. The sample size therefore
    adapts to how many documents resemble the target.

    Null or empty text has weight 1. The noise depends only on ``doc_id`` and ``text``, so duplicate
    rows are kept or dropped together and the sample can exceed ``size``. Existing columns with
    these three names are overwritten. The texts are scored twice to avoid shuffling them.
    """
    limit_arrow_batch_size(docs.sparkSession)
    log_weight = col("score.log_weight")
    scored_df = stash_columns(
        docs,
        score=_score(log_ratios),
        noise=-log(-log(deterministic_uniform("gumbel", seed, "doc_id", "text"))),
    ).withColumn("sample_key", log_weight + col("noise"))
    within_tolerance = log_weight >= -tolerance * col("score.ngrams")
    keys = scored_df.select("sample_key", within_tolerance.alias("is_explained"))
    is_kept = col("sample_key") >= _find_top_k_threshold(keys, size)
    return restore_columns(
        scored_df, docs, log_weight=log_weight, sample_key="sample_key", kept=is_kept
    )


def hash_ngrams(texts: list[str], n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and source text index of every unigram and bigram.

    Tokens are case-sensitive words and runs of punctuation. Bigrams of identical tokens share one
    feature and further repeats share another, so repetition is detected regardless of the token.
    """
    tokens = [_TOKEN.findall(text) for text in texts]
    text_indices = np.repeat(
        np.arange(len(texts)), [len(text_tokens) for text_tokens in tokens]
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, chain.from_iterable(tokens)), np.uint64, len(text_indices)
    )
    is_same_text = text_indices[1:] == text_indices[:-1]
    is_repeat = is_same_text & (hashes[1:] == hashes[:-1])
    bigrams = np.where(is_repeat, _TWICE, hashes[:-1] * _HASH_MULTIPLIER + hashes[1:])
    hashes[2:][is_repeat[1:] & is_repeat[:-1]] = _THRICE

    ngrams = np.concatenate([hashes, bigrams[is_same_text]])
    bucket_ids = ((ngrams >> np.uint64(32)) % np.uint64(n_buckets)).astype(np.int64)
    return bucket_ids, np.concatenate([text_indices, text_indices[1:][is_same_text]])


def _count_ngram_buckets(docs: DataFrame, n_buckets: int) -> np.ndarray:
    def count_partition(slices: Iterator[list[str]]) -> Iterator[tuple]:
        counts = np.zeros(n_buckets, np.int64)
        for texts in slices:
            counts += np.bincount(hash_ngrams(texts, n_buckets)[0], minlength=n_buckets)
        yield np.flatnonzero(counts), counts[counts > 0]

    totals = (
        summarize_texts(docs, count_partition, "bucket long, n long")
        .groupBy("bucket")
        .sum("n")
    )
    bucket_ids, sums = totals.toArrow().columns
    counts = np.zeros(n_buckets)
    counts[bucket_ids.to_numpy()] = sums.to_numpy()
    return counts


def _score(log_ratios: np.ndarray) -> Column:
    def score_texts(texts: list[str]) -> list[tuple[float, int]]:
        bucket_ids, text_indices = hash_ngrams(texts, len(log_ratios))
        log_weights = np.bincount(text_indices, log_ratios[bucket_ids], len(texts))
        return [
            *zip(
                log_weights.tolist(),
                np.bincount(text_indices, minlength=len(texts)).tolist(),
            )
        ]

    return map_text_slices(score_texts, "log_weight double, ngrams long", "text")


def _find_top_k_threshold(keys: DataFrame, k: int | None) -> float:
    """Return the exact ``k``-th largest key, sorting only the range block that contains it."""
    with staging_scope(keys.sparkSession):
        keys = assign_range_blocks(keys, [desc("sample_key")])
        block_counts = sorted(
            keys.groupBy(BLOCK).agg(count("*"), count_if("is_explained")).collect()
        )
        remaining = (
            sum(n_explained for _, _, n_explained in block_counts) if k is None else k
        )
        if remaining <= 0:
            return float("inf")
        for block, n_rows, _ in block_counts:
            if remaining <= n_rows:
                rank = expr(
                    f"row_number() OVER (PARTITION BY {BLOCK} ORDER BY sample_key DESC)"
                )
                ranked_df = keys.filter(col(BLOCK) == block).withColumn("rank", rank)
                return ranked_df.filter(col("rank") == remaining).first().sample_key
            remaining -= n_rows
        return float("-inf")
