"""Redact PII and the terms that could be used to re-identify it.

Masking an address is not enough if a rare surname next to it occurs nowhere else. Following
Sánchez and Batet ("C-sanitized", 2016), a term's *disclosure* of a protected entity is their
pointwise mutual information, normalised by the entity's information content:

    log(p(entity | term) / p(entity)) / log(1 / p(entity))

It is 1 for a term that occurs only with the entity and 0 for one that is independent of it.
Probabilities are relative document frequencies, and co-occurrence is counted per document,
regardless of distance. Every occurrence of a term above the disclosure threshold is replaced by its
generalisation if that is within the threshold, and removed otherwise.

The protected entities are the PII found in the corpus itself. Terms are counted and located by
scanning the texts without shuffling them; Bloom filters restrict the joins to candidate terms and
the texts containing them. Terms too common to reach the threshold are pruned before counting pairs.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    log,
    log1p,
    make_valid_utf8,
    monotonically_increasing_id,
    sha2,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh3_128_digest

from recoup.llm.carrying import restore_columns, stash_columns
from recoup.llm.identifiers import PiiDetector, Span, mask_spans, replace_spans
from recoup.llm.sieve import BloomFilter, bloom_filter_join
from recoup.llm.texts import (
    WORD,
    as_list,
    iter_byte_slices,
    text_or_empty,
    map_text_slices,
    release_memory,
    summarize_texts,
    index_word_occurrences,
)
from recoup.operators.joins import skew_join, many_to_many_join
from recoup.workspace import stage

TERM, REMOVED = "term", "[REMOVED]"

_SPAN_TYPE = "struct<kind: string, start: int, end: int, replacement: string>"
_CANDIDATE_TERMS_TYPE = "array<struct<term: string, start: int, end: int>>"
_REDACTED_SCHEMA = f"text string, spans array<{_SPAN_TYPE}>"


def word_stem(term: str) -> str | None:
    """Generalise a longer word to its three-character prefix, without needing a taxonomy."""
    return f"{term[:3]}*" if len(term) > 3 else None


@dataclass(frozen=True)
class PrivacyConfig:
    """Protected entities and redaction thresholds.

    Attributes:
        names: Entities to protect in addition to addresses and numbers.
        max_disclosure: Terms whose disclosure of an entity exceeds this threshold are redacted.
        max_chance: Significance level. A disclosure counts if an independent term would co-occur as
            often with at most this probability. One co-occurrence suffices for an entity that rare.
        generalise: Maps a lowercase term to its generalisation or None, e.g. a taxonomy's ``get``.
    """

    names: Sequence[str] = ()
    max_disclosure: float = 0.95
    max_chance: float = 0.001
    generalise: Callable[[str], str | None] = word_stem


def sanitise(docs: DataFrame, config: PrivacyConfig = PrivacyConfig()) -> DataFrame:
    """Redact ``text`` in every row of ``docs`` and add the ``spans`` that were replaced.

    Spans are (kind, start, end, replacement), with code point offsets into the original text. PII
    spans come first, sorted by kind and start, then revealing terms by start. Null text stays null
    and has no spans. Identical texts are redacted identically regardless of id, and duplicate rows
    are preserved. An existing ``spans`` column is overwritten. Empty input gives empty output.
    """
    term_spans = _find_term_spans(docs, revealing_terms(docs, config), config)
    original = make_valid_utf8(col("text").cast("string"))
    df = stash_columns(docs, original=original, digest=_text_digest(), doc_id="doc_id")
    df = bloom_filter_join(df, term_spans, "digest", spread_by=["doc_id"])
    df = df.withColumn("new", _redact_text("original", "terms", config))
    return restore_columns(
        df, docs, text=coalesce("new.text", "original"), spans="new.spans"
    )


def revealing_terms(
    docs: DataFrame, config: PrivacyConfig = PrivacyConfig()
) -> DataFrame:
    """Return (term, disclosure, replacement) for terms above the threshold for any entity."""
    n_docs = max(docs.count(), 1)
    prior = col("with_entity") / n_docs
    mutual_information = log(col("docs") / col("with_term") / prior)
    disclosure = try_divide(mutual_information, -log(prior))
    revealing_df = (
        _count_cooccurrences(docs, n_docs, config)
        .where(_surprisal(prior) >= log(lit(1 / config.max_chance)))
        .groupBy("term")
        .agg(F.max(disclosure).alias("disclosure"), F.max("broader").alias("broader"))
        .where(col("disclosure") > config.max_disclosure)
    )
    revealing_df = stage(revealing_df, "revealing-terms")
    unsafe_df = revealing_df.select(
        col("term").alias("broader"), lit(REMOVED).alias("instead")
    )
    replacement = coalesce("instead", "broader", lit(REMOVED)).alias("replacement")
    return revealing_df.join(unsafe_df, "broader", "left").select(
        "term", "disclosure", replacement
    )


def _surprisal(prior: Column) -> Column:
    """Return the negative log Chernoff bound for ``docs`` co-occurrences in ``with_term`` trials.

    The bound is exact for a term that never occurs without the entity.
    """
    hit_rate = col("docs") / col("with_term")
    misses = col("with_term") - col("docs")
    miss_log_ratio = when(
        misses > 0, misses * (log1p(-hit_rate) - log1p(-prior))
    ).otherwise(0)
    return col("docs") * log(hit_rate / prior) + miss_log_ratio


def _count_cooccurrences(
    docs: DataFrame, n_docs: int, config: PrivacyConfig
) -> DataFrame:
    """Count documents with each entity (``with_entity``), term (``with_term``) and both (``docs``).

    A pair is omitted only if it cannot reach the threshold or another has the same term and counts.
    """
    pii_docs = stage(_extract_entities_and_terms(docs, config), "holders")
    # More frequent terms cannot reach the threshold, even if they are in all the entity's documents.
    max_doc_freq = col("with_entity") * (n_docs / col("with_entity")) ** (
        1 - config.max_disclosure
    )
    mentions = stage(
        _get_entity_mentions(pii_docs).withColumn("limit", ceil(max_doc_freq)),
        "mentions",
    )

    doc_terms = pii_docs.select("doc", inline("terms"))
    term_filter = BloomFilter(
        stage(doc_terms.select("term").distinct(), "met-terms"), "term"
    )
    is_rare = col("with_term") <= mentions.agg(F.max("limit")).scalar()
    rare_terms = stage(
        _count_document_frequencies(docs, term_filter, config).where(is_rare),
        "term-counts",
    )
    doc_terms = stage(
        skew_join(doc_terms, rare_terms, ["term"], spread_by=["doc"]), "rare-terms"
    )
    return (
        many_to_many_join([doc_terms, mentions], ["doc"])
        .where(col("with_term") <= col("limit"))
        .groupBy("entity", "term", "with_entity", "with_term")
        .agg(count("*").alias("docs"), F.max("broader").alias("broader"))
    )


def _extract_entities_and_terms(docs: DataFrame, config: PrivacyConfig) -> DataFrame:
    """Return the distinct ``entities`` and ``terms`` per document with PII, keyed by ``doc``."""
    detector = PiiDetector(config.names)

    def extract_row(text: str, spans: list[Span]) -> tuple[list[bytes], list[tuple]]:
        entities = {
            f"{span.kind}:{text[span.start : span.end].lower()}" for span in spans
        }
        words = set(map(str.lower, WORD.findall(mask_spans(text, spans))))
        generalised = {word: config.generalise(word) for word in words}
        terms = {*generalised, *generalised.values()} - {None}
        return [*map(xxh3_128_digest, entities)], [
            (term, generalised.get(term)) for term in terms
        ]

    def scan_partition(slices: Iterator[list[str]]) -> Iterator[list]:
        for texts in slices:
            if rows := [
                extract_row(text, spans)
                for text in texts
                if (spans := detector.find(text))
            ]:
                yield [*zip(*rows)]

    schema = (
        "entities array<binary>, terms array<struct<term: string, broader: string>>"
    )
    return summarize_texts(docs, scan_partition, schema).withColumn(
        "doc", monotonically_increasing_id()
    )


def _get_entity_mentions(pii_docs: DataFrame) -> DataFrame:
    """Return (entity, doc, with_entity), deduplicating entities with identical document sets.

    Every term discloses those equally, so a list of addresses needs no more pairs than one address.
    """
    mentions = pii_docs.select("doc", explode("entities").alias("entity"))
    hashes = [bit_xor(xxhash64(lit(seed), "doc")) for seed in range(2)]
    entities = (
        mentions.groupBy("entity")
        .agg(count("*").alias("with_entity"), array(*hashes).alias("docs_digest"))
        .groupBy("docs_digest", "with_entity")
        .agg(F.min("entity").alias("entity"))
        .drop("docs_digest")
    )
    return skew_join(
        mentions, stage(entities, "entities"), ["entity"], spread_by=["doc"]
    )


def _count_document_frequencies(
    docs: DataFrame, term_filter: BloomFilter, config: PrivacyConfig
) -> DataFrame:
    """Count documents containing each term in the filter, directly or as a generalisation."""
    detector = PiiDetector(config.names)

    def count_partition(slices: Iterator[list[str]]) -> Iterator[list]:
        for texts in slices:
            words, word_ids, text_indices = _extract_terms(
                [mask_spans(t, detector.find(t)) for t in texts]
            )
            forms = pa.array([*words, *map(config.generalise, words)], pa.string())
            terms = forms.dictionary_encode()
            # A missing generalisation gets index -1, which points to the appended False.
            is_candidate = np.append(
                term_filter.passes(as_list(terms.dictionary)), False
            )
            term_ids = (
                terms.indices.fill_null(-1)
                .to_numpy()
                .reshape(2, len(words))[:, word_ids]
            )
            pairs = pa.array(
                (term_ids * np.int64(len(texts)) + text_indices)[is_candidate[term_ids]]
            ).unique()
            counts = np.bincount(pairs.to_numpy() // len(texts))
            yield [terms.dictionary.take(np.flatnonzero(counts)), counts[counts > 0]]

    partial_counts = summarize_texts(docs, count_partition, "term string, docs long")
    return partial_counts.groupBy("term").agg(F.sum("docs").alias("with_term"))


def _find_term_spans(
    docs: DataFrame, revealing_df: DataFrame, config: PrivacyConfig
) -> DataFrame:
    """Return (digest, terms) with the revealing term spans of each distinct text that has any."""
    revealing_df = stage(revealing_df, "replacements")
    detector = PiiDetector(config.names)
    term_filter = BloomFilter(revealing_df, "term")

    def find_candidates(texts: list[str]) -> list[list[tuple]]:
        masked = [mask_spans(text, detector.find(text)) for text in texts]
        words, word_ids, text_indices = _extract_terms(masked)
        is_hit = term_filter.passes(words)
        terms = set(compress(words, is_hit))
        hit_indices = set(text_indices[is_hit[word_ids]].tolist())
        return [
            _find_term_occurrences(text, terms) if i in hit_indices else []
            for i, text in enumerate(masked)
        ]

    candidates = map_text_slices(find_candidates, _CANDIDATE_TERMS_TYPE, "text").alias(
        "suspects"
    )
    candidates_df = docs.select(_text_digest().alias("digest"), candidates).where(
        size("suspects") > 0
    )
    candidates_df = stage(
        candidates_df.dropDuplicates(["digest"]).select("digest", inline("suspects")),
        "found",
    )

    matched_df = skew_join(candidates_df, revealing_df, ["term"], spread_by=["digest"])
    span = struct(lit(TERM).alias("kind"), "start", "end", "replacement")
    term_spans = matched_df.groupBy("digest").agg(
        sort_array(collect_list(span)).alias("terms")
    )
    return stage(term_spans, "term-spans")


def _extract_terms(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    words, word_ids, text_indices = index_word_occurrences(texts)
    # Python workers are reused across tasks and would otherwise retain their peak Arrow memory.
    pa.default_memory_pool().release_unused()
    return [*map(str.lower, words)], word_ids, text_indices


def _find_term_occurrences(text: str, terms: set[str]) -> list[tuple[str, int, int]]:
    matches = WORD.finditer(text)
    return [
        (match[0].lower(), *match.span())
        for match in matches
        if match[0].lower() in terms
    ]


def _text_digest() -> Column:
    return sha2(text_or_empty("text"), 256)


def _redact_text(text_col: str, terms_col: str, config: PrivacyConfig) -> Column:
    """Return (text, spans) with PII and term spans replaced; text is null if there are no spans."""
    detector = PiiDetector(config.names)
    arrow_type = to_arrow_type(DataType.fromDDL(_REDACTED_SCHEMA))

    def redact_row(
        text: str, terms: list[dict] | None
    ) -> tuple[str | None, list[Span]]:
        spans = [*detector.find(text), *(Span(**term) for term in terms or ())]
        return replace_spans(text, spans) if spans else None, spans

    def redact_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, terms in batches:
            for chunk in iter_byte_slices(texts):
                redacted = map(
                    redact_row, texts[chunk].to_pylist(), terms[chunk].to_pylist()
                )
                yield pa.array([*redacted], arrow_type)
        release_memory()

    return arrow_udf(redact_batches, _REDACTED_SCHEMA)(
        text_or_empty(text_col), terms_col
    )
