"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the corpus directory. All but the last
preserve their input columns, regardless of column names. Texts are never truncated, and empty input
produces empty output. Rows with the same id and text are kept or dropped together in both sampling
stages, and deduplication retains only one of them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from recoup.llm import mixing
from recoup.llm.carrying import restore_columns, stash_columns
from recoup.llm.packing import pack_documents, explode_pieces
from recoup.llm.queries import SEQUENCE_END_ID, read_corpus_table, word_vocabulary
from recoup.llm.resampling import resample_by_labels
from recoup.llm.sanitising import sanitise
from recoup.llm.simhash import drop_near_duplicates
from recoup.workspace import new_staging_path, staging_scope


def select_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling, targeting those labelled good.

    All documents are kept if there are no labels. Null or empty text gets a neutral weight of 1.
    """
    labels = read_corpus_table(spark, sf_dir, "labels")
    sampled = resample_by_labels(
        stash_columns(docs, doc_id="doc_id", text="text"), labels
    )
    return restore_columns(sampled.filter("kept"), docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, by smallest id. Texts without words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sanitise each document's text and recompute ``n_chars``, preserving nulls."""
    sanitised = sanitise(stash_columns(docs, doc_id="doc_id", text="text"))
    return restore_columns(
        sanitised, docs, text="text", n_chars=length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample to rebalance sources, languages and topics. Null source or language is a category."""
    stashed = stash_columns(
        docs, doc_id="doc_id", text="text", source="source", lang="lang"
    )
    with_topics = mixing.with_topics(stashed)
    return restore_columns(
        mixing.sample(with_topics, mixing.rake(with_topics)).filter("kept"), docs
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack training sequences, one row per piece. Null or empty text yields only the end token."""
    return explode_pieces(pack_documents(docs, word_vocabulary(SEQUENCE_END_ID)))


STAGES = [
    ("quality_classifier", select_by_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii", remove_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output to Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        staging_path = new_staging_path(spark, name)
        with staging_scope(spark):
            stage_fn(spark, docs, sf_dir).write.parquet(staging_path)
        docs = spark.read.parquet(staging_path)
    return docs
