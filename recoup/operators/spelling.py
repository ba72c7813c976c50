"""Fuzzy dictionary matching within edit distance 1, using equi-joins instead of a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    encode,
    explode,
    explode_outer,
    length,
    lit,
    overlay,
    sequence,
    substring,
    when,
    xxhash64,
)

from recoup.operators.running import add_running_columns, assign_range_blocks
from recoup.workspace import stage

# Forms under which a dictionary word is indexed. A positive form is the position of the deleted
# character.
_ORIGINAL_FORM = 0
_DELETION_FORM = -1
_CHARACTER_BYTES = 4


def find_nearest_words(texts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Find each text's nearest dictionary word within edit distance 1, dropping unmatched texts.

    Both inputs are one column of distinct strings. The result has ``text``, ``distance``, ``word``
    (the smallest in case of a tie) and ``word_count`` (the number of equally near words).

    Two strings are one edit apart if deleting a character from one gives the other, or if deleting
    the same position from both makes them equal. Words are aggregated per index entry before the
    join, so a variant shared by many words takes one row. Entries hold digests and ranks instead of
    strings, so a string of any length needs only a few narrow rows per character.
    """
    words = dictionary.toDF("word")
    words = add_running_columns(
        assign_range_blocks(words, ["word"]), [], ["word"], totals={"rank": lit(1)}
    )
    words = stage(words.select("word", "rank"), "ranked-words")
    texts = stage(
        texts.toDF("text").withColumn("digest", _digest(_encode_fixed_width("text"))),
        "texts",
    )
    index = (
        _explode_deletion_variants(
            words, "word", whole=[_ORIGINAL_FORM], shortened=_DELETION_FORM
        )
        .groupBy("form", "spelling")
        .agg(F.min("rank").alias("rank"), count("*").alias("word_count"))
    )
    probes = _explode_deletion_variants(
        texts, "text", whole=[_ORIGINAL_FORM, _DELETION_FORM], shortened=_ORIGINAL_FORM
    )
    is_exact = (col("form") == _ORIGINAL_FORM) & (col("spelling") == col("digest"))
    matches = (
        probes.join(index, ["form", "spelling"])
        .groupBy("digest")
        .agg(
            when(bool_or(is_exact), 0).otherwise(1).alias("distance"),
            coalesce(F.min(when(is_exact, col("rank"))), F.min("rank")).alias("rank"),
            when(bool_or(is_exact), 1)
            .otherwise(F.sum("word_count"))
            .alias("word_count"),
        )
    )
    resolved_matches = matches.join(texts, "digest").join(words, "rank")
    return resolved_matches.select("text", "distance", "word", "word_count")


def _explode_deletion_variants(
    df: DataFrame, text_col: str, whole: list[int], shortened: int
) -> DataFrame:
    """Explode each text into (form, spelling) rows for itself and its one-character deletions."""
    text = col("characters")
    position = col("position")
    offset = (position - 1) * _CHARACTER_BYTES + 1
    # Every deletion in a run of repeated characters gives the same variant, so count it only once.
    previous_char = substring(text, offset - _CHARACTER_BYTES, _CHARACTER_BYTES)
    starts_run = (position == 1) | (
        previous_char != substring(text, offset, _CHARACTER_BYTES)
    )
    # Avoid a lambda here: it would break whole-stage codegen and buffer one text per position.
    forms = (
        when(position == 0, lit(whole))
        .when(starts_run, array(position, lit(shortened)))
        .otherwise(array(position))
    )
    deletion_variant = overlay(text, lit(b""), offset, _CHARACTER_BYTES)
    variant_digest = _digest(when(position == 0, text).otherwise(deletion_variant))
    return (
        df.withColumn("characters", _encode_fixed_width(text_col))
        .withColumn("position", explode(sequence(lit(0), length(text_col))))
        .withColumns({"spelling": variant_digest, "forms": forms})
        .withColumn("form", explode_outer("forms"))
        .drop(text_col, "characters", "position", "forms")
    )


def _encode_fixed_width(text_col: str) -> Column:
    """Encode text as fixed-width UTF-32 so it can be sliced without scanning from the start."""
    return encode(text_col, "UTF-32")


def _digest(encoded_text: Column) -> Column:
    return array(*[xxhash64(lit(seed), encoded_text) for seed in range(2)])
