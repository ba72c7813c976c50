"""Text tokenization using a tokenizer file from the ``tokenizers`` library.

Token ids are packed into one binary value per document: little-endian, two bytes each if the
vocabulary fits and four otherwise. Spark transfers this much faster than an array of integers.
"""

import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from recoup.llm.carrying import restore_columns, stash_columns
from recoup.llm.texts import (
    as_list,
    iter_byte_slices,
    limit_arrow_batch_size,
    text_or_empty,
    release_memory,
)

_REMEMBERED_BYTES = 16 << 20
_SLICE_BYTES = 8 << 20
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_WORD = re.compile(f"([{_LATIN_LETTERS}]+)([.,;:!?#$%&*)]*)")


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer configuration.

    Attributes:
        path: The tokenizer's JSON file. It is read on the driver and broadcast to the executors.
        end_id: The token id appended to every document.
        word_by_word: Encode each distinct word once and cache its ids, which is many times faster.
            Only valid for a tokenizer that discards whitespace and encodes each run of letters
            independently of trailing punctuation.
    """

    path: str
    end_id: int
    word_by_word: bool = False


def with_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each ``text`` in full, adding ``ids`` (including the end id) and ``n_tokens``.

    Null or empty text produces only the end id. Existing columns with these names are overwritten.
    """
    encode_slices = make_slice_encoder(docs.sparkSession, vocabulary)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (encoded for texts in batches for _, encoded in encode_slices(texts))

    tokenize_udf = arrow_udf(encode, "ids binary, n_tokens long").asNondeterministic()
    encoded = stash_columns(docs, tokens=tokenize_udf(text_or_empty("text")))
    return restore_columns(encoded, docs, ids="tokens.ids", n_tokens="tokens.n_tokens")


def make_slice_encoder(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[pa.Array], Iterator[tuple[slice, pa.StructArray]]]:
    """Build an executor-side function that encodes texts to (ids, n_tokens) one slice at a time."""
    limit_arrow_batch_size(spark)
    # A broadcast value lives as long as its worker, so the word cache is reused across tasks.
    broadcast_state = spark.sparkContext.broadcast(
        (Path(vocabulary.path).read_text("utf-8"), {})
    )

    def encode_slices(texts: pa.Array) -> Iterator[tuple[slice, pa.StructArray]]:
        tokenizer_json, worker_cache = broadcast_state.value
        if not worker_cache:
            worker_cache["encoder"] = Encoder(tokenizer_json, vocabulary)
        for row_slice in iter_byte_slices(texts, _SLICE_BYTES):
            yield row_slice, worker_cache["encoder"].encode(texts[row_slice])
            release_memory()

    return encode_slices


def as_id_array(ids: bytes, n_tokens: int) -> np.ndarray:
    """Return a zero-copy array view of the packed token ids of one or more documents."""
    return np.frombuffer(ids, f"<u{len(ids) // n_tokens}")


class _TokenCache:
    """A cache of token ids by string, cleared entirely when it exceeds its byte limit.

    Each worker has its own cache, so entries use Arrow arrays instead of far larger Python objects.
    """

    def __init__(self):
        self._known = pa.schema(
            {"key": pa.string(), "ids": pa.large_binary()}
        ).empty_table()

    def ids_of(
        self, strings: pa.Array, encode: Callable[[list[str]], pa.Array]
    ) -> pa.Array:
        """Return each string's token ids, calling ``encode`` only on the distinct cache misses."""
        dict_encoded = strings.dictionary_encode()
        distinct = dict_encoded.dictionary
        hits = self._known.filter(pc.is_in(self._known["key"], distinct))
        misses = distinct.filter(pc.invert(pc.is_in(distinct, hits["key"])))
        new_entries = pa.table([misses, encode(as_list(misses))], schema=hits.schema)
        updated = (
            pa.concat_tables([self._known, new_entries])
            if len(new_entries)
            else self._known
        )
        self._known = (
            updated
            if updated.nbytes <= _REMEMBERED_BYTES
            else updated.schema.empty_table()
        )
        keys, ids = pa.concat_tables([hits, new_entries]).columns
        return (
            ids.combine_chunks()
            .take(pc.index_in(distinct, keys))
            .take(dict_encoded.indices)
        )


class Encoder:
    """A tokenizer wrapper local to one worker process."""

    def __init__(self, tokenizer_json: str, vocabulary: Vocabulary):
        # Spark allocates one core per task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        max_id = max(vocabulary.end_id, *self._tokenizer.get_vocab().values())
        self._format = "H" if max_id < 1 << 16 else "I"
        self._end = self._packed([vocabulary.end_id])
        self._letters = self._spell_letters() if vocabulary.word_by_word else None
        self._words = _TokenCache()
        self._stems = _TokenCache()

    def encode(self, texts: pa.Array) -> pa.StructArray:
        """Return (ids, n_tokens) for each text."""
        encoded = (
            self._by_word(texts)
            if self._letters
            else map(self._whole, texts.to_pylist())
        )
        ids = [packed + self._end for packed in encoded]
        counts = [len(packed) // len(self._end) for packed in ids]
        return pa.StructArray.from_arrays([ids, counts], ["ids", "n_tokens"])

    def _whole(self, text: str) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return self._packed(encoding.ids)

    def _by_word(self, texts: pa.Array) -> Iterator[bytes]:
        word_lists = pc.ascii_split_whitespace(texts)
        _, offsets, data = self._words.ids_of(
            word_lists.flatten(), self._encode_words
        ).buffers()
        boundaries = np.frombuffer(offsets, np.int64)[
            word_lists.offsets.to_numpy()
        ].tolist()
        return (data[a:b].to_pybytes() for a, b in pairwise(boundaries))

    def _encode_words(self, words: list[str]) -> pa.Array:
        """Encode words, passing Latin letter runs directly to the model at a third of the cost."""
        stems = []
        remainder_ids = []
        encode_cached = cache(self._whole)
        for word in words:
            match = _PLAIN_WORD.fullmatch(word)
            stems.append(match[1].translate(self._letters) if match else "")
            remainder_ids.append(encode_cached(match[2] if match else word))
        ids = self._stems.ids_of(pa.array(stems, pa.string()), self._encode_stems)
        return pc.binary_join_element_wise(
            ids, pa.array(remainder_ids, ids.type), pa.scalar(b"", ids.type)
        )

    def _encode_stems(self, stems: list[str]) -> pa.Array:
        token_lists = (self._model.tokenize(stem) if stem else () for stem in stems)
        return pa.array(
            [self._packed([t.id for t in tokens]) for tokens in token_lists],
            pa.large_binary(),
        )

    def _spell_letters(self) -> dict[int, str]:
        """Map each Latin letter to its form after normalization and pre-tokenization."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalize = normalizer.normalize_str if normalizer else str
        return {
            ord(c): pre_tokenizer.pre_tokenize_str(normalize(c))[0][0]
            for c in _LATIN_LETTERS
        }

    def _packed(self, ids: list[int]) -> bytes:
        return pack(f"<{len(ids)}{self._format}", *ids)
