"""Byte-level BPE encoding and decoding, using a precompiled lexicon to encode frequent words.

Frequent words make up most of a corpus. They are counted across the cluster, BPE-merged once and
compiled into a transducer that every worker memory-maps. Tasks only run merges for words missing
from the lexicon. Token IDs match the tokenizers library regardless of the lexicon's contents.
"""

from functools import cached_property
from itertools import pairwise
from posixpath import basename

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.llm import arrays
from tradeloom.llm.lookups import collect_most_frequent
from tradeloom.llm.pretokens import Pretokenizer
from tradeloom.llm.rows import with_struct_fields
from tradeloom.llm.transducer import Transducer, compile_lexicon
from tradeloom.llm.vocabulary import Vocabulary
from tradeloom.llm.words import count_items, map_blocks
from tradeloom.sources.locations import Location
from tradeloom.sources.scratch import generate_scratch_path

DEFAULT_LEXICON_SIZE = 100_000
# Longer words are excluded from the lexicon, so its size in bytes is also bounded.
_MAX_WORD_BYTES = 64


class Encoder:
    """BPE encoder backed by a vocabulary and a lexicon file distributed through `SparkFiles`."""

    def __init__(self, vocabulary: Vocabulary, lexicon_file: str):
        self.vocabulary = vocabulary
        self.lexicon_file = lexicon_file
        self._cutter = Pretokenizer(vocabulary.specials)

    @cached_property
    def _lexicon(self) -> Transducer:
        return Transducer(SparkFiles.get(self.lexicon_file))

    def encode_block(self, texts: pa.Array) -> pa.Array:
        """Return the token IDs of each text, encoding each distinct word in the block only once."""
        words, offsets = self._cutter.cut(texts)
        dict_array = words.dictionary_encode()
        cached_ids, cached_offsets = self._lexicon.look_up(
            *arrays.from_binary(dict_array.dictionary)
        )
        starts = cached_offsets[:-1].copy()
        counts = np.diff(cached_offsets)

        misses = counts == 0
        merged_ids, merged_offsets = self.vocabulary.merge(
            dict_array.dictionary.filter(misses)
        )
        starts[misses], counts[misses] = len(cached_ids) + merged_offsets[:-1], np.diff(
            merged_offsets
        )

        indices = dict_array.indices.to_numpy()
        ids = np.concatenate([cached_ids, merged_ids])[
            arrays.concat_ranges(starts[indices], counts[indices])
        ]
        return arrays.as_lists(ids, arrays.lengths_to_offsets(counts[indices])[offsets])


def build_encoder(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    lexicon_words: int = DEFAULT_LEXICON_SIZE,
) -> Encoder:
    """Build an encoder whose lexicon holds the corpus's most frequent words and the special tokens.

    Frequency ties are broken by ascending sort order. The lexicon is written to the shared
    directory, where every executor can fetch it, including executors added later.
    """
    spark = docs_df.sparkSession
    pretokenizer = Pretokenizer(vocabulary.specials)

    def extract_short_words(texts: pa.Array) -> pa.Array:
        pretokens, _ = pretokenizer.cut(texts)
        return pretokens.filter(
            pc.less_equal(pc.binary_length(pretokens), _MAX_WORD_BYTES)
        )

    utf8_df = docs_df.select(F.make_valid_utf8("text").alias("text"))
    top_words = collect_most_frequent(
        count_items(utf8_df, extract_short_words, "binary"), lexicon_words
    )
    words = top_words["key"].combine_chunks()
    ids, offsets = vocabulary.merge(words)
    entries = zip(
        words.to_pylist(), (ids[start:end].tolist() for start, end in pairwise(offsets))
    )

    lexicon_location = Location(spark, f"{generate_scratch_path(spark)}.lexicon")
    lexicon_location.create_bytes(
        compile_lexicon(
            dict(entries) | {word: [id_] for word, id_ in vocabulary.specials.items()}
        )
    )
    spark.sparkContext.addFile(lexicon_location.qualified)
    return Encoder(vocabulary, basename(lexicon_location.path))


def encode(docs_df: DataFrame, encoder: Encoder) -> DataFrame:
    """Add a `token_ids` column without a shuffle. Every row is encoded, including duplicates.

    Null or empty text produces an empty list. Special tokens in the text map to their IDs, and
    invalid UTF-8 bytes are treated as U+FFFD.
    """
    ids = map_blocks(F.make_valid_utf8("text"), encoder.encode_block, "array<int>")
    return docs_df.withColumn("token_ids", ids)


def decode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's `token_ids`, including special tokens, into a `decoded` column.

    A null list decodes to an empty string, null and unknown IDs are skipped, and invalid UTF-8
    bytes become U+FFFD.
    """
    return docs_df.withColumn(
        "decoded", map_blocks("token_ids", vocabulary.decode, "string")
    )


def round_trip(docs_df: DataFrame, encoder: Encoder) -> DataFrame:
    """Encode and decode in a single Python pass, using half the memory of two separate passes.

    Adds `packed_ids`, as little-endian unsigned 32-bit integers, and the `decoded` text.
    """

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        id_lists = encoder.encode_block(texts)
        ids, offsets = arrays.from_lists(id_lists)
        packed = arrays.as_binary(ids.astype("<u4"), offsets)
        return arrays.as_struct(
            packed_ids=packed, decoded=encoder.vocabulary.decode(id_lists)
        )

    schema = "packed_ids binary, decoded string"
    return with_struct_fields(
        docs_df, map_blocks(F.make_valid_utf8("text"), encode_and_decode, schema)
    )
