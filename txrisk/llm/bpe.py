"""Byte-level BPE using a sharded lookup table of distinct words.

Spark pre-tokenizes the texts and stores the words. Each block of documents sends its distinct words to the lookup
shards, where each distinct word in the corpus is encoded once. The token IDs are joined back to the block and assembled
in word order. Decoding joins the IDs with the vocabulary table. Neither texts nor token sequences are shuffled.
"""

import json
import os
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_zip,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    get,
    greatest,
    inline,
    isnull,
    lit,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
)
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import Tokenizer

from txrisk.functions.columns import with_pushdown_barrier
from txrisk.llm import tallies
from txrisk.llm.arrays import (
    TokenizedTexts,
    as_binary,
    as_lists,
    to_byte_buffers,
    distinct,
    hash_values,
    to_contiguous_array,
)
from txrisk.llm.blocks import Blocks, Columns, get_block_id, table_builder
from txrisk.llm.frames import or_empty, isolate_columns, store
from txrisk.llm.read_ahead import read_ahead
from txrisk.sources.tables import literal_table

# Unicode White_Space characters, matching the tokenizer's definition of \s.
_SPACE = (
    r"\t-\r \x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
# Bytes that a byte-level vocabulary maps to the same code point. The rest are mapped in order, starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# Safe as a word delimiter because this byte never occurs in valid UTF-8.
_WORD_END = 0xFF

# Limits the size of the tokenizer and the vocabulary table, which are both broadcast.
_MAX_FILE_BYTES = 64 << 20
_TEXT_BYTES_PER_DISTINCT_WORD = 16
_WORDS_PER_CALL = 10_000
# Serializing a row to Python costs far more than joining it, so several IDs are decoded per row.
_IDS_PER_ROW = 8
_ROWS_PER_STEP = 30_000


def load_tokenizer(
    name: str = "byte_bpe_50k.json", directory: str | None = None
) -> Tokenizer:
    """Load a byte-level BPE tokenizer from ``directory`` or ``$TOKENIZER_DIR``, with truncation and padding disabled.

    Raise ``ValueError`` if the tokenizer is too large to broadcast or cannot encode each word independently.
    """
    path = os.path.join(directory or os.environ["TOKENIZER_DIR"], name)
    if os.path.getsize(path) > _MAX_FILE_BYTES:
        raise ValueError(f"{name} is too large to broadcast.")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    config = json.loads(tokenizer.to_str())
    required_options = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }.items()
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or config["model"].get("dropout")
        or not required_options <= pre_tokenizer.items()
    ):
        raise ValueError(f"{name} is not a plain byte-level BPE tokenizer.")
    for token in config["added_tokens"]:
        is_standalone = token["content"][0] in string.punctuation and not re.search(
            r"\s", token["content"]
        )
        if (
            not is_standalone
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
        ):
            raise ValueError(
                f"The added token {token['content']!r} depends on the text around it."
            )
    return tokenizer


def encode(
    docs: DataFrame, tokenizer: Tokenizer, packed: bool = False, keep_text: bool = True
) -> DataFrame:
    """Tokenize ``text`` into a new ``token_ids`` column, without adding special tokens.

    A special token that appears literally in the text is encoded as its ID. Null or empty text produces no IDs. No
    unique key is required, so duplicate rows and rows with null keys are encoded normally. ``packed`` also adds
    the IDs as ``token_bytes``, little-endian 32-bit integers ready to append to a training shard. Setting
    ``keep_text=False`` is cheaper than dropping the column afterwards.
    """
    # Storing a text's words as one delimited value takes a quarter of the memory of an array.
    words = array_append(split_words(or_empty("text"), tokenizer), "")
    delimited_words = call_function(
        "array_join", words, lit(bytes([_WORD_END])).cast("string")
    ).cast("binary")
    df, restore = isolate_columns(docs, "text")
    words_df = df.withColumn("words", with_pushdown_barrier(delimited_words))
    blocks = Blocks.of(
        words_df if keep_text else words_df.drop("text"), "words", content="words"
    )
    shard_count = tallies.estimate_shard_count(
        blocks.spark, blocks.size / _TEXT_BYTES_PER_DISTINCT_WORD
    )
    id_dtype = np.min_scalar_type(max(tokenizer.get_vocab().values()))
    tokenizer_bc = blocks.spark.sparkContext.broadcast(tokenizer)

    def build_requests(block: pa.Table) -> Columns:
        vocabulary = _parse_separated_words(block["words"]).vocabulary
        return tallies.build_lookup_requests(
            get_block_id(block),
            vocabulary,
            tallies.assign_shards(hash_values(vocabulary), shard_count),
        )

    def assemble_token_ids(block: pa.Table, responses: pa.Table) -> Columns:
        vocabulary, word_codes, word_offsets = _parse_separated_words(block["words"])
        ids_by_word = tallies.unpack_responses(
            responses, tallies.assign_shards(hash_values(vocabulary), shard_count)
        )
        byte_offsets, ids = to_byte_buffers(ids_by_word.take(word_codes))
        offsets = byte_offsets[word_offsets] // id_dtype.itemsize
        ids = ids.view(id_dtype).astype("<i4")
        return {
            "token_ids": as_lists(offsets, ids),
            "token_bytes": as_binary(offsets * 4, ids.view(np.uint8)),
        }

    requests_df = blocks.apply(
        build_requests, ["words"], tallies.lookup_request_schema("binary")
    )
    responses_df = tallies.answer(
        requests_df,
        lambda words, _: _encode_words(words, tokenizer_bc.value, id_dtype),
        "binary",
    )
    schema = (
        "token_ids array<int>, token_bytes binary" if packed else "token_ids array<int>"
    )
    encoded_df = blocks.without("words").annotate(
        assemble_token_ids, ["words"], schema, responses_df
    )
    return restore(encoded_df, *StructType.fromDDL(schema).names)


def decode(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into a new ``decoded`` text column, keeping special tokens.

    Null and empty arrays decode to an empty string. Null and unknown IDs are skipped, and invalid UTF-8 sequences
    are replaced with U+FFFD.
    """
    df, restore = isolate_columns(encoded_df, "token_ids")
    vocab_df = store(
        literal_table(
            encoded_df.sparkSession, _get_vocab_bytes(tokenizer), "id int, piece binary"
        ),
        "pieces",
    )
    schema = StructType([*df.schema.toNullable(), StructField("decoded", StringType())])
    build_table = table_builder(schema)
    passthrough_cols = [name for name in df.columns if name != "token_ids"]

    def reassemble_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunks in _rebatch_by_document(read_ahead(batches)):
            doc_offsets = np.append(
                np.flatnonzero(chunks["head"].is_valid()), len(chunks)
            )
            null_mask, *columns = chunks["head"].take(doc_offsets[:-1]).flatten()
            ids = to_contiguous_array(chunks["ids"])
            token_ids = pa.ListArray.from_arrays(
                ids.offsets.take(doc_offsets),
                ids.values,
                mask=to_contiguous_array(null_mask),
            )
            offsets, data = to_byte_buffers(chunks["spelling"])
            texts = [
                raw.decode(errors="replace")
                for raw in as_binary(offsets[doc_offsets], data).to_pylist()
            ]
            yield from build_table(
                dict(zip(passthrough_cols, columns), token_ids=token_ids, decoded=texts)
            ).to_batches()

    # Only the first chunk carries the passthrough columns. Broadcast joins preserve chunk order and partitioning.
    chunk_starts = sequence(
        lit(1), greatest(size("token_ids"), lit(1)), lit(_IDS_PER_ROW)
    )
    chunks = transform(
        chunk_starts, lambda start: F.slice("token_ids", start, _IDS_PER_ROW)
    )
    header = struct(isnull("token_ids").alias("no_ids"), *passthrough_cols)
    joined_df = df.select(inline(arrays_zip(array(header), chunks))).toDF("head", "ids")
    for i in range(_IDS_PER_ROW):
        lookup_df = broadcast(vocab_df.toDF(f"id_{i}", f"piece_{i}"))
        joined_df = joined_df.join(lookup_df, get("ids", i) == col(f"id_{i}"), "left")
    chunk_bytes = concat(
        *(coalesce(f"piece_{i}", lit(b"")) for i in range(_IDS_PER_ROW))
    )
    return restore(
        joined_df.select("head", "ids", chunk_bytes.alias("spelling")).mapInArrow(
            reassemble_documents, schema
        ),
        "decoded",
    )


def split_words(text: Column, tokenizer: Tokenizer) -> Column:
    """Pre-tokenize text into words as the tokenizer would. BPE merges never cross these word boundaries.

    The JVM may support an older Unicode version than the tokenizer. A word with a character that the JVM cannot
    classify therefore extends to the next whitespace, and the tokenizer splits it further.
    """
    added_tokens = sorted(
        (token.content for token in tokenizer.get_added_tokens_decoder().values()),
        key=len,
        reverse=True,
    )
    special_pattern = "|".join(map(re.escape, added_tokens)) or "(?!)"
    symbol_pattern = rf"(?:(?!{special_pattern})[^{_SPACE}\p{{L}}\p{{N}}\p{{Cn}}])++"
    word_pattern = rf" ?\p{{L}}++|{special_pattern}|'(?:s|t|re|ve|m|ll|d)| ?(?:\p{{N}}++|{symbol_pattern}|(?=\p{{Cn}}))"
    space_pattern = rf"[{_SPACE}]+(?=[{_SPACE}]|\z|{special_pattern})|[{_SPACE}]"
    return regexp_extract_all(
        text, lit(rf"(?:{word_pattern})(?:\p{{Cn}}[^{_SPACE}]*+)?+|{space_pattern}"), 0
    )


def _parse_separated_words(delimited_words: pa.ChunkedArray) -> TokenizedTexts:
    offsets, data = to_byte_buffers(delimited_words)
    word_ends = np.flatnonzero(data == _WORD_END)
    words = as_binary(
        np.append(0, word_ends - np.arange(len(word_ends))), data[data != _WORD_END]
    )
    return TokenizedTexts(*distinct(words), np.searchsorted(word_ends, offsets))


def _encode_words(
    words: pa.Array, tokenizer: Tokenizer, id_dtype: np.dtype
) -> pa.Array:
    """Encode each word and pack its token IDs into a binary value of ``id_dtype`` integers."""
    batches = []
    for start in range(0, len(words), _WORDS_PER_CALL):
        texts = (
            words.slice(start, _WORDS_PER_CALL)
            .cast(pa.string())
            .to_numpy(zero_copy_only=False)
        )
        ids = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
        batches.append(pa.array(ids, pa.list_(pa.from_numpy_dtype(id_dtype))))
    ids = pa.concat_arrays(batches)
    return as_binary(
        ids.offsets.to_numpy() * id_dtype.itemsize, ids.values.to_numpy().view(np.uint8)
    )


def _get_vocab_bytes(tokenizer: Tokenizer) -> list[tuple[int, bytes]]:
    non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
        chr(0x100 + i): byte for i, byte in enumerate(non_printable)
    }
    return [
        (
            token_id,
            (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            ),
        )
        for token, token_id in tokenizer.get_vocab().items()
    ]


def _rebatch_by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine batches of token rows into larger tables that end on document boundaries."""
    buffer, row_count = [], 0
    for batch in batches:
        if row_count >= _ROWS_PER_STEP and batch["head"].null_count < len(batch):
            doc_start = pc.index(batch["head"].is_valid(), True).as_py()
            yield pa.Table.from_batches([*buffer, batch[:doc_start]])
            buffer = []
            row_count = 0
            batch = batch[doc_start:]
        buffer.append(batch)
        row_count += len(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)
