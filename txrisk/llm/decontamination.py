"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Questions and answers are tokenized into words: runs of ASCII letters, digits and non-ASCII characters, with A-Z
lowercased. Every word n-gram is added as a pattern to an automaton, which is broadcast. Each document is normalised
the same way and scanned once, and its matches are mapped back to offsets in the original text. The documents are
never shuffled.
"""

import re
from collections.abc import Iterable, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    expr,
    greatest,
    lit,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from txrisk.functions.columns import with_pushdown_barrier
from txrisk.llm.frames import split_by_weight, lower_ascii, isolate_columns, store

_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Byte translation table that lowercases word bytes and maps all other bytes to a space.
_NORMAL_BYTES = bytes(
    byte if re.match(_WORD, chr(byte)) else 0x20 for byte in range(256)
).lower()

_MATCHES_SCHEMA = (
    "n_words long, hit_spans array<struct<first_word: long, end_word: long, start: long, end: long>>, "
    "item_ids array<string>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 10,
    max_pattern_bytes: int = 4 << 20,
) -> DataFrame:
    """Annotate each row with the overlap between its ``text`` and a benchmark with ``item_id`` and ``fields`` columns.

    Patterns are n-grams of ``window`` consecutive words from one field; a shorter field is a single pattern, unless
    it has no words. A document word is a hit if a pattern match covers it. The added columns are ``n_words``,
    ``n_hit``, ``contaminated``, ``item_ids`` (sorted strings) and ``hit_spans``: the maximal runs of matched words,
    each as half-open ranges of word indices and of character offsets in the original text.

    Null or empty text has no words and is never flagged, and an empty benchmark flags nothing. Duplicate rows are
    evaluated independently. Benchmark rows with the same id count as one item; rows with a null id still produce
    hits but are omitted from ``item_ids``.

    An automaton uses about 50 bytes of memory per pattern byte. If the patterns exceed ``max_pattern_bytes``, they
    are sharded across several automata, which run sequentially and produce the same result.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    df, restore = isolate_columns(docs, "text")
    df = df.withColumn("found", lit(None).cast(StructType.fromDDL(_MATCHES_SCHEMA)))
    pattern_bytes = octet_length(concat_ws("", "pattern", "item_id"))
    for shard_index, patterns in enumerate(
        split_by_weight(
            _build_patterns(benchmark, fields, window), pattern_bytes, max_pattern_bytes
        )
    ):
        df = store(df, "contamination") if shard_index else df
        df = df.withColumn("found", with_pushdown_barrier(_scan(patterns)))

    n_hit = expr(
        "aggregate(found.hit_spans, 0L, (sum, span) -> sum + span.end_word - span.first_word)"
    )
    annotated = df.select(
        "*",
        "found.*",
        n_hit.alias("n_hit"),
        (size("found.hit_spans") > 0).alias("contaminated"),
    )
    return restore(
        annotated, "n_words", "n_hit", "contaminated", "item_ids", "hit_spans"
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination` and return the rest unchanged."""
    df, restore = isolate_columns(docs, "text")
    return restore(
        find_contamination(df, benchmark, **options).where("NOT contaminated")
    )


def _build_patterns(
    benchmark: DataFrame, fields: Sequence[str], window: int
) -> DataFrame:
    """Build each item's distinct n-gram patterns, padded with spaces so they only match at word boundaries."""
    items, _ = isolate_columns(benchmark, "item_id", *fields)
    texts = items.select(
        col("item_id").cast("string"), explode(array(*fields)).alias("text")
    )
    words = with_pushdown_barrier(
        regexp_extract_all(lower_ascii("text"), lit(_WORD), 0)
    )
    starts = sequence(lit(1), greatest(size("words") - (window - 1), lit(1)))
    ngrams = transform(
        starts, lambda start: array_join(F.slice("words", start, window), " ")
    )
    return (
        texts.select("item_id", words.alias("words"))
        .where(size("words") > 0)
        .select("item_id", explode(ngrams).alias("window"))
        .select(concat(lit(" "), "window", lit(" ")).alias("pattern"), "item_id")
        .distinct()
    )


def _scan(patterns: DataFrame) -> Column:
    """Broadcast an automaton of ``patterns`` and return its matches in ``text``, merged with those in ``found``."""
    automaton = ahocorasick.Automaton()
    for pattern, item_ids in (
        patterns.groupBy("pattern").agg(collect_list("item_id")).collect()
    ):
        automaton.add_word(
            pattern.encode().decode("latin-1"),
            (pattern.count(" ") - 1, frozenset(item_ids)),
        )
    automaton.make_automaton()
    broadcast_automaton = patterns.sparkSession.sparkContext.broadcast(automaton)
    result_schema = StructType.fromDDL(_MATCHES_SCHEMA)
    arrow_type = to_arrow_type(result_schema)

    @arrow_udf(result_schema)
    def scan(texts: pa.Array, previous_results: pa.Array) -> pa.Array:
        pairs = zip(texts.cast(pa.large_binary()), previous_results.to_pylist())
        return pa.array(
            [
                _find_matches(text.as_py() or b"", broadcast_automaton.value, previous)
                for text, previous in pairs
            ],
            arrow_type,
        )

    return scan("text", "found")


def _find_matches(
    raw: bytes, automaton: ahocorasick.Automaton, previous: dict | None
) -> tuple:
    words = raw.translate(_NORMAL_BYTES).split()
    normalised = b" ".join([b"", *words, b""])
    matches = (
        list(automaton.iter(normalised.decode("latin-1"))) if len(automaton) else []
    )
    spans, item_ids = (
        (previous["hit_spans"], previous["item_ids"]) if previous else ([], [])
    )
    if not matches:
        return len(words), spans, item_ids

    space_offsets = np.flatnonzero(np.frombuffer(normalised, np.uint8) == 0x20)
    end_words = np.searchsorted(
        space_offsets, [end_offset for end_offset, _ in matches]
    ).tolist()
    hits = [
        (end - ngram_size, end) for end, (_, (ngram_size, _)) in zip(end_words, matches)
    ]
    word_offsets = [
        word.span() for word in re.finditer(_WORD, raw.decode(errors="replace"))
    ]
    spans = [
        {
            "first_word": first,
            "end_word": end,
            "start": word_offsets[first][0],
            "end": word_offsets[end - 1][1],
        }
        for first, end in _merge_spans(
            [*hits, *((span["first_word"], span["end_word"]) for span in spans)]
        )
    ]
    return (
        len(words),
        spans,
        sorted(set(item_ids).union(*{matched_ids for _, (_, matched_ids) in matches})),
    )


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
