"""Predefined reports, each applying one corpus operator to a full table in a data directory.

Where an operator outputs texts or ids, the report returns their hashes so that runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, expr, length, sha2, size

from txrisk.functions.columns import is_true
from txrisk.llm import bpe
from txrisk.llm.decontamination import find_contamination
from txrisk.llm.exact_dedup import mark_copies
from txrisk.llm.frames import or_empty
from txrisk.llm.jaccard_join import mark_near_copies
from txrisk.llm.language_id import identify_languages, train_identifier
from txrisk.llm.line_dedup import remove_repeated_lines
from txrisk.llm.lm_scoring import score_documents
from txrisk.llm.substring_dedup import remove_duplicate_substrings
from txrisk.llm.tables import open_table
from txrisk.llm.url_filter import ALLOW, BLOCK, RULES_SCHEMA, classify_urls
from txrisk.sources.tables import literal_table

# Crawl policy for the pages table, as (verdict, host, path prefix).
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which items they match."""
    contamination_df = find_contamination(
        _read_texts(spark, data_dir),
        open_table(spark, data_dir, "benchmark"),
        window=10,
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components, using Jaccard similarity >= 0.9 on three-word shingles."""
    return mark_near_copies(_read_texts(spark, data_dir), words=3, threshold=0.9).drop(
        "text"
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing all occurrences, including the first, of repeated 200-byte substrings."""
    n_removed = expr(
        "aggregate(removed_spans, 0L, (sum, span) -> sum + span.end - span.start)"
    )
    return remove_duplicate_substrings(
        _read_texts(spark, data_dir), min_bytes=200, keep_first=False
    ).select(
        "doc_id",
        (length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document without the lines and runs of lines that occur earlier in the corpus."""
    return remove_repeated_lines(_read_texts(spark, data_dir), min_lines=1).select(
        "doc_id",
        "n_lines",
        "n_removed",
        size("removed_runs").cast("long").alias("n_runs"),
        "text",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of five folds from training."""
    docs = open_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(0, of=5)
    )
    identifier = train_identifier(docs.filter("NOT held_out"))
    return identify_languages(docs, identifier).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's PPM and unigram scores, holding out one of seven folds from training."""
    held_out = _in_fold(2, of=7)
    docs = _read_texts(spark, data_dir).withColumns(
        {"held_out": held_out, "training": ~held_out}
    )
    return score_documents(docs, "training").drop("text", "training")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of each document's exact-duplicate group and which document in it is kept."""
    flagged_df = mark_copies(_read_texts(spark, data_dir))
    return flagged_df.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        sha2(or_empty("text"), 256).alias("text_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether :data:`URL_RULES` allow each page. Pages that match no rule are allowed."""
    pages = open_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, literal_table(spark, URL_RULES, RULES_SCHEMA)).drop(
        "url"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, reporting its token count and the hashes of its token ids and decoded text."""
    tokenizer = bpe.load_tokenizer()
    encoded_df = bpe.encode(
        _read_texts(spark, data_dir), tokenizer, packed=True, keep_text=False
    )
    encoded_df = encoded_df.select(
        "doc_id", "token_ids", sha2("token_bytes", 256).alias("ids_sha256")
    )
    return bpe.decode(encoded_df, tokenizer).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "ids_sha256",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` modulo ``of`` equals ``fold``. Null ids belong to no fold."""
    return is_true(crc32(col("doc_id").cast("string")) % of == fold)
