"""From raw documents to token ids: language filter, exact and near deduplication, decontamination, encoding.

Each stage is a function ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the
data directory. Every stage except the last filters rows without modifying them. Duplicate rows, null ids and extra
columns are handled as documented by each operator, and every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, size

from txrisk.llm import bpe
from txrisk.llm.decontamination import drop_contaminated
from txrisk.llm.exact_dedup import drop_exact_duplicates
from txrisk.llm.frames import or_empty, isolate_columns, store
from txrisk.llm.jaccard_join import drop_near_duplicates
from txrisk.llm.language_id import drop_unidentified, train_identifier
from txrisk.llm.tables import open_table


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identifier on the corpus labels; drop texts that are null, lack letters or score below 0.5."""
    return drop_unidentified(docs, train_identifier(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping one row with the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping one row with the smallest id per connected component.

    Texts are connected at a Jaccard similarity of at least 0.8 on five-word shingles. All texts without words are kept.
    """
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts containing ten consecutive words of a benchmark item, or the whole of a shorter item.

    Texts without words are kept.
    """
    return drop_contaminated(docs, open_table(spark, sf_dir, "benchmark"), window=10)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trips`` for each row.

    ``round_trips`` is true if the tokens decode to the original text. Null text is treated as empty.
    """
    tokenizer = bpe.load_tokenizer()
    texts_df = isolate_columns(docs, "doc_id", "text")[0].select(
        "doc_id", "text", sha2(or_empty("text"), 256).alias("digest")
    )
    return bpe.decode(
        bpe.encode(texts_df, tokenizer, keep_text=False), tokenizer
    ).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (sha2("decoded", 256) == col("digest")).alias("round_trips"),
    )


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each result is written to the shared directory and read back."""
    docs = open_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
