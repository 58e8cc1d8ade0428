"""Score documents by their code length under a byte-level PPM model and a word unigram baseline.

Both models are pretrained on all documents flagged for training. Their counts grow with the corpus, so they stay
distributed: the context trie is processed in small partitions, and each block of documents receives only the
probabilities of the n-grams and words it contains.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, expr, lit, shiftright

from txrisk.llm import ppm, tallies
from txrisk.llm.arrays import distinct, hash_values, row_sums, split_words
from txrisk.llm.blocks import Blocks, Columns, get_block_id
from txrisk.llm.frames import store

_TEXT_BYTES_PER_DISTINCT_KEY = 12
_GRAMS_PER_TWIG = 2_000
_SCORES_SCHEMA = "n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double"


def score_documents(docs: DataFrame, training_col: str, order: int = 4) -> DataFrame:
    """Add language model scores for ``text``, training on the rows where the boolean ``training_col`` is true.

    Both models lowercase ASCII letters. ``score`` is the log10 probability of the text's bytes and end marker under
    PPM with contexts of up to ``order`` bytes; ``bits_per_byte`` is the corresponding code length per symbol.

    The baseline splits on ASCII whitespace and appends one end token. ``base_score`` sums
    ``log10((c + 1) / (N + V + 1))`` over the tokens, where ``c`` is the token's training count, ``N`` the total number
    of training tokens and ``V`` the vocabulary size. ``n_tokens`` counts the document's tokens, ``n_known`` counts
    those with ``c > 0``, and ``train_tokens`` is ``N``.

    Null texts are treated as empty and null flags as false. Duplicate rows each count in training and get equal
    scores. Without training data, all bytes are equally likely and ``base_score`` is 0.

    The trie is partitioned by subtree; each has at most ``256 ** (order - 2)`` n-grams regardless of corpus size.
    """
    if not ppm.BRANCH_DEPTH <= order <= 6:
        raise ValueError("The order lies between 2 and 6.")
    blocks = Blocks.of(docs, "text", training_col)
    shard_count = tallies.estimate_shard_count(
        blocks.spark, blocks.size / _TEXT_BYTES_PER_DISTINCT_KEY
    )

    def extract_keys(
        block: pa.Table, unit: str
    ) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
        if unit == "word":
            keys, codes, offsets = split_words(block["text"])
        else:
            offsets, ngrams = ppm.extract_ngrams(block["text"], order)
            keys, codes = distinct(ngrams)
        return (
            keys,
            tallies.assign_shards(hash_values(keys), shard_count),
            codes,
            offsets,
        )

    def count_keys(unit: str, key_type: str) -> tuple[DataFrame, DataFrame]:
        def build_requests(block: pa.Table) -> Columns:
            keys, shards, codes, offsets = extract_keys(block, unit)
            is_training = np.repeat(
                block[training_col].fill_null(False).to_numpy(), np.diff(offsets)
            )
            return tallies.build_lookup_requests(
                get_block_id(block),
                keys,
                shards,
                np.bincount(codes[is_training], minlength=len(keys)),
            )

        requests = store(
            blocks.apply(
                build_requests,
                ["text", training_col],
                tallies.lookup_request_schema(key_type),
            ),
            f"{unit}s",
        )
        return requests, store(tallies.totals(requests, key_type), f"{unit}-counts")

    word_requests, word_counts = count_keys("word", "binary")
    ngram_requests, ngram_counts = count_keys("gram", "long")
    n_train_docs = blocks.rows.filter(col(training_col)).count()
    n_words, vocab_size = word_counts.agg(
        F.sum("total"), count_if(col("total") > 0)
    ).first()
    train_tokens = (n_words or 0) + n_train_docs
    log_norm = math.log10(train_tokens + vocab_size + (n_train_docs > 0) + 1)

    def resolve_values(
        block: pa.Table, responses: pa.Table, unit: str
    ) -> tuple[np.ndarray, np.ndarray]:
        _, shards, codes, offsets = extract_keys(block, unit)
        return (
            tallies.unpack_responses(
                responses.filter(pc.equal(responses["unit"], unit)), shards
            ).to_numpy()[codes],
            offsets,
        )

    def score_unigram(counts: np.ndarray, offsets: np.ndarray) -> Columns:
        n_tokens = np.diff(offsets) + 1
        return {
            "n_tokens": n_tokens,
            "n_known": row_sums(counts > 0, offsets) + (n_train_docs > 0),
            "train_tokens": np.full(len(n_tokens), train_tokens),
            "base_score": row_sums(np.log10(counts + 1), offsets)
            + math.log10(n_train_docs + 1)
            - n_tokens * log_norm,
        }

    def score_ppm(log_probs: np.ndarray, offsets: np.ndarray) -> Columns:
        score = row_sums(log_probs, offsets)
        return {
            "score": score,
            "bits_per_byte": -score * math.log2(10) / np.diff(offsets),
        }

    def score_block(block: pa.Table, responses: pa.Table) -> Columns:
        return score_unigram(*resolve_values(block, responses, "word")) | score_ppm(
            *resolve_values(block, responses, "gram")
        )

    word_responses = tallies.lookup_values(
        word_requests, word_counts.selectExpr("shard", "key", "double(total) AS value")
    )
    ngram_responses = tallies.lookup_values(
        ngram_requests, _compute_ngram_log_probs(ngram_counts, order)
    )
    responses = word_responses.withColumn("unit", lit("word")).unionByName(
        ngram_responses.withColumn("unit", lit("gram"))
    )
    return blocks.annotate(score_block, ["text"], _SCORES_SCHEMA, responses)


def _compute_ngram_log_probs(ngram_counts: DataFrame, order: int) -> DataFrame:
    """Return the log10 probability of each distinct n-gram in the ``value`` column.

    There are at most 65,536 branches and as many ancestor counts, so both can be broadcast. To limit skew, the
    subtrees of a large branch, such as a common word ending, are spread over several buckets (the ``twig`` column).
    """
    spark = ngram_counts.sparkSession
    size = ppm.ALPHABET_SIZE
    branch = shiftright("key", 8 * (order - ppm.BRANCH_DEPTH)) % size**ppm.BRANCH_DEPTH
    ngrams = ngram_counts.withColumns(
        {"branch": branch, "symbol": shiftright("key", 8 * order)}
    )
    branch_counts = ngrams.groupBy("branch", "symbol").agg(
        F.sum("total").alias("total"), count("*").alias("n")
    )
    branch_counts = store(branch_counts, "stems")

    bigram_counts = np.zeros((size, size), np.int64)
    for prev_byte, symbol, total in (
        branch_counts.groupBy(shiftright("branch", 8), "symbol").sum("total").collect()
    ):
        bigram_counts[prev_byte, symbol] = total
    broadcast_counts = spark.sparkContext.broadcast(
        (bigram_counts, bigram_counts.sum(axis=0))
    )

    def score_bucket(leaves: pa.Table, branch_table: pa.Table) -> pa.Table:
        order1_counts, order0_counts = broadcast_counts.value
        order2_counts = np.bincount(
            branch_table["symbol"].to_numpy(), branch_table["total"].to_numpy(), size
        )
        ancestor_counts = (
            order2_counts,
            order1_counts[branch_table["branch"][0].as_py() >> 8],
            order0_counts,
        )
        log_probs = ppm.log10_probabilities(
            leaves["key"].to_numpy(), leaves["total"].to_numpy(), order, ancestor_counts
        )
        return pa.table(
            {"shard": leaves["shard"], "key": leaves["key"], "value": log_probs}
        )

    buckets = broadcast(
        branch_counts.groupBy("branch").agg(
            expr(f"least(ceil(sum(n) / {_GRAMS_PER_TWIG}), {size}) AS n")
        )
    )
    third_byte = shiftright("key", 8 * max(order - ppm.BRANCH_DEPTH - 1, 0)) % size
    leaves = ngrams.join(buckets, "branch").select(
        "branch", (third_byte % col("n")).alias("twig"), *ngram_counts.columns
    )
    replicated_counts = (
        branch_counts.drop("n")
        .join(buckets, "branch")
        .withColumn("twig", expr("explode(sequence(0, n - 1))"))
    )
    cogrouped = leaves.groupBy("branch", "twig").cogroup(
        replicated_counts.groupBy("branch", "twig")
    )
    return cogrouped.applyInArrow(score_bucket, "shard int, key long, value double")
