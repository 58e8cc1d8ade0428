"""Hierarchical language identification: predict the language family, then the language within that family.

Both stages use one-vs-one linear SVMs on hashed byte n-grams. A classifier that only separates two related languages
can focus on the few features that distinguish them. Each classifier is trained in its own task on a bounded sample;
prediction is a single pass over the full texts, without a shuffle.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    col,
    row_number,
    xxhash64,
)

from txrisk.functions.columns import with_pushdown_barrier
from txrisk.llm.arrays import as_structs
from txrisk.llm.frames import isolate_columns
from txrisk.sources.tables import literal_table

UNDETERMINED = "und"

Families = tuple[tuple[str, ...], ...]

# ISO 639-1 codes of closely related languages. Any other label forms its own family.
FAMILIES = {
    "Baltic": ("lt", "lv"),
    "Celtic": ("br", "cy", "ga", "gd"),
    "Finnic": ("et", "fi"),
    "Germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "Indo-Aryan": ("bn", "hi", "mr", "ne", "ur"),
    "Malayic": ("id", "ms"),
    "Romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Turkic": ("az", "kk", "tr", "uz"),
}

_FEATURE_BITS = 13
_MAX_NGRAM_LENGTH = 4
# At 32 KiB of weights per classifier, this caps the model size at 64 MiB.
_MAX_CLASSIFIERS = 2048
# A text exactly on a classifier's margin gets a confidence of 0.98.
_CONFIDENCE_SLOPE = 4.0
# Translation table that maps non-letter ASCII bytes to spaces and leaves all other bytes unchanged.
_LETTER_BYTES = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained model: languages grouped by family, and one row of ``weights`` per :func:`_one_vs_one_pairs` pair."""

    families: Families
    weights: np.ndarray


def train_identifier(
    examples: DataFrame,
    families: Mapping[str, tuple[str, ...]] = FAMILIES,
    max_examples: int = 2000,
) -> LanguageIdentifier:
    """Train a language identifier on the ``text`` and ``lang`` columns.

    Each binary classifier uses at most ``max_examples`` distinct full texts per class. They are sampled by hash, so
    row order and duplicates do not affect the result. Rows with no label or no letters are ignored. If no valid rows
    remain, the returned identifier has no languages.
    """
    spark = examples.sparkSession
    valid_df = (
        isolate_columns(examples, "lang", "text")[0]
        .select("lang", "text")
        .dropna()
        .filter(has_letter("text"))
    )
    counts = dict(
        valid_df.groupBy("lang")
        .agg(approx_count_distinct("text"))
        .limit(_MAX_CLASSIFIERS + 2)
        .collect()
    )
    label_families = _group_by_family(sorted(counts), families)
    pairs = _one_vs_one_pairs(label_families)
    if len(pairs) > _MAX_CLASSIFIERS:
        raise ValueError(
            f"These labels need more than {_MAX_CLASSIFIERS} machines; group them into families."
        )

    quota_rows = [
        (pair_id, lang, sign, math.ceil(max_examples / len(class_langs)))
        for pair_id, pair in enumerate(pairs)
        for sign, class_langs in zip((1, -1), pair)
        for lang in class_langs
    ]
    quotas_df = broadcast(
        literal_table(spark, quota_rows, "duel int, lang string, sign int, quota int")
    )
    train_df = (
        _sample_examples(valid_df, counts, max_examples)
        .join(quotas_df, "lang")
        .filter("rank <= quota")
    )
    weights = np.zeros((len(pairs), 1 << _FEATURE_BITS), np.float32)
    for pair, weight_bytes in (
        train_df.groupBy("duel")
        .applyInArrow(_fit_pairwise_classifier, "duel int, weights binary")
        .collect()
    ):
        weights[pair] = np.frombuffer(weight_bytes, np.float32)
    return LanguageIdentifier(label_families, weights)


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Predict the language of ``text``, adding ``lang_pred`` and a confidence ``score`` from 0 to 1.

    The score is the product of the family and language confidences, each based on the smallest pairwise margin of
    the selected class. Null texts and texts without letters get ``und`` with score 0, as do all texts if the
    identifier has no languages. Ties go to the label that sorts first. Duplicate rows are classified independently.
    """
    df, restore = isolate_columns(docs, "text")
    families = identifier.families
    weights = docs.sparkSession.sparkContext.broadcast(identifier.weights)

    @arrow_udf("lang_pred string, score double")
    def predict_batch(texts: pa.Array) -> pa.Array:
        valid_mask = pc.match_substring_regex(texts, r"\p{L}").to_pylist()
        classifiers = np.split(
            weights.value,
            np.cumsum(
                [math.comb(len(classes), 2) for classes in (families, *families)]
            ),
        )
        predictions = [
            (
                _predict(_extract_features(text.as_py()), families, classifiers)
                if is_valid and families
                else (UNDETERMINED, 0.0)
            )
            for text, is_valid in zip(texts.cast(pa.large_binary()), valid_mask)
        ]
        return pa.array(
            predictions, pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        )

    predictions_df = df.withColumn(
        "verdict", with_pushdown_barrier(predict_batch("text"))
    ).select("*", "verdict.*")
    return restore(predictions_df, "lang_pred", "score")


def drop_unidentified(
    docs: DataFrame, identifier: LanguageIdentifier, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows whose language is identified with a score of at least ``min_score``, without modifying them.

    An identifier with no languages cannot score texts, so in that case only texts without letters are dropped.
    """
    df, restore = isolate_columns(docs, "text")
    if not identifier.families:
        return restore(df.filter(has_letter("text")))
    predictions_df = identify_languages(df, identifier)
    return restore(
        predictions_df.filter(
            (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
        )
    )


def has_letter(text_col: str) -> Column:
    return col(text_col).rlike(r"\p{L}")


def _group_by_family(
    labels: list[str], families: Mapping[str, tuple[str, ...]]
) -> Families:
    family_by_lang = {
        lang: tuple(members) for members in families.values() for lang in members
    }
    groups = {}
    for label in labels:
        groups.setdefault(family_by_lang.get(label, (label,)), []).append(label)
    return tuple(map(tuple, groups.values()))


def _one_vs_one_pairs(
    families: Families,
) -> list[tuple[tuple[str, ...], tuple[str, ...]]]:
    """Return the two classes of each classifier: all family pairs, then the language pairs within each family."""
    language_pairs = [
        ((first,), (second,))
        for family in families
        for first, second in combinations(family, 2)
    ]
    return [*combinations(families, 2), *language_pairs]


def _sample_examples(
    examples: DataFrame, counts: Mapping[str, int], limit: int
) -> DataFrame:
    """Extract features for a sample of each language's texts, ranked by hash.

    About ``2 * limit`` texts per language are shuffled, so that the caller can take the first ``limit`` by ``rank``.
    """
    fractions = [(lang, 2 * limit / count) for lang, count in counts.items()]
    fractions = broadcast(
        literal_table(examples.sparkSession, fractions, "lang string, share double")
    )

    @arrow_udf("indices array<int>, values array<float>")
    def extract_sparse_features(texts: pa.Array) -> pa.Array:
        indices, values = [], []
        for vector in (
            _extract_features(text.as_py()) for text in texts.cast(pa.large_binary())
        ):
            indices.append(np.flatnonzero(vector).astype(np.int32))
            values.append(vector[indices[-1]])
        indices = pa.array(indices, pa.list_(pa.int32()))
        values = pa.array(values, pa.list_(pa.float32()))
        return as_structs(indices=indices, values=values)

    sampled_df = (
        examples.withColumn("draw", xxhash64("text") / 2.0**64 + 0.5)
        .join(fractions, "lang")
        .filter("draw <= share")
    )
    features_df = sampled_df.distinct().select(
        "lang", "draw", extract_sparse_features("text").alias("features")
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return features_df.select("lang", "features.*", rank.alias("rank"))


def _extract_features(raw: bytes) -> np.ndarray:
    """Return the square roots of the hashed n-gram relative frequencies: a unit vector for any text length."""
    words = (
        raw.decode(errors="replace").lower().encode().translate(_LETTER_BYTES).split()
    )
    data = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8)
    counts = np.zeros(1 << _FEATURE_BITS, np.int64)
    ngrams = data.astype(np.uint32)
    for size in range(1, _MAX_NGRAM_LENGTH + 1):
        counts += np.bincount(
            (ngrams * np.uint32(0x9E3779B1)) >> (32 - _FEATURE_BITS),
            minlength=len(counts),
        )
        ngrams = (ngrams[:-1] << 8) | data[size:]
    return np.sqrt(counts.astype(np.float32) / np.float32(counts.sum()))


def _fit_pairwise_classifier(lessons: pa.Table) -> pa.Table:
    lessons = lessons.sort_by([("lang", "ascending"), ("rank", "ascending")])
    indices, values = (
        [row.values.to_numpy() for row in lessons[name]]
        for name in ("indices", "values")
    )
    weights = fit_svm(
        list(zip(indices, values)), lessons["sign"].to_pylist(), 1 << _FEATURE_BITS
    )
    return pa.table(
        {"duel": lessons["duel"][:1], "weights": [weights.astype(np.float32).tobytes()]}
    )


def fit_svm(
    vectors: list[tuple[np.ndarray, np.ndarray]],
    labels: list[int],
    n_features: int,
    cost: float = 10.0,
    epochs: int = 50,
) -> np.ndarray:
    """Fit linear SVM weights on sparse unit vectors using dual coordinate descent (Hsieh et al., 2008)."""
    weights = np.zeros(n_features)
    duals = np.zeros(len(labels))
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        max_step = 0.0
        for row in rng.permutation(len(labels)):
            indices, values = vectors[row]
            margin_violation = 1 - labels[row] * (weights[indices] @ values)
            if step := min(max(margin_violation, -duals[row]), cost - duals[row]):
                duals[row] += step
                weights[indices] += step * labels[row] * values
                max_step = max(max_step, abs(step))
        if max_step < 0.01:
            break
    return weights


def _predict(
    features: np.ndarray, families: Families, classifiers: list[np.ndarray]
) -> tuple[str, float]:
    family_idx, family_confidence = _select_best_class(
        len(families), classifiers[0] @ features
    )
    lang_idx, lang_confidence = _select_best_class(
        len(families[family_idx]), classifiers[1 + family_idx] @ features
    )
    return families[family_idx][lang_idx], family_confidence * lang_confidence


def _select_best_class(n_classes: int, margins: np.ndarray) -> tuple[int, float]:
    """Return the index of the class with the largest minimum pairwise margin, and the confidence for that margin.

    A class that wins all of its pairwise comparisons is always selected.
    """
    min_margins = [math.inf] * n_classes
    for (i, j), margin in zip(combinations(range(n_classes), 2), margins.tolist()):
        min_margins[i], min_margins[j] = min(min_margins[i], margin), min(
            min_margins[j], -margin
        )
    best_margin = max(min_margins)
    return (
        min_margins.index(best_margin),
        (1 + math.tanh(_CONFIDENCE_SLOPE * best_margin / 2)) / 2,
    )
