"""Score document quality with an additive model trained on labelled documents.

Features come from the text only. Spark extracts them for a bounded sample of labelled documents,
the model is fitted on that sample, and its lookup tables score every document without a shuffle.
"""

import math
import operator
import unicodedata
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col

from tallyhouse.llm.additive_model import AdditiveModel, fit_additive_model
from tallyhouse.llm.batches import values_of
from tallyhouse.llm.frames import bounded_sample, sanitize_text
from tallyhouse.llm.stop_words import STOP_WORDS

# Character-ratio features, mapped to the Unicode category or category prefix that each measures.
_UNICODE_CATEGORIES = {
    "capitals": "Lu",
    "letters": "L",
    "digits": "N",
    "punctuation": "P",
    "symbols": "S",
}

FEATURES = (
    "log_words",
    "word_length",
    "word_length_spread",
    "short_words",
    "stop_words",
    "vocabulary",
    "commonest_word",
    "doubled_words",
    "repeated_triples",
    "log_words_per_line",
    "repeated_lines",
    "unfinished_lines",
    "character_entropy",
    *_UNICODE_CATEGORIES,
)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_training_rows: int = 50_000,
) -> AdditiveModel:
    """Train a model on at most ``max_training_rows`` documents with a 0/1 label in ``labels``.

    Labels that are null, have a null id or match no document are ignored. Multiple labels for an
    id are averaged. If an id has multiple texts, one is selected deterministically.
    """
    targets = labels.select(
        "doc_id", col(label_col).cast("double").alias("target")
    ).dropna()
    sample = bounded_sample(
        targets.groupBy("doc_id").agg(avg("target").alias("target")),
        max_training_rows,
        "doc_id",
    )

    @arrow_udf("array<double>")
    def extract_features_udf(texts: pa.Array) -> pa.Array:
        return pa.array(list(extract_features(texts)), pa.list_(pa.float64()))

    examples = (
        docs.select("doc_id", sanitize_text().alias("text"))
        .join(broadcast(sample), "doc_id")
        .withColumn("features", extract_features_udf("text"))
        .groupBy("doc_id", "target")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(features, examples["target"].to_numpy())


def score(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add or replace ``score``, the predicted probability of label 1 for the full text.

    Rows are scored independently, and null text is treated as empty.
    """

    @arrow_udf("double")
    def score_udf(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(extract_features(texts)))

    return docs.withColumn("score", score_udf(sanitize_text()))


def extract_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in ``FEATURES`` order."""
    rows = [
        (*_word_features(text), *_character_features(text)) for text in values_of(texts)
    ]
    return np.array(rows, float).reshape(-1, len(FEATURES))


def _word_features(text: str) -> Iterator[float]:
    words = text.lower().split()
    n_words = max(len(words), 1)
    word_counts = Counter(words)
    lengths = np.fromiter(map(len, words or [""]), np.int32)
    yield math.log1p(len(words))
    yield lengths.mean()
    yield lengths.std()
    yield np.count_nonzero(lengths <= 3) / n_words
    yield sum(word_counts[word] for word in word_counts.keys() & STOP_WORDS) / n_words
    yield math.log1p(len(word_counts)) / math.log1p(n_words)
    yield max(word_counts.values(), default=0) / n_words
    yield sum(map(operator.eq, words, words[1:])) / n_words
    yield (
        max(len(words) - 2, 0) - len(set(zip(words, words[1:], words[2:])))
    ) / n_words

    lines = list(filter(None, map(str.strip, text.split("\n"))))
    n_lines = max(len(lines), 1)
    yield math.log1p(len(words) / n_lines)
    yield (len(lines) - len(set(lines))) / n_lines
    yield sum(line[-1] not in '.!?"”。' for line in lines) / n_lines


def _character_features(text: str) -> Iterator[float]:
    counts = np.bincount(np.frombuffer(text.encode("utf-32-le"), "<u4"))
    code_points = np.flatnonzero(counts)
    ratios = counts[code_points] / max(len(text), 1)
    yield -(ratios * np.log2(ratios)).sum()

    category_ratios = Counter()
    for code_point, ratio in zip(code_points.tolist(), ratios.tolist()):
        category_ratios[unicodedata.category(chr(code_point))] += ratio
    for prefix in _UNICODE_CATEGORIES.values():
        yield sum(
            ratio
            for category, ratio in category_ratios.items()
            if category.startswith(prefix)
        )
