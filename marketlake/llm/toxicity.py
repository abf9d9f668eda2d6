"""Toxicity severity scoring with cumulative-link ordinal regression on binary bag-of-words features.

Weights are non-negative, so neither document length nor benign padding can dilute a toxic word. Spark runs feature
selection on a bounded sample of labelled documents, and the regression is fitted on the selected words. The model
scores full texts as a native column expression, without a Python UDF or a shuffle.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    array_position,
    broadcast,
    coalesce,
    col,
    count_if,
    exp,
    explode,
    lit,
    log,
    regexp_extract_all,
    transform,
    when,
    xxhash64,
)

from marketlake.llm.frames import collection_literal, unused_column_names
from marketlake.llm.ordinal import fit_cumulative_link
from marketlake.sources import files
from marketlake.sources.scratch import materialize


@dataclass(frozen=True)
class SeverityModel:
    """Fitted word weights, the grades in ascending order, and the thresholds between consecutive grades."""

    weights: dict[str, float]
    grades: list[int]
    thresholds: list[float]

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_text(spark, path, json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SeverityModel:
        if (text := files.read_text(spark, path)) is None:
            raise FileNotFoundError(path)
        return cls(**json.loads(text))


def fit_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    grade_col: str = "grade",
    *,
    escalate_at: int | None = None,
    max_examples: int = 40_000,
    max_words: int = 4096,
    penalty: float = 0.1,
    seed: int = 0,
) -> SeverityModel:
    """Fit a model on ``labels``, which map ``doc_id`` to an integer grade: 0 is non-toxic, higher is more severe.

    For binary labels, ``escalate_at`` derives an extra grade: after an initial fit, flagged documents with at
    least that many distinct predictive words move up one grade, and the model is refitted.

    Samples at most ``max_examples`` labelled documents and selects at most ``max_words`` words. Null labels and
    labels without a matching document are ignored, and a document with several labels takes the highest grade.
    With fewer than two distinct grades, the returned model scores every text as non-toxic.
    """
    doc_grades = (
        labels.groupBy("doc_id")
        .agg(F.max(col(grade_col).cast("int")).alias("grade"))
        .filter(col("grade") >= 0)
    )
    doc_grades = doc_grades.join(docs.select("doc_id"), "doc_id", "left_semi")
    sample = doc_grades.orderBy(xxhash64(lit(seed), "doc_id")).limit(max_examples)
    examples = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    # Deduplicate the examples, or every word of a repeated text would look predictive.
    examples = materialize(
        examples.select("grade", array_distinct(_words()).alias("words")).distinct()
    )
    words = _select_predictive_words(examples, max_words)
    if not words:
        return SeverityModel({}, [0], [])

    postings, grades, counts = _build_design_matrix(examples, words)
    weights, thresholds = fit_cumulative_link(
        postings, np.unique(grades, return_inverse=True)[1], counts, penalty
    )
    if escalate_at and weights.any():
        words, postings = zip(
            *((words[i], postings[i]) for i in np.flatnonzero(weights))
        )
        grades = grades + (
            (grades > 0)
            & (
                np.bincount(np.concatenate(postings), minlength=len(grades))
                >= escalate_at
            )
        )
        weights, thresholds = fit_cumulative_link(
            postings, np.unique(grades, return_inverse=True)[1], counts, penalty
        )
    word_weights = {
        word: weight for word, weight in zip(words, weights.tolist()) if weight
    }
    return SeverityModel(word_weights, np.unique(grades).tolist(), thresholds.tolist())


def with_severity(
    docs: DataFrame, model: SeverityModel, reject_above: float = 0.5
) -> DataFrame:
    """Add ``severity`` (expected grade), ``p_toxic`` (probability of a grade above the lowest) and ``toxic``.

    A document is toxic if ``p_toxic`` exceeds ``reject_above``. Rows are scored independently and none are dropped.
    Null and empty texts score the same as texts with no predictive words.
    """
    (score_col,) = unused_column_names(docs, "score")
    weights = collection_literal(model.weights, "map<string,double>")
    matched_words = array_distinct(
        F.filter(_words(), lambda word: word.isin(*model.weights))
    )
    score = aggregate(matched_words, lit(0.0), lambda acc, word: acc + weights[word])

    exceedance_probs = [
        1 / (1 + exp(threshold - col(score_col))) for threshold in model.thresholds
    ]
    increments = (
        p * (higher - lower)
        for p, lower, higher in zip(exceedance_probs, model.grades, model.grades[1:])
    )
    p_toxic = exceedance_probs[0] if exceedance_probs else lit(0.0)
    results = {
        "severity": sum(increments, lit(float(model.grades[0]))),
        "p_toxic": p_toxic,
    }
    return (
        docs.withColumn(score_col, score)
        .withColumns({**results, "toxic": p_toxic > reject_above})
        .drop(score_col)
    )


def _words() -> Column:
    """Tokenize ``text`` into lowercase runs of letters and digits."""
    return regexp_extract_all(
        F.lower(coalesce("text", lit(""))), lit(r"[\p{L}\p{N}]+"), 0
    )


def _select_predictive_words(examples: DataFrame, max_words: int) -> list[str]:
    """Return words significantly associated with higher grades, corrected for multiple testing, strongest first."""
    grade_counts = dict(examples.groupBy("grade").count().collect())
    if len(grade_counts) < 2:
        return []
    base_rate = 1 - grade_counts[min(grade_counts)] / sum(grade_counts.values())
    word_counts = examples.select("grade", explode("words").alias("word")).groupBy(
        "word"
    )
    word_counts = word_counts.agg(
        F.count("*").alias("seen"),
        count_if(col("grade") > min(grade_counts)).alias("raised"),
    )
    word_counts = materialize(
        word_counts.filter(col("raised") > col("seen") * base_rate)
    )

    def llr_term(count: Column, rate: float) -> Column:
        return when(count > 0, count * log(count / (col("seen") * rate))).otherwise(0.0)

    log_likelihood_ratio = llr_term(col("raised"), base_rate) + llr_term(
        col("seen") - col("raised"), 1 - base_rate
    )
    significant = word_counts.filter(
        log_likelihood_ratio > math.log(max(word_counts.count(), 1))
    )
    return [
        row["word"]
        for row in significant.orderBy(log_likelihood_ratio.desc(), "word")
        .limit(max_words)
        .collect()
    ]


def _build_design_matrix(
    examples: DataFrame, words: list[str]
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Group examples by grade and matched ``words``. Return each word's row indices and each row's grade and count."""
    vocabulary = collection_literal(words, "array<string>")
    word_ids = transform(
        array_intersect(vocabulary, "words"),
        lambda word: array_position(vocabulary, word) - 1,
    )
    patterns = examples.groupBy(
        "grade", word_ids.cast("array<int>").alias("numbers")
    ).count()
    patterns = (
        patterns.withColumn("order", xxhash64("grade", "numbers"))
        .toArrow()
        .sort_by("order")
    )

    id_lists = patterns["numbers"].combine_chunks()
    flat_ids = id_lists.flatten().to_numpy()
    row_indices = np.repeat(
        np.arange(len(id_lists)), id_lists.value_lengths().to_numpy()
    )[np.argsort(flat_ids, kind="stable")]
    postings = np.split(
        row_indices, np.cumsum(np.bincount(flat_ids, minlength=len(words)))[:-1]
    )
    return (
        postings,
        patterns["grade"].to_numpy(),
        patterns["count"].to_numpy().astype(float),
    )
