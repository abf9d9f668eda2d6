"""Time-based holdout splits and evaluation metrics. Models are always evaluated on dates after their training data."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from marketlake.sources.scratch import cached

TEST_DAYS = 14


def latest_date(df: DataFrame) -> date:
    """Return the latest ``ingestion_date``, or today if there are no rows."""
    return df.agg(F.max("ingestion_date")).first()[0] or date.today()


def mark_test_period(
    df: DataFrame, end_date: date | None = None, days: int = TEST_DAYS
) -> DataFrame:
    """Add ``is_test``, true for the ``days`` dates ending on ``end_date``, by default the latest date in ``df``."""
    start_date = (end_date or latest_date(df)) - timedelta(days=days - 1)
    return df.withColumn("is_test", col("ingestion_date") >= start_date)


def evaluate_scores(
    scored: DataFrame, score_col: str, is_probability: bool = False
) -> dict[str, float | None]:
    """Compute binary classification metrics for ``score_col`` against ``label``.

    ROC AUC is None unless both classes are present. For probabilities, the result also includes the
    Brier score (mean squared error).
    """
    labeled = scored.filter("label IS NOT NULL").select(
        col(score_col).alias("score"), col("label").cast("double")
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    with cached(labeled):
        totals = labeled.selectExpr(
            "count(*)", "count_if(label = 1)", "avg(pow(score - label, 2))"
        )
        num_rows, num_anomalies, mse = totals.first()
        auc = evaluator.evaluate(labeled) if 0 < num_anomalies < num_rows else None
    return {
        "labeled": num_rows,
        "anomalies": num_anomalies,
        "roc_auc": auc,
        **({"brier": mse} if is_probability else {}),
    }
