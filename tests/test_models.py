"""Tests that models perform at least on par with simple baselines on held-out days."""

import math
import shutil

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, col, lit

from marketlake.models import peers, retraining
from marketlake.models.classifier import AnomalyClassifier
from marketlake.models.detector import SurgeDetector
from marketlake.models.distance import INPUTS, DistanceModel
from marketlake.models.evaluation import mark_test_period
from marketlake.models.forecast import VolumeForecast, daily_examples
from marketlake.models.registry import ModelRegistry
from marketlake.models.signals import SIGNALS
from marketlake.operators.cleaning import clean_snapshots
from marketlake.plans.scoring import build_model_inputs
from marketlake.queries import gold, models
from marketlake.queries.inputs import read_market_history
from marketlake.sources.dataset import Dataset
from marketlake.sources.schemas import LABEL_SCHEMA
from tests.support import (
    about,
    assert_same_rows,
    at,
    day,
    create_df,
    quote,
    snapshots,
    collect_sorted_tuples,
)

KEY_COLUMNS = ["coin_id", "ingested_at"]


@pytest.fixture(scope="module")
def data_dir(test_data):
    return str(test_data / "sf0.01")


@pytest.fixture(scope="module")
def classified(spark, data_dir):
    """Return every snapshot with its label, predicted probability and spike ratio."""
    ratios_df = gold.feature_volume_spike(spark, data_dir).fillna(
        {"vol_spike_ratio": 1.0}
    )
    return to_pandas(models.anomaly_classifier(spark, data_dir)).merge(
        to_pandas(ratios_df), on=KEY_COLUMNS, validate="1:1"
    )


def to_pandas(df):
    return df.toArrow().to_pandas()


def labeled(pdf, is_test):
    return pdf[(pdf.is_test == is_test) & pdf.label.notna()].astype({"label": bool})


def area_under_roc(pdf, score_column):
    differences = (
        pdf[pdf.label][score_column].to_numpy()[:, None]
        - pdf[~pdf.label][score_column].to_numpy()
    )
    return (np.sign(differences).mean() + 1) / 2


def test_classifier_meets_spike_ratio_and_base_rate_baselines(classified):
    holdout_pdf = labeled(classified, is_test=True)
    base_rate = labeled(classified, is_test=False).label.mean()
    assert classified.probability.between(0, 1).all()
    assert (
        area_under_roc(holdout_pdf, "probability")
        >= area_under_roc(holdout_pdf, "vol_spike_ratio") - 0.03
    )
    assert ((holdout_pdf.probability - holdout_pdf.label) ** 2).mean() < (
        (base_rate - holdout_pdf.label) ** 2
    ).mean()


def test_detector_meets_spike_ratio_baseline_and_flags_top_one_percent(
    spark, data_dir, classified
):
    scored_pdf = to_pandas(models.anomaly_detector(spark, data_dir)).merge(
        classified, on=[*KEY_COLUMNS, "is_test"]
    )
    holdout_pdf = labeled(scored_pdf, is_test=True)
    assert len(scored_pdf) == len(classified)
    assert (
        area_under_roc(holdout_pdf, "score")
        >= area_under_roc(holdout_pdf, "vol_spike_ratio") - 0.05
    )

    flags = scored_pdf.sort_values(
        ["score", *KEY_COLUMNS], ascending=[False, True, True]
    ).is_flagged
    assert flags.tolist() == [
        rank < math.ceil(len(scored_pdf) / 100) for rank in range(len(scored_pdf))
    ]


def test_forecast_meets_previous_day_baseline(spark, data_dir):
    forecast_pdf = to_pandas(models.expected_volume_forecast(spark, data_dir))
    error = np.log(forecast_pdf.predicted_volume / forecast_pdf.actual_volume).abs()
    naive_error = np.log(
        forecast_pdf.previous_volume / forecast_pdf.actual_volume
    ).abs()
    assert len(forecast_pdf) >= 200
    assert error.mean() <= naive_error.mean()


def test_forecast_has_no_same_day_leakage():
    model = VolumeForecast(
        0.1, dict.fromkeys(["closing", "lowest", "usual", "weekend"], 0.3)
    )

    def predict_volumes(last_volume):
        quotes = [
            quote("bitcoin", at(days=offset), volume=volume)
            for offset, volume in enumerate([4, 9, last_volume])
        ]
        return collect_sorted_tuples(
            model.predict(daily_examples(snapshots(*quotes))),
            "ingestion_date",
            "predicted_volume",
        )

    assert predict_volumes(1.0) == predict_volumes(1e9)


def test_forecast_learns_100x_increase_from_few_examples():
    quotes = [
        quote("seesaw", at(days=offset), volume=100.0 ** (offset % 2))
        for offset in range(30)
    ]
    examples_df = daily_examples(snapshots(*quotes))
    # The "usual" volume feature only reflects the pattern once its window covers two full weeks.
    increases_df = examples_df.where(
        (col("previous_volume") == 1) & (col("ingestion_date") > day(14))
    )
    assert (
        collect_sorted_tuples(
            VolumeForecast.fit(examples_df).predict(increases_df), "predicted_volume"
        )[0][0]
        > 50
    )
    single_example_model = VolumeForecast.fit(
        examples_df.where(col("ingestion_date") == day(1))
    )
    assert single_example_model.intercept == pytest.approx(math.log(100))


def test_volume_surge_preserves_large_value_order_and_treats_non_finite_as_missing():
    df = create_df(
        "vol_spike_ratio double", zip([1e13, 1e300, math.inf, math.nan, None])
    )
    surges = collect_sorted_tuples(
        df.selectExpr(f"{SIGNALS['volume_surge']} AS surge"), "surge"
    )
    assert surges == about([(0.0,)] * 3 + [(math.log(1e13),), (math.log(1e300),)])


@pytest.mark.parametrize(
    ("query", "kind", "output"),
    [
        (models.anomaly_detector, SurgeDetector, "score"),
        (models.anomaly_classifier, AnomalyClassifier, "probability"),
    ],
)
def test_saved_anomaly_model_reproduces_finite_outputs_on_dirty_data(
    spark, dirty_dir, lake, query, kind, output
):
    scored_df = query(spark, dirty_dir, lake).select(*KEY_COLUMNS, output)
    registry = ModelRegistry(lake)
    values = to_pandas(scored_df)[output]
    assert len(values) and np.isfinite(values).all() and (values >= 0).all()
    rescored_df = registry.load(kind).score(
        build_model_inputs(read_market_history(spark, dirty_dir))
    )
    assert_same_rows(rescored_df.select(scored_df.columns), scored_df)
    assert 0 < registry.quality(kind)["roc_auc"] < 1


def test_saved_forecast_reproduces_finite_outputs_on_dirty_data(spark, dirty_dir, lake):
    forecast_df = models.expected_volume_forecast(spark, dirty_dir, lake)
    registry = ModelRegistry(lake)
    forecast_pdf = to_pandas(forecast_df)
    errors = np.log(forecast_pdf.predicted_volume / forecast_pdf.actual_volume).abs()
    assert len(forecast_pdf) and np.isfinite(errors).all()
    assert registry.quality(VolumeForecast)["predicted_error"] == pytest.approx(
        errors.mean()
    )
    examples_df = mark_test_period(
        daily_examples(clean_snapshots(read_market_history(spark, dirty_dir)))
    ).where("is_test")
    assert_same_rows(
        registry.load(VolumeForecast).predict(examples_df).select(forecast_df.columns),
        forecast_df,
    )


def test_holdout_labels_do_not_leak_into_classifier(spark, dirty_dir, tmp_path):
    flipped_label = col("is_anomaly") != (col("ingested_at") >= day(26).isoformat())
    labels_df = (
        Dataset(spark, dirty_dir).labels().withColumn("is_anomaly", flipped_label)
    )
    labels_df.write.parquet(f"{tmp_path}/anomaly_labels.parquet")
    shutil.copy(f"{dirty_dir}/market_raw.parquet", tmp_path)
    original_df, flipped_df = (
        models.anomaly_classifier(spark, str(folder))
        for folder in (dirty_dir, tmp_path)
    )
    assert collect_sorted_tuples(
        original_df, *KEY_COLUMNS, "label"
    ) != collect_sorted_tuples(flipped_df, *KEY_COLUMNS, "label")
    assert_same_rows(original_df.drop("label"), flipped_df.drop("label"))


def test_classifier_predicts_smoothed_base_rate_for_single_class_labels():
    df = create_df(
        "label boolean, vol_spike_ratio double",
        [(False, 1.0), (False, None), (None, 9.0)],
    )
    scored_df = AnomalyClassifier.fit(df, ["volume_surge"]).score(df)
    assert (
        collect_sorted_tuples(scored_df, "probability") == [(pytest.approx(0.25),)] * 3
    )


def test_mean_training_distance_is_three_unless_inputs_are_collinear():
    df = create_df(
        ", ".join(f"{name} double" for name in INPUTS),
        np.random.default_rng(0).lognormal(size=(50, 3)),
    )
    assert DistanceModel.fit(df).score(df).agg(avg("score")).first()[
        0
    ] == pytest.approx(3)

    collinear_df, constant_df = (
        df.withColumn("rsi_14", value)
        for value in (col("price_velocity") * 3, lit(100.0))
    )
    for train_df in (collinear_df, constant_df, df.where("false")):
        assert set(
            collect_sorted_tuples(
                DistanceModel.fit(train_df).score(df), "score", "is_flagged"
            )
        ) == {(None, False)}


def test_peer_clusters_are_deterministic_and_tighter_than_quartile_splits(
    spark, data_dir
):
    clustered_df = models.coin_peer_clusters(spark, data_dir)
    coins_pdf = to_pandas(clustered_df)
    measures = coins_pdf[list(peers.MEASURES)]
    standardized = (measures - measures.mean()) / measures.std(ddof=0)

    def compute_inertia(groups):
        return (
            ((standardized - standardized.groupby(groups).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    assert set(coins_pdf.cluster_no) == {0, 1, 2, 3}
    for measure in peers.MEASURES:
        quartiles = pd.Series(
            np.arange(len(coins_pdf)) * 4 // len(coins_pdf),
            coins_pdf.sort_values([measure, "coin_id"]).index,
        )
        assert compute_inertia(coins_pdf.cluster_no) <= compute_inertia(quartiles)
    reclustered_df = peers.peer_clusters(clustered_df.drop("cluster_no").repartition(3))
    assert collect_sorted_tuples(
        reclustered_df, "coin_id", "cluster_no"
    ) == collect_sorted_tuples(clustered_df, "coin_id", "cluster_no")


@pytest.mark.parametrize(
    "sizes", [[1.0] * 20 + [2.0, 3.0, 50.0], [0.1] * 7 + [0.3] * 3, []]
)
def test_up_to_four_distinct_points_get_one_cluster_each(sizes):
    schema = "coin_id string, log_cap double, log_volume double, mean_abs_change double"
    clustered_df = peers.peer_clusters(
        create_df(
            schema, [(str(coin), size, 1.0, 1.0) for coin, size in enumerate(sizes)]
        )
    )
    assert len(set(collect_sorted_tuples(clustered_df, "cluster_no"))) == len(
        set(sizes)
    )


def test_registry_serves_only_promoted_models_and_supports_rollback(lake):
    registry = ModelRegistry(lake)
    old_model = VolumeForecast(1.0, {})
    new_model = VolumeForecast(2.0, {"usual": 0.5})
    old_version = registry.save(old_model, {"error": 0.3})
    with pytest.raises(LookupError, match="in service"):
        registry.load(VolumeForecast)
    registry.release(new_model)
    assert registry.load(VolumeForecast) == new_model
    registry.promote(VolumeForecast, old_version)
    assert (registry.load(VolumeForecast), registry.quality(VolumeForecast)) == (
        old_model,
        {"error": 0.3},
    )


def test_retraining_promotes_only_better_models(lake):
    polls = [(at(hours=hour), hour % 5 == 0) for hour in range(24 * 21)]
    features_df = create_df(
        "coin_id string, ingested_at timestamp, ingestion_date date, vol_spike_ratio double, rsi_14 double",
        [
            (
                "bitcoin",
                polled_at,
                polled_at.date(),
                6.0 if is_anomaly else 1.0,
                polled_at.hour,
            )
            for polled_at, is_anomaly in polls
        ],
    )
    label_rows = [
        (0, "bitcoin", polled_at.isoformat(), is_anomaly, polled_at)
        for polled_at, is_anomaly in polls
    ]
    labels_df = create_df(LABEL_SCHEMA, label_rows)
    weak_candidates = {"useless": ["rsi_extremity"]}

    retraining.retrain(
        lake,
        features_df,
        labels_df,
        day(13),
        {**weak_candidates, "telling": ["volume_surge"]},
    )
    for _ in range(2):
        retraining.retrain(lake, features_df, labels_df, day(20), weak_candidates)

    assert collect_sorted_tuples(
        lake.model_runs.read(), "run_date", "candidate", "labeled", "is_serving"
    ) == [
        (day(13), "telling", 168, True),
        (day(13), "useless", 168, False),
        (day(20), "incumbent", 168, True),
        (day(20), "useless", 168, False),
    ]
    assert list(ModelRegistry(lake).load(AnomalyClassifier).weights) == ["volume_surge"]


def test_each_weekly_run_has_exactly_one_serving_model(spark, dirty_dir):
    runs_pdf = to_pandas(models.anomaly_model_retraining(spark, dirty_dir))
    assert runs_pdf.groupby("run_date").is_serving.sum().tolist() == [1, 1, 1]
