"""DuckDB SQL equivalents of the queries in :mod:`marketlake.queries.models` that have exact results."""

from marketlake.queries.inputs_sql import SNAPSHOTS_WITH_FEATURES

_WITH_TEST_FLAG = f"(SELECT *, ingestion_date >= max(ingestion_date) OVER () - 13 AS is_test FROM {SNAPSHOTS_WITH_FEATURES})"


def distance_scores(relation: str) -> str:
    """Return a subquery that adds ``score`` and ``is_flagged``. The covariance matrix is inverted using cofactors."""
    return f"""(
        WITH model AS (
            SELECT avg(x) AS mx, avg(y) AS my, avg(z) AS mz, var_pop(x) AS xx, var_pop(y) AS yy, var_pop(z) AS zz,
                covar_pop(x, y) AS xy, covar_pop(x, z) AS xz, covar_pop(y, z) AS yz
            FROM (SELECT vol_spike_ratio AS x, price_velocity AS y, rsi_14 AS z FROM {_WITH_TEST_FLAG} WHERE NOT is_test)
            WHERE x + y + z IS NOT NULL),
        centred AS (
            SELECT *, vol_spike_ratio - mx AS x, price_velocity - my AS y, rsi_14 - mz AS z,
                xx * (yy * zz - yz * yz) - xy * (xy * zz - yz * xz) + xz * (xy * yz - yy * xz) AS determinant
            FROM {relation}, model)
        SELECT *,
            CASE WHEN determinant > 1e-12 * xx * yy * zz THEN (
                x * x * (yy * zz - yz * yz) + y * y * (xx * zz - xz * xz) + z * z * (xx * yy - xy * xy)
                + 2 * (x * y * (xz * yz - xy * zz) + x * z * (xy * yz - xz * yy) + y * z * (xy * xz - xx * yz))
            ) / determinant END AS score,
            coalesce(score > 16.27, false) AS is_flagged
        FROM centred)"""


ANOMALY_DISTANCE_SCORES = f"SELECT coin_id, ingested_at, is_test, score, is_flagged FROM {distance_scores(_WITH_TEST_FLAG)}"
