"""Jobs whose result plain SQL can state, compared with DuckDB over the same tables."""

from __future__ import annotations

import datetime

import pytest

from clusterlens.plans import cluster_jobs, landing_jobs, outlier_jobs, profile_jobs, traffic_jobs, verdict_jobs

from compare import rows_of

CASES = [
    (profile_jobs.label_counts, profile_jobs.LABEL_COUNTS_SQL),
    (profile_jobs.top_labels, profile_jobs.TOP_LABELS_SQL),
    (profile_jobs.sample_label_comparison, profile_jobs.SAMPLE_LABEL_COMPARISON_SQL),
    (profile_jobs.archive_counts, profile_jobs.ARCHIVE_COUNTS_SQL),
    (profile_jobs.category_index, profile_jobs.CATEGORY_INDEX_SQL),
    (profile_jobs.column_summary, profile_jobs.COLUMN_SUMMARY_SQL),
    (profile_jobs.text_column_summary, profile_jobs.TEXT_COLUMN_SUMMARY_SQL),
    (verdict_jobs.sensor_review_load, verdict_jobs.SENSOR_REVIEW_LOAD_SQL),
    (landing_jobs.landing_quarantine_by_sensor, landing_jobs.LANDING_QUARANTINE_BY_SENSOR_SQL),
    (verdict_jobs.latest_verdicts, verdict_jobs.LATEST_VERDICTS_SQL),
    (verdict_jobs.orphan_verdicts, verdict_jobs.ORPHAN_VERDICTS_SQL),
    (verdict_jobs.verdict_merge, verdict_jobs.VERDICT_MERGE_SQL),
    (cluster_jobs.features_raw, cluster_jobs.FEATURES_RAW_SQL),
    (cluster_jobs.features_scaled, cluster_jobs.FEATURES_SCALED_SQL),
    (cluster_jobs.features_mixed, cluster_jobs.FEATURES_MIXED_SQL),
    (cluster_jobs.encode_categories, cluster_jobs.ENCODE_CATEGORIES_SQL),
    (cluster_jobs.scaler_fit, cluster_jobs.SCALER_FIT_SQL),
    (landing_jobs.landing_quarantine, landing_jobs.LANDING_QUARANTINE_SQL),
    (landing_jobs.landing_manifest_check, landing_jobs.LANDING_MANIFEST_CHECK_SQL),
    (traffic_jobs.traffic_features, traffic_jobs.TRAFFIC_FEATURES_SQL),
    (outlier_jobs.incoming_unseen_categories, outlier_jobs.INCOMING_UNSEEN_CATEGORIES_SQL),
]


def _utc(rows):
    out = []
    for r in rows:
        out.append(tuple(v.astimezone(datetime.timezone.utc).replace(tzinfo=None) if isinstance(v, datetime.datetime) and v.tzinfo else v for v in r))
    return out


_CONNECTIONS: dict = {}


def _duck(folder: str):
    import os

    import duckdb

    if folder not in _CONNECTIONS:
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for name in os.listdir(folder):
            if name.endswith(".parquet"):
                con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}')")
        _CONNECTIONS[folder] = con
    return _CONNECTIONS[folder]


# sf0.001 is the smallest scale; odd holds nulls, NaN, repeated rows and repeated keys.
@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, dataset, job, sql):
    import os

    folder = os.path.join(data_root, dataset)
    got = job(spark, folder).collect()
    expected = _duck(folder).execute(sql).fetchall()
    assert rows_of(_utc([tuple(r) for r in got])) == rows_of(_utc(expected))
