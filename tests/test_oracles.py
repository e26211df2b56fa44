"""Jobs compared with their plain-SQL statements, run in DuckDB over the same tables."""

from __future__ import annotations

import math
from datetime import datetime

import duckdb
import pytest

from ledgerwatch.plans import graph_jobs, store_jobs

CASES = [
    (store_jobs.summary_stats, store_jobs.SUMMARY_STATS_SQL),
    (store_jobs.pattern_breakdown, store_jobs.PATTERN_BREAKDOWN_SQL),
    (store_jobs.volume_over_time, store_jobs.VOLUME_OVER_TIME_SQL),
    (store_jobs.alerts_over_time, store_jobs.ALERTS_OVER_TIME_SQL),
    (store_jobs.model_performance, store_jobs.MODEL_PERFORMANCE_SQL),
    (store_jobs.recent_alerts, store_jobs.RECENT_ALERTS_SQL),
    (store_jobs.last_scan, store_jobs.LAST_SCAN_SQL),
    (store_jobs.alert_bands, store_jobs.ALERT_BANDS_SQL),
    (store_jobs.graph_confirmed_alerts, store_jobs.GRAPH_CONFIRMED_ALERTS_SQL),
    (graph_jobs.graph_accounts, graph_jobs.GRAPH_ACCOUNTS_SQL),
    (graph_jobs.weighted_graph, graph_jobs.WEIGHTED_GRAPH_SQL),
    (graph_jobs.velocity_bursts_job, graph_jobs.VELOCITY_BURSTS_SQL),
]


def _norm(v):
    if isinstance(v, datetime):
        return v.timestamp()
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, list):
        return tuple(v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("tx_store", "alert_store", "sent_edges", "scan_runs"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    rel = con.sql(sql)
    expected = rel.fetchall()
    got = job(spark, data_dir)
    cols = rel.columns
    actual = [tuple(r[c] for c in cols) for r in got.collect()]
    assert _rows(actual) == _rows(expected)
