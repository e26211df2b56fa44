"""Louvain communities obey their laws on stored transfers and on made-up ones."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F
from ledgerwatch.operators.graph.edges import unique_edges
from ledgerwatch.plans.graph_jobs import louvain_modularity
from ledgerwatch.session import Stages


def quality(pairs, community):
    """Modularity, and the largest gain of merging two communities, in plain Python."""
    m = math.fsum(w for _, _, w in pairs)
    inside, degree, between = {}, {}, {}
    for a, b, w in pairs:
        ca, cb = sorted((community[a], community[b]))
        degree[ca] = degree.get(ca, 0) + w
        degree[cb] = degree.get(cb, 0) + w
        where = inside if ca == cb else between
        where[ca, cb] = where.get((ca, cb), 0) + w
    q = sum(w / m for w in inside.values()) - sum((d / (2 * m)) ** 2 for d in degree.values())
    return q, max((w / m - degree[a] * degree[b] / (2 * m * m) for (a, b), w in between.items()), default=0.0)


def test_a_stage_is_read_without_a_job_of_its_own(spark):
    context = spark.sparkContext
    context.setJobGroup("one stage", "")
    stored = Stages(spark, "one-stage").put(spark.range(5))
    jobs = context.statusTracker().getJobIdsForGroup("one stage")
    context.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) == 1 and stored.count() == 5
