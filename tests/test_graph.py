"""Graph detectors on small hand-built graphs with known answers."""

from __future__ import annotations

import itertools
import math
from datetime import datetime, timezone

import pytest
from ledgerwatch.operators.graph.edges import unique_edges, weighted_graph
from ledgerwatch.operators.graph.pagerank import hub_accounts, pagerank
from ledgerwatch.sources.stores import EDGE_SCHEMA

T0 = datetime(2026, 2, 20, 12, 0, tzinfo=timezone.utc)


def edges_df(spark, rows):
    full = [(tid, s, d, float(a) if a is not None else None, ts, "transfer", fl, None, "synthetic")
            for tid, s, d, a, ts, fl in rows]
    return spark.createDataFrame(full, EDGE_SCHEMA)


def brute_cycles(edges, max_depth=5, min_amount=0.0):
    usable = [e for e in edges if e[3] is not None and not math.isnan(e[3]) and e[3] >= min_amount]
    found = []
    for k in range(2, max_depth + 1):
        for perm in itertools.permutations(usable, k):
            if all(perm[i][2] == perm[(i + 1) % k][1] for i in range(k)):
                found.append(tuple(e[0] for e in perm))
    return found


F4 = [("t1", "A", "B", 100, T0, False), ("t2", "B", "C", 100, T0, False), ("t3", "C", "A", 100, T0, False),
      ("t4", "B", "A", 50, T0, False), ("t5", "A", "B", 10, T0, False), ("t6", "C", "D", 5, T0, False)]


def two_groups(flag_first=False):
    rows, n = [], 0
    for g in ("A", "B"):
        members = [f"{g}{i}" for i in range(4)]
        for a, b in itertools.combinations(members, 2):
            n += 1
            rows.append((f"e{n:02d}", a, b, 1, T0, flag_first and g == "A"))
    rows.append(("e99", "A3", "B0", 1, T0, False))
    return rows


def test_pagerank_example(spark):
    rows = [("p1", "A", "B", 3, T0, False), ("p2", "A", "C", 1, T0, False), ("p3", "B", "C", 1, T0, False)]
    got = {r.account_id: r.pagerank_score for r in pagerank(edges_df(spark, rows)).collect()}
    assert got["A"] == pytest.approx(0.15)
    assert got["B"] == pytest.approx(0.245625)
    assert got["C"] == pytest.approx(0.39065625)
    hubs = hub_accounts(pagerank(edges_df(spark, rows))).collect()
    assert [h.account_id for h in hubs] == ["C", "B", "A"]


def test_duplicate_edges_collapse_flagged_if_any(spark):
    rows = [("d1", "A", "B", 5, T0, False), ("d1", "A", "B", 5, T0, True), ("d2", "B", "A", float("nan"), T0, None)]
    df = edges_df(spark, rows)
    assert {r.transaction_id: r.flagged for r in unique_edges(df).collect()} == {"d1": True, "d2": None}
    wg = {(r.src_id, r.dst_id): (r.weight, r.edge_count, r.node_count, r.pair_count)
          for r in weighted_graph(df).collect()}
    assert wg == {("A", "B"): (5.0, 1, 2, 2), ("B", "A"): (0.0, 1, 2, 2)}
