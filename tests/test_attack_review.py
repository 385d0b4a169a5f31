"""Attack episodes and the reasons for flags, against direct computations over the same rows."""

from __future__ import annotations

import datetime
import random

import numpy as np
import pytest

from clusterlens.operators.episodes import find_episodes
from clusterlens.operators.features import fit_features
from clusterlens.operators.kmeans import KMeansModel
from clusterlens.plans.detector import Detector, explain_flags


def test_episodes_equal_a_walk_over_sorted_records(spark):
    rng = random.Random(5)
    start = datetime.datetime(2026, 3, 1, 23, 0)
    # Pauses of exactly half an hour, a second more, and repeated times are all there.
    rows = []
    for host in "ab":
        at = start
        for _ in range(300):
            at += datetime.timedelta(seconds=rng.choice([0, 1, 600, 1799, 1800, 1801, 9000]))
            rows.append((rng.choice(["x", "y"]), host, at, f"s{rng.randrange(4)}", rng.choice([None, None, True])))
    want = []
    for key in {r[:2] for r in rows}:
        run = []
        for r in [*sorted((r for r in rows if r[:2] == key), key=lambda r: r[2]), None]:
            if run and (r is None or (r[2] - run[-1][2]).total_seconds() > 1800):
                hits = [x[2] for x in run if x[4]]
                want.append((*key, run[0][2], run[-1][2], len(run), len({x[3] for x in run}), len(hits), min(hits, default=None)))
                run = []
            run.append(r)
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "label string, dst_host string, start_ts timestamp, src_host string, flagged boolean")
    got = [tuple(r) for r in find_episodes(frame, ["label", "dst_host"]).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr) and len(want) > 20


def test_reasons_name_the_farthest_features(spark):
    rows = [(1, 2.0, 10.0, "tcp"), (2, 4.0, 10.0, "udp"), (3, 6.0, 40.0, "tcp"), (4, 8.0, 60.0, "tcp")]
    train = spark.createDataFrame([(*r, 0) for r in rows], "conn_id long, x double, y double, protocol_type string, cluster int")
    features = fit_features(train, ["x", "y"], ["protocol_type"])
    deviation = np.array(features.stddev)
    centre = np.array([5.0, 30.0, 0.75, 0.25]) / deviation
    det = Detector(features, KMeansModel(2, np.array([centre, centre + 1e6]), 1, True), threshold=3.0)
    new = spark.createDataFrame([(7, 5.0, 230.0, "udp"), (8, 5.0, 30.0, "tcp")], "conn_id long, x double, y double, protocol_type string")
    got = explain_flags(det, new, train).orderBy("rank").collect()
    squares = (np.array([5.0, 230.0, 0.0, 1.0]) / deviation - centre) ** 2
    assert [(r["conn_id"], r["rank"], r["feature"]) for r in got] == [(7, 1, "y"), (7, 2, "protocol_type=tcp"), (7, 3, "protocol_type=udp")]
    assert [r["share"] for r in got] == pytest.approx([squares[i] / squares.sum() for i in (1, 2, 3)], abs=1e-9)
    assert [(r["value"], r["typical"]) for r in got] == [(230.0, 30.0), (0.0, 0.75), (1.0, 0.25)]
