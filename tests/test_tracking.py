"""The tracker: confirmation delay, lasting ids through short gaps, new ids after long
ones, the assignment solver, and the Spark job over scripted detections.

All boxes here are made up for the test.
"""

import itertools

import numpy as np
import pytest

from roadrisk.operators.tracking import Tracker, hungarian, iou, link_tracks, video_pieces
from roadrisk.sources.schemas import DETECTIONS, FRAMES

BOX = np.array([[100.0, 100.0, 150.0, 140.0]])
NONE = np.zeros((0, 4))


def run(frames):
    tr, rows = Tracker(), []
    for f, boxes in enumerate(frames, start=1):
        rows += [(f, t.track_id) for t in tr.step(boxes, [None] * len(boxes))]
    return rows


def test_hungarian_is_optimal():
    rng = np.random.default_rng(3)
    for n, m in [(3, 3), (4, 6), (6, 4), (1, 5)]:
        c = rng.random((n, m))
        got = sum(c[i, j] for i, j in hungarian(c))
        if n <= m:
            best = min(sum(c[i, p[i]] for i in range(n)) for p in itertools.permutations(range(m), n))
        else:
            best = min(sum(c[p[j], j] for j in range(m)) for p in itertools.permutations(range(n), m))
        assert got == pytest.approx(best)


def test_iou():
    a = np.array([[0.0, 0.0, 10.0, 10.0]])
    b = np.array([[5.0, 0.0, 15.0, 10.0], [20.0, 20.0, 30.0, 30.0]])
    assert iou(a, b).tolist() == [[pytest.approx(1 / 3), 0.0]]


def test_confirmed_after_three_hits():
    rows = run([BOX] * 6)
    assert rows[0] == (3, 1) and {i for _, i in rows} == {1}


def test_short_gap_keeps_id_with_predicted_rows():
    rows = run([BOX if not 10 <= f < 15 else NONE for f in range(1, 30)])
    assert {i for _, i in rows} == {1}
    assert [f for f, _ in rows] == list(range(3, 30))


def test_long_gap_gives_new_id():
    rows = run([BOX if not 10 <= f < 50 else NONE for f in range(1, 80)])
    assert {i for _, i in rows} == {1, 2}
    assert min(f for f, i in rows if i == 2) == 52
    assert max(f for f, i in rows if i == 1) == 9 + 30


def test_two_vehicles_keep_their_ids():
    frames = []
    for f in range(20):
        a = [100.0 + 4 * f, 100.0, 150.0 + 4 * f, 140.0]
        b = [600.0 - 4 * f, 300.0, 650.0 - 4 * f, 340.0]
        frames.append(np.array([a, b] if f % 2 else [b, a]))
    rows = run(frames)
    per_frame = {}
    for f, i in rows:
        per_frame.setdefault(f, set()).add(i)
    assert all(v == {1, 2} for v in per_frame.values())


def test_spark_job_steps_through_empty_and_missing_frames(spark):
    dets = []
    for video in ["v1", "v2"]:
        for f in range(1, 13):
            if f in (6, 7):
                continue  # frames with no box
            dets.append(("cam", video, f, f / 10.0, 10.0 + f, 20.0, 60.0 + f, 60.0, 2, 0.9, None))
    frames = [("cam", v, f, 10.0, b"x") for v in ["v1", "v2"] for f in range(1, 13) if f != 9]
    out = link_tracks(spark.createDataFrame(dets, DETECTIONS), spark.createDataFrame(frames, FRAMES))
    rows = out.collect()
    for video in ["v1", "v2"]:
        got = sorted((r.frame_idx, r.track_id) for r in rows if r.video_path == video)
        assert got == [(f, 1) for f in range(3, 13)]
        assert all(r.time_sec == pytest.approx(r.frame_idx / 10.0) for r in rows)


def test_pieces_of_a_video_are_tracked_like_the_whole(spark):
    rng = np.random.default_rng(5)
    dets, frames, f = [], {}, 1
    for gap in [1] * 40 + [31] + [1] * 20 + [32] + [1] * 25 + [33, 90] + [1] * 30:
        f += gap
        frames[f] = np.array([[x, y, x + 60, y + 40] for x, y in
                              [(100 + f, 50), (700 - f, 300)] + rng.uniform(0, 900, (2, 2)).tolist()], dtype=float)
        dets += [("cam", "v", f, f / 10.0, *map(float, b), 2, 0.9, None) for b in frames[f]]
    whole, tracker = {}, Tracker()
    for g in range(1, f + 51):
        # the order in which the job passes the boxes of a frame
        boxes = np.array(sorted(frames.get(g, NONE).tolist())).reshape(-1, 4)
        for t in tracker.step(boxes, [None] * len(boxes)):
            whole.setdefault(t.track_id, []).append((g, round((t.box[0] + t.box[2]) / 2, 6)))
    marks = spark.createDataFrame([("cam", "v", f + 50, 10.0, b"x")], FRAMES)
    boxes = spark.createDataFrame(dets, DETECTIONS)
    assert video_pieces(boxes).select("piece").distinct().count() == 4
    cut = {}
    for r in link_tracks(boxes, marks).collect():
        cut.setdefault(r.track_id, []).append((r.frame_idx, round(r.x_center, 6)))
    assert sorted(sorted(t) for t in cut.values()) == sorted(whole.values())


def test_appearance_decides_before_overlap():
    left, right = [100.0, 100.0, 150.0, 140.0], [400.0, 100.0, 450.0, 140.0]
    red, blue = np.array([1.0, 0.0]), np.array([0.0, 1.0])

    def ids_after_swap(looks):
        tracker = Tracker()
        for _ in range(40):
            before = tracker.step(np.array([left, right]), looks)
        after = tracker.step(np.array([right, left]), looks)
        return [t.track_id for t in sorted(before, key=lambda t: t.box[0])], \
            [t.track_id for t in sorted(after, key=lambda t: t.box[0])]

    before, after = ids_after_swap([red, blue])
    assert after == before[::-1]
    before, after = ids_after_swap([None, None])
    assert after == before


def test_stated_frame_rate_sets_the_clock(spark):
    # 11 / (11 / 30) is not 30
    dets = [("cam", "v", f, f / 30, 10.0, 20.0, 60.0, 60.0, 2, 0.9, None) for f in range(1, 12)]
    frames = spark.createDataFrame([("cam", "v", f, 30.0, b"x") for f in range(1, 12)], FRAMES)
    rows = link_tracks(spark.createDataFrame(dets, DETECTIONS), frames).collect()
    assert len(rows) == 9 and all(r.time_sec == r.frame_idx / 30.0 for r in rows)
