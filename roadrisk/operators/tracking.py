"""Linking detections into vehicle tracks with lasting ids, per video.

The method follows SORT (Bewley et al., 2016) and DeepSORT (Wojke et al., 2017): a
constant-velocity Kalman filter predicts every track into the next frame, predicted and
detected boxes are matched with the Hungarian method (on appearance first when boxes carry
an appearance vector, then on overlap), matched tracks are corrected, unmatched detections
start tentative tracks, a track is confirmed after ``n_init`` consecutive hits and dropped
after ``max_age`` frames without one. Every confirmed track is written for every frame it
is alive, including frames where it was only predicted.

Once more than ``max_age`` frames in a row have no box, every track has ended. Videos are cut
there into pieces, which are tracked apart with the same result. One pass over rows sorted by
piece and frame runs one tracker per piece and holds only its live tracks in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadrisk import SERIES
from roadrisk.sources.schemas import TRACKS

N_INIT = 3
MAX_AGE = 30
MAX_IOU_DISTANCE = 0.7
MAX_COSINE_DISTANCE = 0.3
SECTION_FRAMES = 10_000
"""Tracker settings: hits to confirm, missed frames before a track is dropped, the largest
overlap distance (1 - IoU) and appearance cosine distance of a match. Pieces of a video that begin
within the same ``SECTION_FRAMES`` frames go to one task, and so to one stored file."""

STD_POSITION = 1.0 / 20
STD_VELOCITY = 1.0 / 160
"""Kalman noise, relative to box height, as published with DeepSORT."""

GATED = 1e5


_F = np.eye(8)
_F[np.arange(4), np.arange(4) + 4] = 1.0
_DIAG = np.arange(8)


def _initiate(z: np.ndarray):
    """Kalman state and covariance of new tracks from measurements ``(k, 4)`` of
    ``(cx, cy, aspect, height)``; velocities start at zero."""
    h = z[:, 3:4]
    std = np.hstack([2 * STD_POSITION * h, 2 * STD_POSITION * h, np.full_like(h, 1e-2),
                     2 * STD_POSITION * h, 10 * STD_VELOCITY * h, 10 * STD_VELOCITY * h,
                     np.full_like(h, 1e-5), 10 * STD_VELOCITY * h])
    cov = np.zeros((len(z), 8, 8))
    cov[:, _DIAG, _DIAG] = std ** 2
    return np.hstack([z, np.zeros_like(z)]), cov


def _predict(mean: np.ndarray, cov: np.ndarray):
    """One constant-velocity step for all tracks at once."""
    h = mean[:, 3:4]
    std = np.hstack([STD_POSITION * h, STD_POSITION * h, np.full_like(h, 1e-2),
                     STD_POSITION * h, STD_VELOCITY * h, STD_VELOCITY * h,
                     np.full_like(h, 1e-5), STD_VELOCITY * h])
    cov = _F @ cov @ _F.T
    cov[:, _DIAG, _DIAG] += std ** 2
    return mean @ _F.T, cov


def _update(mean: np.ndarray, cov: np.ndarray, z: np.ndarray):
    """Kalman correction of the given tracks with their matched measurements."""
    h = mean[:, 3]
    r = np.stack([STD_POSITION * h, STD_POSITION * h, np.full_like(h, 1e-1),
                  STD_POSITION * h], axis=1) ** 2
    s = cov[:, :4, :4].copy()
    s[:, np.arange(4), np.arange(4)] += r
    ph = cov[:, :, :4]
    gain = np.linalg.solve(s, np.transpose(ph, (0, 2, 1))).transpose(0, 2, 1)
    mean = mean + np.einsum("kij,kj->ki", gain, z - mean[:, :4])
    cov = cov - gain @ s @ np.transpose(gain, (0, 2, 1))
    return mean, cov


def hungarian(cost: np.ndarray) -> list[tuple[int, int]]:
    """Minimum-cost assignment of rows to columns of a rectangular matrix, by shortest
    augmenting paths with potentials (Jonker and Volgenant, 1987), in the compact form that
    the e-maxx algorithm collection made widely known."""
    n, m = cost.shape
    if n == 0 or m == 0:
        return []
    if n == 1:
        return [(0, int(np.argmin(cost[0])))]
    if m == 1:
        return [(int(np.argmin(cost[:, 0])), 0)]
    flip = n > m
    c = cost.T if flip else cost
    n, m = c.shape
    u = np.zeros(n + 1)
    v = np.zeros(m + 1)
    p = np.zeros(m + 1, dtype=int)
    way = np.zeros(m + 1, dtype=int)
    for i in range(1, n + 1):
        p[0] = i
        j0 = 0
        minv = np.full(m + 1, np.inf)
        used = np.zeros(m + 1, dtype=bool)
        while True:
            used[j0] = True
            i0 = p[j0]
            free = ~used[1:]
            cur = c[i0 - 1] - u[i0] - v[1:]
            better = free & (cur < minv[1:])
            minv[1:][better] = cur[better]
            way[1:][better] = j0
            masked = np.where(free, minv[1:], np.inf)
            j1 = int(np.argmin(masked)) + 1
            delta = masked[j1 - 1]
            u[p[used]] += delta
            v[used] -= delta
            minv[~used] -= delta
            j0 = j1
            if p[j0] == 0:
                break
        while True:
            j1 = way[j0]
            p[j0] = p[j1]
            j0 = j1
            if j0 == 0:
                break
    pairs = [(int(p[j]) - 1, j - 1) for j in range(1, m + 1) if p[j] != 0]
    return [(b, a) for a, b in pairs] if flip else pairs


def iou(boxes_a: np.ndarray, boxes_b: np.ndarray) -> np.ndarray:
    """Intersection over union of every pair of ``(x1, y1, x2, y2)`` boxes."""
    x1 = np.maximum(boxes_a[:, None, 0], boxes_b[None, :, 0])
    y1 = np.maximum(boxes_a[:, None, 1], boxes_b[None, :, 1])
    x2 = np.minimum(boxes_a[:, None, 2], boxes_b[None, :, 2])
    y2 = np.minimum(boxes_a[:, None, 3], boxes_b[None, :, 3])
    inter = np.clip(x2 - x1, 0, None) * np.clip(y2 - y1, 0, None)
    area_a = (boxes_a[:, 2] - boxes_a[:, 0]) * (boxes_a[:, 3] - boxes_a[:, 1])
    area_b = (boxes_b[:, 2] - boxes_b[:, 0]) * (boxes_b[:, 3] - boxes_b[:, 1])
    union = area_a[:, None] + area_b[None, :] - inter
    return np.where(union > 0, inter / np.where(union > 0, union, 1.0), 0.0)


def _to_z(boxes: np.ndarray) -> np.ndarray:
    w, h = boxes[:, 2] - boxes[:, 0], boxes[:, 3] - boxes[:, 1]
    aspect = np.divide(w, h, out=np.zeros_like(w), where=h != 0)
    return np.stack([boxes[:, 0] + w / 2, boxes[:, 1] + h / 2, aspect, h], axis=1)


def _to_boxes(mean: np.ndarray) -> np.ndarray:
    cx, cy, a, h = mean[:, 0], mean[:, 1], mean[:, 2], mean[:, 3]
    w = a * h
    return np.stack([cx - w / 2, cy - h / 2, cx + w / 2, cy + h / 2], axis=1)


@dataclass
class Track:
    """A confirmed track as reported for one frame."""
    track_id: int
    box: np.ndarray


class Tracker:
    """Multi-object tracker of one video. Track state is kept in arrays, so prediction and
    correction run for all tracks at once."""

    def __init__(self, n_init: int = N_INIT, max_age: int = MAX_AGE) -> None:
        self.n_init = n_init
        self.max_age = max_age
        self.mean = np.zeros((0, 8))
        self.cov = np.zeros((0, 8, 8))
        self.ids = np.zeros(0, dtype=np.int64)
        self.hits = np.zeros(0, dtype=np.int64)
        self.misses = np.zeros(0, dtype=np.int64)
        self.confirmed = np.zeros(0, dtype=bool)
        self.gallery: list[list] = []
        self.next_id = 1

    def _match(self, tracks: list[int], dets: list[int], cost: np.ndarray, limit: float):
        """Minimum-cost matching among pairs within ``limit``. Only rows and columns with a
        feasible pair take part, and when each has a single candidate the pairs are the
        answer, so the assignment solver runs only where choices compete."""
        if not tracks or not dets:
            return [], tracks, dets
        sub = cost[np.ix_(tracks, dets)]
        feasible = sub <= limit
        rows = np.flatnonzero(feasible.any(axis=1))
        cols = np.flatnonzero(feasible.any(axis=0))
        matches, used_t, used_d = [], set(), set()
        if rows.size:
            f = feasible[np.ix_(rows, cols)]
            if (f.sum(axis=1) == 1).all() and (f.sum(axis=0) == 1).all():
                pairs = [(rows[i], cols[j]) for i, j in zip(*np.nonzero(f))]
            else:
                part = np.where(f, sub[np.ix_(rows, cols)], GATED)
                pairs = [(rows[i], cols[j]) for i, j in hungarian(part) if f[i, j]]
            for i, j in pairs:
                matches.append((tracks[i], dets[j]))
                used_t.add(tracks[i])
                used_d.add(dets[j])
        return (matches, [t for t in tracks if t not in used_t],
                [d for d in dets if d not in used_d])

    def step(self, boxes: np.ndarray, features: list) -> list[Track]:
        """Advance one frame with its detected ``(x1, y1, x2, y2)`` boxes (possibly none)
        and their unit appearance vectors (None where absent); return the confirmed
        tracks."""
        n_t, n_d = len(self.ids), len(boxes)
        if n_t:
            self.mean, self.cov = _predict(self.mean, self.cov)
            self.misses += 1
        matches: list[tuple[int, int]] = []
        free_t, free_d = list(range(n_t)), list(range(n_d))
        if n_t and n_d:
            with_feat = [d for d in free_d if features[d] is not None]
            known = [i for i in free_t if self.confirmed[i] and self.gallery[i]]
            if with_feat and known:
                dets = np.stack([features[d] for d in with_feat])
                cos = np.full((n_t, n_d), GATED)
                for i in known:
                    cos[i, with_feat] = (1.0 - np.asarray(self.gallery[i]) @ dets.T).min(axis=0)
                m1, _, _ = self._match(known, with_feat, cos, MAX_COSINE_DISTANCE)
                matches += m1
                done_t = {a for a, _ in m1}
                done_d = {b for _, b in m1}
                free_t = [i for i in free_t if i not in done_t]
                free_d = [d for d in free_d if d not in done_d]
            dist = 1.0 - iou(_to_boxes(self.mean), boxes)
            m2, free_t, free_d = self._match(free_t, free_d, dist, MAX_IOU_DISTANCE)
            matches += m2
        if matches:
            ti = np.array([a for a, _ in matches])
            di = np.array([b for _, b in matches])
            self.mean[ti], self.cov[ti] = _update(self.mean[ti], self.cov[ti], _to_z(boxes[di]))
            self.hits[ti] += 1
            self.misses[ti] = 0
            self.confirmed[ti] |= self.hits[ti] >= self.n_init
            for a, b in matches:
                if features[b] is not None:
                    self.gallery[a].append(features[b])
        unmatched = np.zeros(n_t, dtype=bool)
        unmatched[free_t] = True
        keep = ~(unmatched & (~self.confirmed | (self.misses > self.max_age)))
        self.mean, self.cov = self.mean[keep], self.cov[keep]
        self.ids, self.hits = self.ids[keep], self.hits[keep]
        self.misses, self.confirmed = self.misses[keep], self.confirmed[keep]
        self.gallery = [g for g, k in zip(self.gallery, keep) if k]
        if free_d:
            fd = np.array(free_d)
            mean, cov = _initiate(_to_z(boxes[fd]))
            k = len(fd)
            self.mean = np.vstack([self.mean, mean])
            self.cov = np.concatenate([self.cov, cov])
            self.ids = np.concatenate([self.ids, np.arange(self.next_id, self.next_id + k)])
            self.next_id += k
            self.hits = np.concatenate([self.hits, np.ones(k, dtype=np.int64)])
            self.misses = np.concatenate([self.misses, np.zeros(k, dtype=np.int64)])
            self.confirmed = np.concatenate([self.confirmed, np.zeros(k, dtype=bool)])
            self.gallery += [[features[d]] if features[d] is not None else [] for d in free_d]
        shown = np.flatnonzero(self.confirmed)
        if not len(shown):
            return []
        out = _to_boxes(self.mean[shown])
        return [Track(int(self.ids[i]), out[j]) for j, i in enumerate(shown)]


TRACK_COLUMNS = [f.name for f in TRACKS.fields]


def _unit(vec):
    if vec is None:
        return None
    a = np.asarray(vec, dtype=float)
    n = np.linalg.norm(a)
    return a / n if n > 0 else None


def _run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Track each piece of a video. Rows are boxes, sorted by piece and frame."""
    piece = tracker = frame = None
    boxes, features, out = [], [], []

    def advance(until: int) -> None:
        """Step the frame at hand and the empty ones after it, ``until`` included."""
        nonlocal frame, boxes, features
        while frame <= until:
            for t in tracker.step(np.array(boxes, dtype=float).reshape(-1, 4), features):
                x1, y1, x2, y2 = t.box
                out.append((piece.camera_id, piece.video_path, frame,
                            frame / piece.fps if piece.fps > 0 else None, piece.ids_before + t.track_id,
                            (x1 + x2) / 2, (y1 + y2) / 2, x2 - x1, y2 - y1))
            frame, boxes, features = frame + 1, [], []

    def finish() -> None:
        if piece is not None:
            advance(max(frame, min(piece.last_frame, frame + MAX_AGE)))

    for batch in batches:
        for row in batch.itertuples(index=False):
            if piece is None or (row.video_path, row.camera_id, row.piece) != (
                    piece.video_path, piece.camera_id, piece.piece):
                finish()
                piece, tracker, frame = row, Tracker(), row.frame_idx
            advance(row.frame_idx - 1)
            boxes.append((row.x1, row.y1, row.x2, row.y2))
            features.append(_unit(row.appearance))
        yield pd.DataFrame(out, columns=TRACK_COLUMNS)
        out.clear()
    finish()
    yield pd.DataFrame(out, columns=TRACK_COLUMNS)


def video_pieces(boxes: DataFrame, max_age: int = MAX_AGE) -> DataFrame:
    """For every frame with a box: ``piece``, the first frame of its piece, and ``ids_before``, the
    boxes of the video before that piece. A piece begins where no track can have lasted."""
    counted = boxes.groupBy(*SERIES, "frame_idx").agg(F.count("*").alias("n"))
    order = Window.partitionBy(*SERIES).orderBy("frame_idx")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    gap = F.col("frame_idx") - F.lag("frame_idx").over(order)
    marked = counted.select(*SERIES, "frame_idx", (F.sum("n").over(so_far) - F.col("n")).alias("before"),
                            F.coalesce(gap > max_age + 1, F.lit(True)).alias("begins"))
    return marked.select(*SERIES, "frame_idx", *[
        F.max(F.when(F.col("begins"), F.col(c))).over(so_far).alias(name)
        for c, name in [("frame_idx", "piece"), ("before", "ids_before")]])


def _clocks(detections: DataFrame, frames: DataFrame | None) -> DataFrame:
    """Each video's last frame and ``fps``: that of its frames, else the rate of its last box."""
    rate = F.try_divide(F.col("frame_idx").cast("double"), F.col("time_sec"))
    known = detections.groupBy(*SERIES).agg(
        F.max("frame_idx").alias("last_box"), F.max_by(rate, "time_sec").alias("rate"))
    if frames is None:
        return known.select(*SERIES, F.col("last_box").alias("last_frame"), F.col("rate").alias("fps"))
    stated = frames.groupBy(*SERIES).agg(
        F.max("frame_idx").alias("last"), F.max(F.when(F.col("fps") > 0, F.col("fps"))).alias("stated"))
    return known.join(stated, list(SERIES), "left").select(
        *SERIES, F.greatest("last_box", "last").alias("last_frame"), F.coalesce("stated", "rate").alias("fps"))


def link_tracks(detections: DataFrame, frames: DataFrame | None = None) -> DataFrame:
    """Confirmed track rows (the tracks schema) from vehicle detections. Frames without a row count
    as empty. ``frames`` tells how far each video goes on after its last box, and its ``fps``;
    without it the clock comes from ``frame_idx / time_sec`` of the detections."""
    spark = detections.sparkSession
    appearance = (F.col("appearance") if "appearance" in detections.columns
                  else F.lit(None).cast("array<float>"))
    pieces = video_pieces(detections).join(_clocks(detections, frames), list(SERIES))
    boxes = detections.select(*SERIES, "frame_idx", "x1", "y1", "x2", "y2",
                              appearance.alias("appearance")).join(pieces, [*SERIES, "frame_idx"])
    # Tracking takes long for its few bytes, so tasks are not merged by size.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = boxes.repartition(tasks, *SERIES, F.floor(F.col("piece") / SECTION_FRAMES))
    ordered = placed.sortWithinPartitions(*SERIES, "piece", "frame_idx", "x1", "y1", "x2", "y2")
    return ordered.mapInPandas(_run, TRACKS)
