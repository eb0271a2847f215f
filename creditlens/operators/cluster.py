"""k-means clustering into ordered rating classes.

All candidate runs -- every requested k times every restart -- advance together:
one Spark pass per k-means++ seeding step and one per Lloyd step, whatever the
number of candidates.  The rows are packed into blocks of numbers once and cached.
Each task turns its blocks into one set of partial sums, and the executors merge
most of these, so that the driver receives few sets however many tasks there are.  Seeding draws each new centre with probability
proportional to D^2 by an exponential race keyed on a hash of (seed, candidate,
step, row key), so the result does not depend on partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AT_REST = 1e-4  # movement of centres, as a share of a column's deviation, that hardly changes a clustering
BLOCK = 2048  # rows compared at a time: their distances to all centres fit into a processor's cache

_MASK = np.uint64(0xFFFFFFFFFFFFFFFF)


def _mix(x: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        x = (x + np.uint64(0x9E3779B97F4A7C15)) & _MASK
        x = ((x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)) & _MASK
        x = ((x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)) & _MASK
        return x ^ (x >> np.uint64(31))


def _row_hash(pdf: pd.DataFrame, keys: list[str]) -> np.ndarray:
    h = np.zeros(len(pdf), dtype=np.uint64)
    for k in keys:
        h = _mix(h ^ pdf[k].to_numpy().astype(np.int64).view(np.uint64))
    return h


@dataclass
class Run:
    """One k-means candidate: its k, restart number and current centres."""
    k: int
    restart: int
    centres: np.ndarray
    iterations: int = 0
    inertia: float = float("inf")
    converged: bool = False


def _assign(x: np.ndarray, norms: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of every row's nearest centre (ties to the lower index) and the squared distance.

    `norms` are the rows' squared lengths.  Centres are compared one after the other over all
    rows, which takes a fraction of the time of a minimum over each row's few distances.
    """
    d = (-2.0 * c) @ x.T
    d += (c * c).sum(1)[:, None]
    least, label = d[0], np.zeros(len(x), np.int16)
    for j in range(1, len(c)):
        np.copyto(label, j, where=d[j] < least)
        np.minimum(least, d[j], out=least)
    return label, np.maximum(least + norms, 0.0)


def _blocks(rows: DataFrame, keys: list[str], cols: list[str]) -> RDD:
    """Pairs of arrays (hashes of the keys, values) of up to BLOCK rows.

    They are made once.  Every pass then reads them as they are, where plain rows would be
    converted column by column each time.
    """
    def pack(batches):
        for b in batches:
            hashes, x = _row_hash(b, keys), b[cols].to_numpy(dtype=float)
            for i in range(0, len(b), BLOCK):
                yield pd.DataFrame({"hashes": [hashes[i:i + BLOCK].tobytes()], "x": [x[i:i + BLOCK].tobytes()]})

    return rows.mapInPandas(pack, "hashes binary, x binary").rdd.map(
        lambda r: (np.frombuffer(r["hashes"], np.uint64), np.frombuffer(r["x"]).reshape(-1, len(cols))))


def _seed(blocks: RDD, runs: list[Run], seed: int) -> None:
    kmax = max(r.k for r in runs)
    for step in range(kmax):
        active = [i for i, r in enumerate(runs) if r.centres.shape[0] < r.k]
        if not active:
            break
        centres = {i: runs[i].centres for i in active}

        def pick(part, centres=centres, step=step):
            best = {i: (np.inf, None) for i in centres}
            for h, x in part:
                norms = (x * x).sum(1)
                for i, c in centres.items():
                    w = np.ones(len(x)) if c.shape[0] == 0 else _assign(x, norms, c)[1]
                    u = (_mix(h ^ _mix(np.uint64(seed * 1000003 + i * 1009 + step))) >> np.uint64(11)
                         ).astype(np.float64) / float(1 << 53)
                    with np.errstate(divide="ignore"):
                        race = -np.log1p(-u) / w
                    j = int(np.argmin(race))
                    if race[j] < best[i][0]:
                        best[i] = (float(race[j]), x[j])
            yield best

        drawn = blocks.mapPartitions(pick).treeReduce(lambda a, b: {i: min(a[i], b[i], key=lambda d: d[0]) for i in a})
        for i, (_, x) in drawn.items():
            if x is not None:
                runs[i].centres = np.vstack([runs[i].centres, x])


def _sums(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Per run and centre: number, total squared distance and column sums of the rows nearest to it.

    `centres` holds runs of equal k, which are compared in one product with all rows.
    """
    n_runs, k, p = centres.shape
    flat = centres.reshape(-1, p)
    d = ((-2.0 * flat) @ x.T + (flat * flat).sum(1)[:, None]).reshape(n_runs, k, len(x))
    least = d.min(1)
    own = d == least[:, None]
    if np.count_nonzero(own) > least.size:  # ties go to the lower index
        own &= own.cumsum(1) == 1
    own = own.reshape(-1, len(x)).astype(float)
    out = np.zeros((n_runs, k, p + 2))
    out[:, :, 0] = own.sum(1).reshape(n_runs, k)
    out[:, 0, 1] = np.maximum(least + (x * x).sum(1), 0.0).sum(1)
    out[:, :, 2:] = (own @ x).reshape(n_runs, k, p)
    return out


def _lloyd(blocks: RDD, runs: list[Run], steps: int | None = None, tol: float = 1e-18, near: float = 0.0) -> None:
    """Advance all runs by `steps`, or until each has settled.

    A run has settled when an update no longer moves its centres beyond rounding, i.e. the
    assignment is stable.  Its last inertia is then exact.  With `near`, it is enough that the
    squared movements add up to that share of the mean squared deviation of a column.
    """
    done = 0
    while (active := [r for r in runs if not r.converged]) and done != steps:
        done += 1
        by_k = {k: [r for r in active if r.k == k] for k in {r.k for r in active}}
        centres = {k: np.stack([r.centres for r in same]) for k, same in by_k.items()}

        def step(part, centres=centres):
            total = {k: np.zeros((*c.shape[:2], c.shape[2] + 2)) for k, c in centres.items()}
            for _, x in part:
                for k, c in centres.items():
                    total[k] += _sums(x, c)
            yield total

        totals = blocks.mapPartitions(step).treeReduce(lambda a, b: {k: a[k] + b[k] for k in a})
        for run, total in ((r, t) for k, same in by_k.items() for r, t in zip(same, totals[k])):
            cnt, p = total[:, 0], total.shape[1] - 2
            new = run.centres.copy()
            filled = cnt > 0
            new[filled] = total[filled, 2:] / cnt[filled][:, None]
            run.inertia = float(total[:, 1].sum())
            run.iterations += 1
            shift = float(((new - run.centres) ** 2).sum())
            run.centres = new
            if shift <= max(tol * max(1.0, float((new ** 2).sum())), near * run.inertia / (cnt.sum() * p)):
                run.converged = True


def _best(runs: list[Run]) -> dict[int, Run]:
    """The run with the lowest inertia for every k."""
    return {r.k: r for r in sorted(runs, key=lambda r: -r.inertia)}


def _improve(blocks: RDD, best: dict[int, Run], seed: int) -> dict[int, Run]:
    """Better runs found from those of neighbouring k.

    Every k starts again from the best run for k - 1 with a newly drawn centre (five draws)
    and from the one for k + 1 without one of its centres, until no inertia falls by more
    than a thousandth.  Ten steps tell which starts are worth settling.
    """
    while True:
        seed += 1
        runs = []
        for k in best:
            if k - 1 in best:
                runs += [Run(k, i, best[k - 1].centres) for i in range(5)]
            if k + 1 in best:
                runs += [Run(k, i, np.delete(best[k + 1].centres, i, axis=0)) for i in range(k + 1)]
        _seed(blocks, runs, seed)
        _lloyd(blocks, runs, steps=10)
        better = {k: r for k, r in _best(runs).items() if r.inertia < 0.999 * best[k].inertia}
        if not better:
            return best
        best = best | better


def kmeans_search(rows: DataFrame, keys: list[str], cols: list[str], ks: list[int], n_init: int = 10,
                  seed: int = 42) -> dict[int, Run]:
    """Best of `n_init` k-means++ runs for every k in `ks`, by final inertia.

    All runs come to rest before they are compared, as one that is behind for long may end
    lowest.  The last steps, which change little and take long, are only made by the runs within
    a hundredth of the lowest inertia.  With several k, neighbouring k then improve each other's
    best runs.
    """
    data = _blocks(rows.select(*keys, *cols), keys, cols).persist(StorageLevel.MEMORY_AND_DISK)
    runs = [Run(k, r, np.zeros((0, len(cols)))) for k in ks for r in range(n_init)]
    _seed(data, runs, seed)
    _lloyd(data, runs, near=AT_REST)
    lowest = {k: min(r.inertia for r in runs if r.k == k) for k in ks}
    promising = [r for r in runs if r.inertia <= 1.01 * lowest[r.k]]
    for r in promising:
        r.converged = False
    _lloyd(data, promising)
    best = _best(runs)
    if len(ks) > 1:
        best = _improve(data, best, seed)
        _lloyd(data, list(best.values()))
    data.unpersist()
    return best


def nearest(cols: list[str], centres: np.ndarray) -> tuple[Column, Column]:
    """Index of the nearest centre (ties to the lower index) and the squared distance."""
    d = []
    for c in centres:
        terms = [(F.col(x) - F.lit(float(v))) ** 2 for x, v in zip(cols, c)]
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        d.append(total)
    dmin = F.least(*d) if len(d) > 1 else d[0]
    idx = None
    for i, di in enumerate(d):
        idx = F.when(di == dmin, F.lit(i)) if idx is None else idx.when(di == dmin, F.lit(i))
    return idx, dmin
