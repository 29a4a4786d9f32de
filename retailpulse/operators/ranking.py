"""Exact equal-count buckets over a global ranking, computed without a global window.

A person's rank ``r`` (1..n) is their position under ascending ``(metric, id)``.
The bucket ``max(1, ceil(B * (r - 1) / (n - 1)))`` equals ``1`` plus the number of
cut ranks ``c_j = floor(j * (n - 1) / B) + 1`` (j = 1..B-1) lying below ``r``. So only
the ``B - 1`` rows at the cut ranks are needed; each row is then scored with a
projection that compares its ``(metric, id)`` pair against those cut pairs.

The cut rows are found exactly and in parallel:

1. sample a bounded number of ``(metric, id)`` pairs and use them as range
   boundaries (the id is part of the key, so heavy ties still split evenly);
2. count rows per range with one partial aggregation (prefix sums of those few
   counts give each range's starting rank);
3. narrow further if a range holding a cut is still larger than one task should
   sort, otherwise locate the cut with ``row_number`` inside that range only.

The sample affects only balance, never the result. Nothing but the counts and
the cut rows reach Spark's driver, and no unpartitioned window is ever planned.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cmp_to_key
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def cut_ranks(n: int, buckets: int) -> list[int]:
    """1-based ranks of the ``buckets - 1`` cut rows for ``n`` ranked rows."""
    return [(j * (n - 1)) // buckets + 1 for j in range(1, buckets)]


def bucket_of_rank(r: int, n: int, buckets: int) -> int:
    """Closed form of the bucket of rank ``r``, used to check the cut-point scoring."""
    if n <= 1:
        return 1
    return max(1, -((-buckets * (r - 1)) // (n - 1)))


def _pair(metric: str, id_col: str) -> Column:
    return F.struct(F.col(metric).alias("v"), F.col(id_col).alias("id"))


def _lit_pair(value, ident, vtype: T.DataType, itype: T.DataType) -> Column:
    return F.struct(F.lit(value).cast(vtype).alias("v"), F.lit(ident).cast(itype).alias("id"))


def _cmp(a, b) -> int:
    """Ascending order of (value, id) pairs as Spark sorts them (nulls first)."""
    for x, y in zip(a, b):
        if x == y:
            continue
        if x is None:
            return -1
        if y is None:
            return 1
        return -1 if x < y else 1
    return 0


@dataclass
class _Target:
    metric: str
    rank: int  # global 1-based rank of the wanted row
    lo: tuple | None = None  # exclusive lower pair (None: unbounded)
    hi: tuple | None = None  # inclusive upper pair (None: unbounded)
    base: int = 0  # rows at or below ``lo``
    count: int = 0  # rows inside (lo, hi]


class RankCutFinder:
    """Finds the rows at given global ranks of ``(metric, id)`` for several metrics."""

    def __init__(
        self,
        df: DataFrame,
        id_col: str,
        metrics: list[str],
        n: int,
        max_task_rows: int = 200_000,
        seed: int = 17,
    ) -> None:
        self.df = df
        self.id_col = id_col
        self.metrics = metrics
        self.n = n
        self.max_task_rows = max(2, max_task_rows)
        self.seed = seed
        self.types = {c: df.schema[c].dataType for c in metrics + [id_col]}

    # -- expressions -------------------------------------------------------------------
    def _lit(self, metric: str, pair: tuple) -> Column:
        return _lit_pair(pair[0], pair[1], self.types[metric], self.types[self.id_col])

    def _inside(self, metric: str, lo: tuple | None, hi: tuple | None) -> Column:
        key = _pair(metric, self.id_col)
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (key > self._lit(metric, lo))
        if hi is not None:
            cond = cond & (key <= self._lit(metric, hi))
        return cond

    def _range_index(self, metric: str, bounds: list[tuple]) -> Column:
        """Number of boundaries strictly below the row's pair, by binary search."""
        key = _pair(metric, self.id_col)

        def search(lo: int, hi: int) -> Column:
            if lo == hi:
                return F.lit(lo)
            mid = (lo + hi) // 2
            return F.when(key > self._lit(metric, bounds[mid]), search(mid + 1, hi)).otherwise(search(lo, mid))

        return search(0, len(bounds))

    # -- passes ------------------------------------------------------------------------
    def _boundaries(self, intervals: list[tuple[str, tuple | None, tuple | None, int]]) -> list[list[tuple]]:
        """Sample sorted boundary pairs inside each interval (one job)."""
        per_interval = []
        parts = []
        for i, (metric, lo, hi, count) in enumerate(intervals):
            n_ranges = min(1024, max(8, math.ceil(4 * count / self.max_task_rows)))
            target = 32 * n_ranges
            frac = min(1.0, target / max(count, 1))
            per_interval.append(n_ranges)
            parts.append(
                self.df.where(self._inside(metric, lo, hi))
                .sample(fraction=frac, seed=self.seed + i)
                .limit(2 * target)
                .select(
                    F.lit(i).alias("interval"),
                    F.col(metric).cast("string").alias("v"),
                    F.col(self.id_col).cast("string").alias("id"),
                )
            )
        sample = parts[0]
        for p in parts[1:]:
            sample = sample.unionByName(p)
        rows = sample.collect()
        out = []
        for i, (metric, _, _, _) in enumerate(intervals):
            vt, it = self.types[metric], self.types[self.id_col]
            pairs = sorted(
                {(_from_text(r["v"], vt), _from_text(r["id"], it)) for r in rows if r["interval"] == i},
                key=cmp_to_key(_cmp),
            )
            n_ranges = per_interval[i]
            if len(pairs) <= n_ranges:
                out.append(pairs)
            else:
                step = len(pairs) / n_ranges
                out.append(sorted({pairs[int(k * step)] for k in range(1, n_ranges)}, key=cmp_to_key(_cmp)))
        return out

    def _range_counts(self, intervals, bounds) -> dict[tuple[int, int], int]:
        """Rows per (interval, range) in one partially aggregated pass."""
        cols, names = [], []
        for i, (metric, lo, hi, _) in enumerate(intervals):
            names.append(i)
            cols.append(F.when(self._inside(metric, lo, hi), self._range_index(metric, bounds[i])))
        stacked = self.df.select(
            F.explode(
                F.array(*[F.struct(F.lit(i).alias("interval"), c.alias("rng")) for i, c in zip(names, cols)])
            ).alias("s")
        ).select("s.interval", "s.rng")
        rows = stacked.where(F.col("rng").isNotNull()).groupBy("interval", "rng").count().collect()
        return {(r["interval"], r["rng"]): r["count"] for r in rows}

    def _narrow(self, targets: list[_Target]) -> None:
        keys = sorted({(t.metric, t.lo, t.hi, t.count) for t in targets if t.count > self.max_task_rows}, key=str)
        intervals = [k for k in keys]
        bounds = self._boundaries(intervals)
        counts = self._range_counts(intervals, bounds)
        for t in targets:
            key = (t.metric, t.lo, t.hi, t.count)
            if key not in intervals:
                continue
            i = intervals.index(key)
            b = bounds[i]
            local = t.rank - t.base
            acc = 0
            for k in range(len(b) + 1):
                c = counts.get((i, k), 0)
                if acc + c >= local:
                    t.lo = b[k - 1] if k > 0 else t.lo
                    t.hi = b[k] if k < len(b) else t.hi
                    t.base += acc
                    t.count = c
                    break
                acc += c

    def find(self, ranks: dict[str, list[int]]) -> dict[str, dict[int, tuple]]:
        """Exact ``(value, id)`` pair at each requested rank, per metric."""
        targets = [_Target(m, r, count=self.n) for m, rs in ranks.items() for r in sorted(set(rs))]
        if not targets:
            return {}
        for _ in range(16):
            if all(t.count <= self.max_task_rows for t in targets):
                break
            before = [(t.base, t.count) for t in targets]
            self._narrow(targets)
            if before == [(t.base, t.count) for t in targets]:
                self.max_task_rows *= 2
        return self._select(targets)

    def _common_key_type(self, metrics: list[str]) -> T.DataType | None:
        """One exact, order-preserving type for all metrics (integers and decimals), if any."""
        scales = []
        for m in metrics:
            t = self.types[m]
            if isinstance(t, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
                scales.append(0)
            elif isinstance(t, T.DecimalType) and t.precision - t.scale <= 20:
                scales.append(t.scale)
            else:
                return None
        return T.DecimalType(38, max(scales)) if max(scales) <= 18 else None

    def _select(self, targets: list[_Target]) -> dict[str, dict[int, tuple]]:
        """Locate each cut row with row_number inside its (small) range only.

        When every metric converts exactly to one decimal type, the metrics
        are stacked and ranked in a single window (one shuffle); otherwise each
        metric is ranked on its own.
        """
        metrics = sorted({t.metric for t in targets})
        common = self._common_key_type(metrics)
        if common is None or len(metrics) == 1:
            return self._select_each(targets)
        groups = {m: sorted({(t.lo, t.hi) for t in targets if t.metric == m}, key=str) for m in metrics}
        rows = []
        for mi, m in enumerate(metrics):
            tag = F.lit(None).cast("int")
            for gi, (lo, hi) in enumerate(groups[m]):
                tag = F.when(self._inside(m, lo, hi), F.lit(gi)).otherwise(tag)
            rows.append(F.struct(F.lit(mi).alias("mi"), tag.alias("grp"), F.col(m).cast(common).alias("v")))
        wanted = [
            (metrics.index(t.metric), groups[t.metric].index((t.lo, t.hi)), t.rank - t.base) for t in targets
        ]
        stacked = (
            self.df.select(F.col(self.id_col).alias("_id"), F.explode(F.array(*rows)).alias("s"))
            .select("s.mi", "s.grp", "s.v", "_id")
            .where(F.col("grp").isNotNull())
        )
        w = Window.partitionBy("mi", "grp").orderBy("v", "_id")
        picked = (
            stacked.withColumn("pos", F.row_number().over(w))
            .where(
                _any_of([(F.col("mi") == a) & (F.col("grp") == g) & (F.col("pos") == p) for a, g, p in sorted(set(wanted))])
            )
            .select("mi", "grp", "pos", F.col("v").cast("string").alias("v"), F.col("_id").cast("string").alias("id"))
            .collect()
        )
        found = {(r["mi"], r["grp"], r["pos"]): (r["v"], r["id"]) for r in picked}
        out: dict[str, dict[int, tuple]] = {}
        for t, key in zip(targets, wanted):
            v, i = found[key]
            out.setdefault(t.metric, {})[t.rank] = (
                _exact(v, self.types[t.metric]),
                _from_text(i, self.types[self.id_col]),
            )
        return out

    def _select_each(self, targets: list[_Target]) -> dict[str, dict[int, tuple]]:
        """Locate each cut row with one window per metric."""
        parts = []
        for metric in sorted({t.metric for t in targets}):
            mts = [t for t in targets if t.metric == metric]
            groups = sorted({(t.lo, t.hi) for t in mts}, key=str)
            tag = F.lit(None).cast("int")
            for gi, (lo, hi) in enumerate(groups):
                tag = F.when(self._inside(metric, lo, hi), F.lit(gi)).otherwise(tag)
            wanted = {(groups.index((t.lo, t.hi)), t.rank - t.base) for t in mts}
            w = Window.partitionBy("grp").orderBy(F.col(metric), F.col(self.id_col))
            sel = (
                self.df.select(F.col(metric), F.col(self.id_col), tag.alias("grp"))
                .where(F.col("grp").isNotNull())
                .withColumn("pos", F.row_number().over(w))
                .where(_any_of([(F.col("grp") == g) & (F.col("pos") == p) for g, p in sorted(wanted)]))
                .select(
                    F.lit(metric).alias("metric"),
                    "grp",
                    "pos",
                    F.col(metric).cast("string").alias("v"),
                    F.col(self.id_col).cast("string").alias("id"),
                )
            )
            parts.append((metric, groups, sel))
        union = parts[0][2]
        for _, _, p in parts[1:]:
            union = union.unionByName(p)
        found = {(r["metric"], r["grp"], r["pos"]): (r["v"], r["id"]) for r in union.collect()}
        out: dict[str, dict[int, tuple]] = {}
        for metric, groups, _ in parts:
            vt, it = self.types[metric], self.types[self.id_col]
            for t in (t for t in targets if t.metric == metric):
                v, i = found[(metric, groups.index((t.lo, t.hi)), t.rank - t.base)]
                out.setdefault(metric, {})[t.rank] = (_from_text(v, vt), _from_text(i, it))
        return out


def _exact(text: str, dtype: T.DataType):
    """A metric value read back from its common decimal text, in the metric's own type."""
    from decimal import Decimal

    d = Decimal(text)
    if isinstance(dtype, T.DecimalType):
        return d.quantize(Decimal(1).scaleb(-dtype.scale))
    return int(d)


def _any_of(conds: list[Column]) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | c
    return out


def _from_text(s: str | None, dtype: T.DataType):
    """Python value of a string-cast Spark value, preserving exact ordering."""
    if s is None:
        return None
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return int(s)
    if isinstance(dtype, T.DecimalType):
        from decimal import Decimal

        return Decimal(s)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return float(s)
    return s


def score_from_cuts(
    metric: str, id_col: str, cuts: list[tuple], vtype: T.DataType, itype: T.DataType
) -> Column:
    """1 plus the number of cut pairs strictly below the row's ``(metric, id)`` pair."""
    key = _pair(metric, id_col)
    total = F.lit(1)
    for v, i in cuts:
        total = total + F.when(key > _lit_pair(v, i, vtype, itype), 1).otherwise(0)
    return total.cast("int")


def exact_rank_buckets(
    df: DataFrame,
    id_col: str,
    metrics: dict[str, str],
    buckets: int,
    n: int | None = None,
    max_task_rows: int = 200_000,
) -> DataFrame:
    """Add an exact equal-count bucket column per metric: ``{out_name: metric}``.

    ``df`` must have one row per ``id_col`` and should be materialised
    (persisted or checkpointed), since it is read by a few small passes.
    """
    if n is None:
        n = df.count()
    if n == 0:
        return df.select("*", *[F.lit(None).cast("int").alias(o) for o in metrics])
    finder = RankCutFinder(df, id_col, list(dict.fromkeys(metrics.values())), n, max_task_rows)
    ranks = cut_ranks(n, buckets)
    found = finder.find({m: ranks for m in dict.fromkeys(metrics.values())})
    cols = []
    for out_name, metric in metrics.items():
        cuts = [found[metric][r] for r in ranks]
        cols.append(
            score_from_cuts(metric, id_col, cuts, finder.types[metric], finder.types[id_col]).alias(out_name)
        )
    return df.select("*", *cols)


def approx_rank_buckets(
    df: DataFrame,
    id_col: str,
    metrics: dict[str, str],
    buckets: int,
    n: int | None = None,
    sample_rows: int = 20_000,
    seed: int = 29,
) -> DataFrame:
    """Bucket columns from cut pairs close to the exact ones.

    A sample of about ``sample_rows`` rows gives candidates around each cut, a fifth of a
    percent of the rows apart. One pass counts the rows between candidates, and the
    candidate whose exact rank is nearest to the cut is taken. The exact version needs
    further passes and sorts the rows around each cut.
    """
    if n is None:
        n = df.count()
    if n == 0:
        return df.select("*", *[F.lit(None).cast("int").alias(o) for o in metrics])
    wanted = list(dict.fromkeys(metrics.values()))
    finder = RankCutFinder(df, id_col, wanted, n)
    rows = (
        df.select(F.col(id_col).cast("string").alias("id"), *[F.col(m).cast("string").alias(m) for m in wanted])
        .sample(fraction=min(1.0, sample_rows / n), seed=seed)
        .collect()
    )
    ranks = cut_ranks(n, buckets)
    bounds = [_around_cuts(rows, m, finder.types[m], finder.types[id_col], ranks, n) for m in wanted]
    counts = finder._range_counts([(m, None, None, n) for m in wanted], bounds)
    cuts = {}
    for i, m in enumerate(wanted):
        reached = list(accumulate(counts.get((i, k), 0) for k in range(len(bounds[i]))))
        cuts[m] = [bounds[i][min(range(len(reached)), key=lambda k: abs(reached[k] - rank))] for rank in ranks]
    return df.select(
        "*",
        *[score_from_cuts(m, id_col, cuts[m], finder.types[m], finder.types[id_col]).alias(o) for o, m in metrics.items()],
    )


def _around_cuts(
    rows: list, metric: str, vtype: T.DataType, itype: T.DataType, ranks: list[int], n: int, each_side: int = 8
) -> list[tuple]:
    """Sampled pairs at and around the places of the cut ranks, in order."""
    pairs = sorted(((_from_text(r[metric], vtype), _from_text(r["id"], itype)) for r in rows), key=cmp_to_key(_cmp))
    size = len(pairs)
    step = max(1, size // 500)
    places = {
        min(size - 1, max(0, math.ceil(rank * size / n) - 1 + k * step))
        for rank in ranks
        for k in range(-each_side, each_side + 1)
    }
    return [pairs[place] for place in sorted(places)]
