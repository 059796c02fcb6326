"""Random forests of trees that grow until nothing is left to split.

Features become numbers of quantiles (codes), and equal rows one row with a count.  Each
tree draws its own bootstrap sample by the rows' hashes, so a fit doesn't depend on how
rows are spread.  Nodes with more than TASK_ROWS rows are split one level at a time, from
sums over all partitions; below that, one task gets a node's rows and grows all that
hangs from it.  Fitted trees stay in a table, one row each, and are scored one at a time,
so neither Spark's driver nor a task ever holds a whole forest.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param.shared import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.sequence import running_totals
from quarry.session import output_path
from quarry.sources.files import file_system

#: Split points tried per feature at most, spread over its quantiles.
MAX_BINS = 256
#: Rows of a node that one task may grow, and nodes that are split at once above that.
TASK_ROWS, NODES_AT_ONCE = 262_144, 1000
#: Shares of class 1 and weights are multiples of these, so that sums don't depend on their order.
SHARE, WEIGHT = 2.0 ** -30, 2.0 ** -20
TREE = "tree int, feature binary, code binary, left binary, share binary"


def busy_tasks(df: DataFrame) -> int:
    """Over how many tasks to spread rows that meet whole forests: enough for all cores, but
    no more than one for 10,000 rows.  Small files would otherwise keep a few cores busy."""
    return max(1, min(4 * df.sparkSession.sparkContext.defaultParallelism, math.ceil(df.count() / 10_000)))


class Nodes(NamedTuple):
    """The nodes of trees: a row goes to ``left`` if its code of ``feature`` is at most
    ``code``, else to the node after it; ``feature`` is -1 at a leaf."""

    feature: np.ndarray
    code: np.ndarray
    left: np.ndarray
    share: np.ndarray

    def steps(self, codes: np.ndarray, at: np.ndarray) -> Iterator[np.ndarray]:
        """Where rows are after 0, 1, 2, ... steps down from ``at``, until all are at leaves."""
        live = np.arange(len(at))
        while True:
            yield at
            live = live[self.feature[at[live]] >= 0]
            if not len(live):
                return
            node = at[live]
            at[live] = self.left[node] + (codes[live, self.feature[node]] > self.code[node])

    def packed(self) -> list[bytes]:
        return [a.astype(t).tobytes() for a, t in zip(self, ("<i2", "u1", "<i4", "<i4"))]


def unpacked(*columns: bytes) -> Nodes:
    return Nodes(*(np.frombuffer(c, t) for c, t in zip(columns, ("<i2", "u1", "<i4", "<i4"))))


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit numbers from any 64-bit numbers."""
    x = x.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def bootstrap(hashes: np.ndarray, counts: np.ndarray, tree: np.uint64) -> np.ndarray:
    """How often a tree's sample holds each row, given how often the table does: a Poisson
    draw with that mean, which follows from the row's hash."""
    u = (mixed(hashes ^ tree) >> np.uint64(11)) * 2.0 ** -53
    out = np.zeros(len(u))
    for n in np.unique(counts):
        k = np.arange(1, n + 12 * int(np.sqrt(n)) + 20)
        chances = np.exp(np.concatenate([[0.0], np.cumsum(np.log(n / k))]) - n)
        rows = counts == n
        out[rows] = np.searchsorted(np.cumsum(chances)[:-1], u[rows], "right")
    return out


def drawn_features(path: np.ndarray, varies: np.ndarray, width: int) -> np.ndarray:
    """The features (width, node) that each node may split on: ``width`` random ones, or if
    none of these varies, the next that does."""
    turn = np.argsort(mixed(path + np.arange(1, len(varies) + 1, dtype=np.uint64)[:, None]), axis=0, kind="stable")
    useful = np.take_along_axis(varies, turn, axis=0)
    drawn = turn[:width].copy()
    none = ~useful[:width].any(axis=0)
    drawn[0, none] = np.take_along_axis(turn, useful.argmax(axis=0)[None], axis=0)[0, none]
    return drawn


def best_splits(node: np.ndarray, code: np.ndarray, weight: np.ndarray, positive: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each node 0, 1, ... the best place to split its rows by their codes: how pure the
    halves are (Gini; -inf if the codes are all equal), and the last code on the left.
    Rows come in order of their nodes, and weights are above 0."""
    if len(node) > 4 * MAX_BINS * (node[-1] + 1):  # many rows a code: add them up first
        cell = node.astype(np.int64) << 8 | code
        weight, positive = np.bincount(cell, weight), np.bincount(cell, positive)
        cell = np.flatnonzero(weight)
        node, code, weight, positive = cell >> 8, cell & 255, weight[cell], positive[cell]
    bits = len(node).bit_length()
    packed = np.sort((node.astype(np.int64) << 8 | code) << bits | np.arange(len(node)))
    row, kind = packed & ((1 << bits) - 1), packed >> bits
    end = np.flatnonzero(np.append(kind[1:] != kind[:-1], True))
    kind = kind[end]
    last = np.append(kind[1:] >> 8 != kind[:-1] >> 8, True)
    of = kind >> 8

    def halves(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sums = np.cumsum(values[row])[end]
        before = np.concatenate([[0.0], sums[last]])
        return sums - before[of], before[of + 1] - sums

    (left, right), (left_1, right_1) = halves(weight), halves(positive)
    right = np.where(last, 1.0, right)
    score = (left_1 ** 2 + (left - left_1) ** 2) / left + (right_1 ** 2 + (right - right_1) ** 2) / right
    score[last] = -np.inf
    best = np.maximum.reduceat(score, np.flatnonzero(np.append(True, last[:-1])))
    top = np.flatnonzero(score == best[of])
    first = top[np.append(True, of[top[1:]] != of[top[:-1]])]
    return best, kind[first] & 255


def choose_splits(node, codes, weight, positive, path, varies, width) -> tuple[np.ndarray, np.ndarray]:
    """The feature and code that split each node best, of the features drawn for it;
    ``codes`` gives a feature's codes by row, for the feature of each row."""
    best, feature, code = np.full(len(path), -np.inf), np.zeros(len(path), np.int64), np.zeros(len(path), np.int64)
    for drawn in drawn_features(path, varies, width):
        score, at = best_splits(node, codes(drawn[node]), weight, positive)
        better = score > best
        best[better], feature[better], code[better] = score[better], drawn[better], at[better]
    return feature, code


def children(path: np.ndarray) -> np.ndarray:
    """The numbers that the random choices of both children of each node follow from."""
    return mixed(np.repeat(path, 2) + np.tile(np.array([1, 2], np.uint64), len(path)))


def grow(codes: np.ndarray, label: np.ndarray, weight: np.ndarray, path: np.uint64, width: int, max_depth: float) -> Nodes:
    """The tree over some rows; ``codes`` has a line for each feature.

    Eight codes at a time are one number, so that a row moves at once."""
    levels, total, depth, n_features = [], 0, 0, len(codes)
    padded = np.zeros((len(label), -(-n_features // 8) * 8), np.uint8)
    padded[:, :n_features] = codes.T
    words = padded.view(np.uint64)
    node, path, positive = np.zeros(len(label), np.int64), np.array([path], np.uint64), weight * label
    while True:
        start = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
        all_, ones = np.add.reduceat(weight, start), np.add.reduceat(positive, start)
        differing = np.bitwise_or.reduceat(words ^ words[start[node]], start, axis=0)
        varies = differing.view(np.uint8)[:, :n_features].T > 0
        splits = (ones > 0) & (ones < all_) & varies.any(axis=0) & (depth < max_depth)
        level = Nodes(np.full(len(start), -1), np.zeros(len(start), np.int64), np.full(len(start), -1), np.round(ones / all_ / SHARE))
        levels.append(level)
        total += len(start)
        if not splits.any():
            return Nodes(*map(np.concatenate, zip(*levels)))
        keep = np.flatnonzero(splits[node])
        words, weight, positive = words[keep], weight[keep], positive[keep]
        node, path = (np.cumsum(splits) - 1)[node[keep]], path[splits]
        flat, first = words.view(np.uint8).ravel(), np.arange(len(node)) * padded.shape[1]
        feature, code = choose_splits(node, lambda f: flat[first + f], weight, positive, path, varies[:, splits], width)
        level.feature[splits], level.code[splits], level.left[splits] = feature, code, total + 2 * np.arange(len(path))
        child = 2 * node + (flat[first + feature[node]] > code[node])
        bits = len(node).bit_length()
        packed = np.sort(child << bits | np.arange(len(node)))
        row, node, path, depth = packed & ((1 << bits) - 1), packed >> bits, children(path), depth + 1
        words, weight, positive = words[row], weight[row], positive[row]


def split_points(features: DataFrame) -> list[list[float]]:
    """Up to MAX_BINS - 1 points for each feature of ``x``: halfway between neighbouring
    values, or between quantiles if there are more values."""
    counts = features.select(F.posexplode("x").alias("feature", "value")).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("times"))
    placed = running_totals(counts, ["feature", "value"], ["times"])
    whole = placed.groupBy("feature").agg(F.count(F.lit(1)).alias("values"), F.min("_pos").alias("first"), F.sum("times").alias("rows"), F.max("times_cum").alias("end"))
    quantile = F.floor((F.col("times_cum") - F.col("end") + F.col("rows") - 1) * MAX_BINS / F.col("rows"))
    cells = placed.join(F.broadcast(whole), "feature").groupBy(
        "feature", F.when(F.col("values") <= MAX_BINS, F.col("_pos") - F.col("first")).otherwise(quantile).alias("cell")).agg(
        F.min("value").alias("low"), F.max("value").alias("high")).toPandas().sort_values(["feature", "cell"])  # at most MAX_BINS rows a feature
    return [((c["high"].to_numpy()[:-1] + c["low"].to_numpy()[1:]) / 2).tolist() for _, c in cells.groupby("feature")]


def coded(x: np.ndarray, points: list[list[float]]) -> np.ndarray:
    return np.column_stack([np.searchsorted(p, column) for p, column in zip(points, x.T)]).astype(np.uint8)


class RandomForest(Estimator):
    """Fits ``n_trees`` trees on ``features`` and the 0/1 column ``label``, each split being
    the best on ``max_features`` random features.  ``points`` are the features' split
    points, if already at hand."""

    def __init__(self, n_trees: int, max_depth: int | None = None, max_features: int = 2, seed: int = 42, weight_col: str | None = None,
                 bootstrap: bool = True, probability_col: str = "probability", points: list[list[float]] | None = None):
        super().__init__()
        self.n_trees, self.max_depth, self.max_features, self.seed = n_trees, np.inf if max_depth is None else max_depth, max_features, seed
        self.weight_col, self.bootstrap, self.probability_col = weight_col, bootstrap, probability_col
        self.points = points

    def _fit(self, df: DataFrame) -> ForestModel:
        weight = F.col(self.weight_col).cast("double") if self.weight_col else F.lit(1.0)
        table = df.select(vector_to_array("features").alias("x"), F.col("label").cast("double").alias("label"), weight.alias("weight")).persist()
        points = self.points or split_points(table)

        def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in (b for b in batches if len(b)):
                yield pd.DataFrame({"codes": [c.tobytes() for c in coded(np.stack(batch["x"]), points)], "label": batch["label"], "weight": batch["weight"]})

        kind = ["codes", "label", "weight"]
        rows = table.mapInPandas(encode, "codes binary, label double, weight double").repartition(busy_tasks(table), *kind).groupBy(*kind).agg(
            F.count(F.lit(1)).alias("n")).withColumn("hash", F.xxhash64(*kind)).persist()
        held = 1 - F.exp(-F.col("n")) if self.bootstrap else F.lit(1.0)  # the chance that a sample has the row
        n_rows = math.ceil(rows.agg(F.sum(held)).first()[0] or 0)
        table.unpersist()
        roots = mixed(np.uint64(self.seed) * np.uint64(1_000_003) + np.arange(self.n_trees, dtype=np.uint64))
        top, path = self._top(rows, n_rows, roots, len(points))
        folder = output_path(df.sparkSession, "forests", uuid.uuid4().hex)
        self._trees(rows, roots, top, path).write.parquet(folder)
        rows.unpersist()
        return ForestModel(folder=folder, points=json.dumps(points), trees=self.n_trees, probabilityCol=self.probability_col)

    def _samples(self, batch: pd.DataFrame, roots: np.ndarray) -> Iterator[tuple]:
        """Each tree with its sample of a batch: codes, labels and weights."""
        codes = np.frombuffer(b"".join(batch["codes"]), np.uint8).reshape(len(batch), -1)
        label, counts, hashes = batch["label"].to_numpy(), batch["n"].to_numpy(), batch["hash"].to_numpy().view(np.uint64)
        weight = np.maximum(np.round(batch["weight"].to_numpy() / WEIGHT), 1) * WEIGHT
        for tree, root in enumerate(roots):
            times = bootstrap(hashes, counts, root) if self.bootstrap else counts
            held = np.flatnonzero(times)
            yield tree, codes[held], label[held], (weight * times)[held]

    def _top(self, rows: DataFrame, n_rows: int, roots: np.ndarray, n_features: int) -> tuple[Nodes, np.ndarray]:
        """All trees down to nodes that one task can grow.  Tree i has its root at i, and a
        node that needs no more growing has ``left`` -2."""
        n = len(roots)
        top, path, size, depth = Nodes(np.full(n, -1), np.zeros(n, int), np.full(n, -1), np.zeros(n, int)), roots, np.full(n, n_rows), np.zeros(n)
        width, bootstrapped = self.max_features, self._samples
        while len(wide := np.flatnonzero((top.left == -1) & (size > TASK_ROWS) & (depth < self.max_depth))[:NODES_AT_ONCE]):
            number = np.full(len(path), -1)
            number[wide] = np.arange(len(wide))

            def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
                found = np.zeros((3, len(wide), n_features, MAX_BINS))
                for batch in (b for b in batches if len(b)):
                    for tree, codes, label, weight in bootstrapped(batch, roots):
                        *_, at = top.steps(codes, np.full(len(codes), tree))
                        ours = np.flatnonzero(number[at] >= 0)
                        for f in range(n_features) if len(ours) else ():
                            nodes, place = np.unique(number[at[ours]], return_inverse=True)
                            key, cells = place * MAX_BINS + codes[ours, f], len(nodes) * MAX_BINS
                            for i, values in enumerate((None, weight[ours], (weight * label)[ours])):
                                found[i, nodes, f] += np.bincount(key, values, cells).reshape(len(nodes), -1)
                yield pd.DataFrame({"node": wide, "sums": [found[:, i].tobytes() for i in range(len(wide))]})

            def split(part: pd.DataFrame) -> pd.DataFrame:
                node = int(part["node"].iloc[0])
                count, weight, positive = sum(np.frombuffer(s).reshape(3, n_features, MAX_BINS) for s in part["sums"])
                all_, ones, varies = weight[0].sum(), positive[0].sum(), (count > 0).sum(axis=1, keepdims=True) > 1
                found = {"node": node, "feature": -1, "code": 0, "share": round(ones / all_ / SHARE) if all_ else 0, "left_rows": 0, "right_rows": 0}
                if 0 < ones < all_ and varies.any():
                    best = -np.inf
                    for f in drawn_features(path[node:node + 1], varies, width)[:, 0]:
                        code = np.flatnonzero(count[f])
                        score, at = best_splits(np.zeros(len(code), int), code, weight[f, code], positive[f, code])
                        if score[0] > best:
                            best = score[0]
                            found |= {"feature": int(f), "code": int(at[0]), "left_rows": int(count[f, :at[0] + 1].sum()), "right_rows": int(count[f, at[0] + 1:].sum())}
                return pd.DataFrame([found])

            splits = rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism).mapInPandas(sums, "node int, sums binary").groupBy("node").applyInPandas(
                split, "node int, feature int, code int, share long, left_rows long, right_rows long").toPandas().sort_values("node")
            done, more = splits[splits["feature"] < 0], splits[splits["feature"] >= 0]
            top.left[done["node"]], top.share[done["node"]] = -2, done["share"]
            at = more["node"].to_numpy()
            top.feature[at], top.code[at], top.left[at], new = more["feature"], more["code"], len(path) + 2 * np.arange(len(at)), 2 * len(at)
            top = Nodes(*(np.concatenate([a, np.full(new, v)]) for a, v in zip(top, (-1, 0, -1, 0))))
            path, depth = np.concatenate([path, children(path[at])]), np.concatenate([depth, np.repeat(depth[at] + 1, 2)])
            size = np.concatenate([size, more[["left_rows", "right_rows"]].to_numpy().ravel()])
        self._depth = depth
        return top, path

    def _trees(self, rows: DataFrame, roots: np.ndarray, top: Nodes, path: np.ndarray) -> DataFrame:
        """The trees, one row each."""
        samples, width, left_over = self._samples, self.max_features, self.max_depth - self._depth
        tasks = min(np.count_nonzero(top.left == -1), max(4 * rows.sparkSession.sparkContext.defaultParallelism, len(path) // 50)) or 1

        def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in (b for b in batches if len(b)):
                out = []
                for tree, codes, label, weight in samples(batch, roots):
                    *_, at = top.steps(codes, np.full(len(codes), tree))
                    for node in np.unique(at) if len(top.left) > len(roots) else [tree] * bool(len(at)):
                        ours = slice(None) if len(top.left) == len(roots) else at == node
                        if top.left[node] == -1:
                            out.append((tree, node, codes[ours].tobytes(), label[ours].astype("u1").tobytes(), weight[ours].tobytes()))
                yield pd.DataFrame(out, columns=["tree", "node", "codes", "label", "weight"])

        def finish(part: pd.DataFrame) -> pd.DataFrame:
            label, weight = np.frombuffer(b"".join(part["label"]), "u1"), np.frombuffer(b"".join(part["weight"]))
            codes = np.frombuffer(b"".join(part["codes"]), "u1").reshape(len(label), -1).T
            node = int(part["node"].iloc[0])
            grown = grow(codes, label, weight, path[node], width, left_over[node])
            return pd.DataFrame([(part["tree"].iloc[0], node, *grown.packed())], columns=["tree", "node", "feature", "code", "left", "share"])

        def join(part: pd.DataFrame) -> pd.DataFrame:
            """Hang what was grown from one tree's nodes below its top."""
            tree = int(part["tree"].iloc[0])
            order, below = [tree], {}
            for node in order:
                if top.feature[node] >= 0:
                    below[node] = len(order)
                    order += [top.left[node], top.left[node] + 1]
            whole = [Nodes(*(a[order].copy() for a in top))]
            whole[0].left[:] = [below.get(node, -1) for node in order]
            total = len(order)
            for row in part.sort_values("node").itertuples():
                grown = unpacked(row.feature, row.code, row.left, row.share)
                grown = grown._replace(left=np.where(grown.left < 0, -1, grown.left + total - 1))
                for a, b in zip(whole[0], grown):
                    a[order.index(row.node)] = b[0]
                whole.append(Nodes(*(a[1:] for a in grown)))
                total += len(grown.left) - 1
            return pd.DataFrame([(tree, *Nodes(*map(np.concatenate, zip(*whole))).packed())], columns=["tree", "feature", "code", "left", "share"])

        grown = rows.mapInPandas(deal, "tree int, node int, codes binary, label binary, weight binary").repartition(int(tasks), "tree", "node").groupBy(
            "tree", "node").applyInPandas(finish, TREE.replace("tree int", "tree int, node int"))
        return grown.drop("node") if len(top.left) == len(roots) else grown.groupBy("tree").applyInPandas(join, TREE)


def probabilities(folder: str, codes: np.ndarray, depths: list[float], sizes: list[int]) -> np.ndarray:
    """Class-1 probabilities (row, depth, size) of the forests that result from cutting
    the trees at each depth and taking only the first trees."""
    fs, path = file_system(folder)
    sums, trees = np.zeros((len(codes), len(depths), len(sizes))), np.zeros(len(sizes))
    for info in fs.get_file_info(pyarrow.fs.FileSelector(path)) if len(codes) else ():
        if not info.path.endswith(".parquet"):
            continue
        with fs.open_input_file(info.path) as file:
            for batch in pq.ParquetFile(file).iter_batches(1):
                tree, *columns = (batch.column(c)[0].as_py() for c in ("tree", "feature", "code", "left", "share"))
                nodes, within = unpacked(*columns), np.array(sizes) > tree
                if not within.any():
                    continue
                trees += within
                shares = np.zeros((len(codes), len(depths)))
                for depth, at in enumerate(nodes.steps(codes, np.zeros(len(codes), np.int64))):
                    for i in (i for i, d in enumerate(depths) if d == depth):
                        shares[:, i] = nodes.share[at]
                for i in (i for i, d in enumerate(depths) if d > depth):
                    shares[:, i] = nodes.share[at]
                sums[:, :, within] += shares[:, :, None]
    return sums * SHARE / np.maximum(trees, 1)


class _ForestWriter(MLWriter):
    def __init__(self, model: ForestModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        self.sparkSession.read.parquet(self.model.getOrDefault("folder")).write.parquet(f"{path}/trees")


class _ForestReader(DefaultParamsReader):
    def load(self, path: str) -> ForestModel:
        return super().load(path)._set(folder=f"{path}/trees")


class ForestModel(Model, MLReadable, MLWritable):
    """A fitted forest; adds the probabilities of both classes."""

    folder = Param(Params._dummy(), "folder", "where the table of trees is", TypeConverters.toString)
    points = Param(Params._dummy(), "points", "split points by feature, as JSON", TypeConverters.toString)
    trees = Param(Params._dummy(), "trees", "number of trees", TypeConverters.toInt)
    probabilityCol = Param(Params._dummy(), "probabilityCol", "output column", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, folder=None, points=None, trees=None, probabilityCol="probability"):
        super().__init__()
        self._set(**self._input_kwargs)

    @property
    def getNumTrees(self) -> int:
        return self.getOrDefault(self.trees)

    def write(self) -> MLWriter:
        return _ForestWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ForestReader(cls)

    def cut_probabilities(self, depths: list[float], sizes: list[int]):
        """A function from features to ``probabilities``, which tasks can call."""
        folder, points = self.getOrDefault(self.folder), json.loads(self.getOrDefault(self.points))
        return lambda x: probabilities(folder, coded(x, points), depths, sizes)

    def _transform(self, df: DataFrame) -> DataFrame:
        of_class_1 = self.cut_probabilities([np.inf], [self.getNumTrees])

        @F.pandas_udf("array<double>")
        def both(x: pd.Series) -> pd.Series:
            p = of_class_1(np.stack(x))[:, 0, 0] if len(x) else np.zeros(0)
            return pd.Series(list(np.column_stack([1 - p, p])))

        return df.withColumn(self.getOrDefault(self.probabilityCol), array_to_vector(both(vector_to_array("features"))))
