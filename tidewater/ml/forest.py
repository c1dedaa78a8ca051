"""Random forest regression with grid search, trained level by level using Spark aggregations.

A tree only needs the sample count and label sum of each distinct feature vector. At each level, Spark aggregates
these by node, feature and value, finds each node's best split using cumulative sums, and routes the feature vectors
to the child nodes. All trees for all folds are trained in the same passes, and features are not binned.

A greedy tree that stops early is a pruned version of the full tree, so one deep tree covers every `max_depth` and
`min_split_rows` in the grid. Different `min_leaf_rows` values also share a node until their best splits diverge.
MLlib's random forest has no minimum split size, bins its features, and would scan the table at every level of every
forest in the search.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.ml.features import score_rows
from tidewater.operators.columns import union_by_name
from tidewater.storage.files import Folder
from tidewater.storage.scratch import materialize
from tidewater.storage.tables import StoredTable

# Bounds the size of each tree, since the fitted forest is collected to the driver and sent to the scoring tasks.
MAX_DEPTH = 14

# Sentinel `held_out` value for trees trained on all folds.
_NO_FOLD = -1
# `limits` is a bitmask of the `min_leaf_rows` values that share a node. `position` uses heap indexing: the root is 1
# and the children of n are 2n and 2n + 1.
_NODE_KEY = ["tree", "held_out", "limits", "position"]
_POISSON_CDF = list(
    accumulate(math.exp(-1) / math.factorial(draws) for draws in range(12))
)


class TreeParams(NamedTuple):
    """Hyperparameters that limit tree growth. Row counts include duplicates in the bootstrap sample."""

    max_depth: int
    min_split_rows: int
    min_leaf_rows: int

    def check(self) -> None:
        """Raise ValueError unless all values are positive and `max_depth` is at most `MAX_DEPTH`."""
        if min(self) < 1 or self.max_depth > MAX_DEPTH:
            raise ValueError(
                f"limits must be positive and the depth at most {MAX_DEPTH}, unlike {self}"
            )


@dataclass(frozen=True)
class RandomForestModel:
    """A fitted random forest regressor.

    Each row of `nodes` holds a node's `tree`, `position` and `mean`, plus the `feature` and `threshold` of its
    parent's split.
    """

    features: list[str]
    setting: TreeParams
    nodes: DataFrame

    def transform(self, df: DataFrame, output_col: str = "estimate") -> DataFrame:
        """Add the mean prediction across all trees to every row."""
        nodes = self.nodes.toArrow().to_pandas()
        tree_ids, tree_indices = np.unique(nodes["tree"], return_inverse=True)
        shape = len(tree_ids), 2 << self.setting.max_depth
        means = np.zeros(shape)
        features = np.zeros(shape, int)
        thresholds = np.full(shape, np.nan)
        means[tree_indices, nodes["position"]] = nodes["mean"]
        features[tree_indices, nodes["position"] // 2] = nodes["feature"].fillna(0)
        thresholds[tree_indices, nodes["position"] // 2] = nodes["threshold"]
        max_depth = self.setting.max_depth

        def predict(x: np.ndarray) -> np.ndarray:
            row_indices = np.arange(len(x))
            prediction_sums = np.zeros(len(x))
            for mean, feature, threshold in zip(means, features, thresholds):
                node = np.ones(len(x), int)
                for _ in range(max_depth):
                    child = 2 * node + (x[row_indices, feature[node]] > threshold[node])
                    node = np.where(np.isnan(threshold[node]), node, child)
                prediction_sums += mean[node]
            return (
                prediction_sums / len(means) if len(means) else np.full(len(x), np.nan)
            )

        return score_rows(df, self.features, predict, output_col)

    def save(self, folder: str) -> None:
        """Save the nodes, feature names and hyperparameters."""
        spark = self.nodes.sparkSession
        StoredTable(spark, f"{folder}/nodes").replace(self.nodes)
        Folder(spark, folder).write_json(
            "forest.json",
            {"features": self.features, "setting": self.setting._asdict()},
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> RandomForestModel:
        """Load a saved model."""
        metadata = Folder(spark, folder).read_json("forest.json")
        return cls(
            metadata["features"],
            TreeParams(**metadata["setting"]),
            StoredTable(spark, f"{folder}/nodes").read(),
        )


def bootstrap(df: DataFrame, key: str, trees: int, seed: int) -> DataFrame:
    """Replicate each row once per `tree` and add `drawn`, a Poisson(1) sample weight derived from a hash of its key."""
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key, "tree"), 11) / 2**53
    replicated = df.withColumn(
        "tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1)))
    ).withColumn("drawn", uniform)
    return replicated.withColumn(
        "drawn",
        F.expr(" + ".join(f"int(drawn >= {cutoff!r}D)" for cutoff in _POISSON_CDF)),
    )


class ForestGridSearch:
    """Grid search that trains, for each parameter set, one forest per held-out fold and one on all `folds`.

    The training data must have a unique `key`, a `fold` column, and no missing features or labels.
    """

    def __init__(
        self,
        train_df: DataFrame,
        key: str,
        features: Sequence[str],
        label: str,
        folds: Sequence[int],
        param_grid: Sequence[TreeParams],
        trees: int = 100,
        seed: int = 42,
    ):
        for params in param_grid:
            params.check()
        self._features = list(features)
        self._grid = list(param_grid)
        self._x = [f"x{i}" for i in range(len(features))]
        self._leaf_limits = sorted({params.min_leaf_rows for params in param_grid})
        numeric_columns = (
            F.col(name).cast("double").alias(alias)
            for name, alias in zip([*features, label], [*self._x, "y"])
        )
        rows = train_df.select(F.col(key).alias("key"), "fold", *numeric_columns)
        # Co-locate rows with identical features so map-side aggregation shrinks the samples before the shuffle.
        num_partitions = int(
            train_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        self._rows = materialize(
            rows.repartitionByRange(num_partitions, *self._x, "key")
        )

        self._cells = [materialize(self._samples(folds, trees, seed))]
        self._splits: list[DataFrame] = []
        for _ in range(max(params.max_depth for params in param_grid)):
            self._splits.append(materialize(self._best_splits(self._cells[-1])))
            self._cells.append(
                materialize(self._moved(self._cells[-1], self._splits[-1]))
            )

    def cross_validate(self) -> dict[TreeParams, float | None]:
        """Return each parameter set's held-out mean squared error, averaged over the folds.

        A tree's prediction is its root mean plus the change in mean at each split on the decision path, down to where
        the parameter set stops the tree.
        """
        levels = (
            vectors.withColumn("depth", F.lit(depth))
            for depth, vectors in enumerate(self._cells)
            if depth
        )
        node_rows_cap = max(params.min_split_rows for params in self._grid)
        group_keys = ["fold", *self._x]
        deltas = (
            union_by_name(levels)
            .where("judged")
            .withColumns(
                {
                    "fold": F.col("held_out"),
                    "node_rows": F.least("node_rows", F.lit(node_rows_cap)),
                }
            )
            .groupBy(*group_keys, "depth", "node_rows", "limits")
            .agg(F.sum("step").alias("step"))
        )
        delta_sums = (
            F.sum(F.when(self._allows(params), F.col("step"))) for params in self._grid
        )
        path_deltas = deltas.groupBy(group_keys).agg(
            F.array(*delta_sums).alias("steps")
        )
        roots = self._roots().groupBy(F.col("held_out").alias("fold"))
        roots = roots.agg(F.sum("mean").alias("means"), F.count("*").alias("trees"))
        label_stats = self._rows.groupBy(group_keys).agg(
            *map(F.expr, ["count(*) AS n", "avg(y) AS y", "var_pop(y) AS variance"])
        )
        fold_errors = (
            label_stats.join(roots, "fold")
            .join(path_deltas, group_keys, "left")
            .selectExpr("*", f"explode(sequence(0, {len(self._grid) - 1})) AS setting")
            .selectExpr(
                "*", "(means + coalesce(steps[setting], 0)) / trees AS estimate"
            )
            .groupBy("setting", "fold")
            .agg(F.expr("sum(n * (variance + pow(y - estimate, 2))) / sum(n) AS mse"))
        )
        mse_by_index = dict(fold_errors.groupBy("setting").avg("mse").collect())
        return {params: mse_by_index.get(i) for i, params in enumerate(self._grid)}

    def forest(self, params: TreeParams) -> RandomForestModel:
        """Return the model trained on all folds for one parameter set from the grid."""
        levels = (
            splits.withColumn("depth", F.lit(depth))
            for depth, splits in enumerate(self._splits, 1)
        )
        splits = union_by_name(levels).where(self._allows(params))
        children_expr = "stack(2, 2 * position, left_mean, 2 * position + 1, right_mean) AS (position, mean)"
        roots = self._roots().withColumn("position", F.lit(1))
        nodes = union_by_name(
            [
                roots,
                splits.selectExpr(
                    "tree", "held_out", "feature", "threshold", children_expr
                ),
            ]
        )
        model_nodes = nodes.where(F.col("held_out") == _NO_FOLD).drop("held_out")
        return RandomForestModel(
            self._features, params, materialize(model_nodes.repartition("tree"))
        )

    def _allows(self, params: TreeParams) -> Column:
        bit = 1 << self._leaf_limits.index(params.min_leaf_rows)
        return F.expr(
            f"depth <= {params.max_depth} AND node_rows >= {params.min_split_rows} AND limits & {bit} > 0"
        )

    def _roots(self) -> DataFrame:
        sampled = self._cells[0].where("drawn > 0")
        return sampled.groupBy("tree", "held_out").agg(
            F.expr("sum(total) / sum(drawn) AS mean")
        )

    def _samples(self, folds: Sequence[int], trees: int, seed: int) -> DataFrame:
        """Return each root's feature vectors: those sampled for training (`drawn`) and those held out (`judged`)."""
        agg_exprs, stack_args = [], []
        for i, fold in enumerate([*folds, _NO_FOLD]):
            agg_exprs += [
                f"sum(IF(fold = {fold}, 0, {name})) AS {name}{i}"
                for name in ("drawn", "total")
            ]
            agg_exprs.append(f"any(fold = {fold}) AS judged{i}")
            stack_args.append(f"{fold}, drawn{i}, total{i}, judged{i}")
        stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (held_out, drawn, total, judged)"
        root_exprs = f"{(1 << len(self._leaf_limits)) - 1} AS limits", "1 AS position"
        vectors = bootstrap(self._rows, "key", trees, seed).groupBy(
            "tree", *self._x, "fold"
        )
        vectors = vectors.agg(
            F.expr("sum(drawn) AS drawn"), F.expr("sum(drawn * y) AS total")
        )
        vectors = vectors.groupBy("tree", *self._x).agg(*map(F.expr, agg_exprs))
        return vectors.selectExpr("tree", *root_exprs, *self._x, stack_expr).where(
            "drawn > 0 OR judged"
        )

    def _best_splits(self, vectors: DataFrame) -> DataFrame:
        """Find the split that minimises squared error for each node and `min_leaf_rows` value.

        Values that choose the same split share one row, identified by the `limits` bitmask. Ties are broken by the
        first feature, then the lowest threshold.
        """
        window = f"PARTITION BY {', '.join(_NODE_KEY)}, feature ORDER BY value"
        running_frame = "ROWS UNBOUNDED PRECEDING"
        full_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        candidates = (
            vectors.where("drawn > 0")
            .selectExpr(
                *_NODE_KEY,
                "drawn",
                "total",
                f"posexplode(array({', '.join(self._x)})) AS (feature, value)",
            )
            .groupBy(*_NODE_KEY, "feature", "value")
            .agg(F.sum("drawn").alias("drawn"), F.sum("total").alias("total"))
            .repartition(*_NODE_KEY)
            .selectExpr(
                *_NODE_KEY,
                "feature",
                f"(value + lead(value) OVER ({window})) / 2 AS threshold",
                f"sum(drawn) OVER ({window} {running_frame}) AS left_rows",
                f"sum(total) OVER ({window} {running_frame}) AS left_total",
                f"sum(drawn) OVER ({window} {full_frame}) AS node_rows",
                f"sum(total) OVER ({window} {full_frame}) AS node_total",
            )
            .where("threshold IS NOT NULL")
        )
        split_expr = """struct(
            -pow(left_total * node_rows - left_rows * node_total, 2) / left_rows / (node_rows - left_rows) AS loss,
            feature, threshold, node_rows, node_total / node_rows AS mean,
            left_total / left_rows AS left_mean, (node_total - left_total) / (node_rows - left_rows) AS right_mean)"""
        leaf_size_check = (
            "limits & {} > 0 AND least(left_rows, node_rows - left_rows) >= {}"
        )
        leaf_sizes = {1 << i: size for i, size in enumerate(self._leaf_limits)}
        best_exprs = (
            f"min(IF({leaf_size_check.format(bit, size)}, split, NULL)) AS best{bit}"
            for bit, size in leaf_sizes.items()
        )
        same_split_masks = {
            bit: " + ".join(
                f"IF(best{other} = best{bit}, {other}, 0)" for other in leaf_sizes
            )
            for bit in leaf_sizes
        }
        stack_args = ", ".join(
            f"{bit}, {same_split_masks[bit]}, best{bit}" for bit in leaf_sizes
        )
        return (
            candidates.withColumn("split", F.expr(split_expr))
            .groupBy(_NODE_KEY)
            .agg(*map(F.expr, best_exprs))
            .selectExpr(
                *_NODE_KEY,
                f"stack({len(leaf_sizes)}, {stack_args}) AS (bit, agreeing, split)",
            )
            .where("agreeing & -agreeing = bit")
            .selectExpr(
                "tree",
                "held_out",
                "position",
                "limits AS node_limits",
                "agreeing AS limits",
                "split.*",
            )
        )

    def _moved(self, vectors: DataFrame, splits: DataFrame) -> DataFrame:
        """Route each split node's feature vectors to its children, adding `step` (child mean minus parent mean)."""
        vectors = vectors.select(
            *_NODE_KEY, *self._x, "drawn", "total", "judged"
        ).withColumnRenamed("limits", "node_limits")
        joined = vectors.join(
            splits.hint("shuffle_hash"), ["tree", "held_out", "node_limits", "position"]
        )
        is_right = f"array({', '.join(self._x)})[feature] > threshold"
        child_exprs = (
            f"2 * position + int({is_right}) AS position",
            f"IF({is_right}, right_mean, left_mean) - mean AS step",
        )
        passthrough_columns = (
            "tree",
            "held_out",
            "limits",
            *self._x,
            "drawn",
            "total",
            "judged",
            "node_rows",
        )
        return joined.selectExpr(*passthrough_columns, *child_exprs)


def select_best_params(errors: dict[TreeParams, float | None]) -> TreeParams:
    """Return the parameter set with the lowest error. Ties within floating-point noise go to the first."""
    return min(
        errors,
        key=lambda params: (
            np.inf if errors[params] is None else np.float32(errors[params])
        ),
    )
