"""Gradient-boosted trees for several classes, with early stopping on Cohen's kappa.

MLlib's boosting knows only two classes, rejects missing values and cannot stop on a metric with patience. It
also runs a job for every model, class and tree level: 165 per round for the ensemble's ten models. Here one
tree serves all classes, and a round of all models is one job, see :mod:`quartercast.ml.passes`. Every pass
over the rows deepens several trees by a level each and so finishes the oldest. Leaf scores always come from
up-to-date gradients; only the choice of the upper splits is a few small steps old.
"""

import math
from collections.abc import Callable, Sequence
from contextlib import closing
from functools import cache
from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.param import TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartercast.errors import MissingInputError
from quartercast.functions.matrices import kappa_from_confusion, softmax
from quartercast.ml.binning import EdgeSample
from quartercast.ml.columns import FOLD, class_count, with_fold, with_prediction
from quartercast.ml.compiled import CompiledRows
from quartercast.ml.gradients import Step
from quartercast.ml.jvm import compiled_passes
from quartercast.ml.params import ParamsPersistenceMixin, param
from quartercast.ml.passes import DEFAULT_LAYOUT, BoostingRows, Layout, StepResult
from quartercast.ml.predictors import Predictor, SwapPredictor, mean_prediction
from quartercast.ml.trees import (
    EMPTY_TREE,
    Forest,
    TreeGrowthParams,
    Tree,
    swapped_margins,
)
from quartercast.operators.splits import TRAIN, VALIDATION
from quartercast.operators.stopping import PATIENCE


class CurvePoint(NamedTuple):
    """How rounds 0 to ``iter`` do on one split."""

    split: str
    iter: int
    n: int
    kappa: float | None
    log_loss: float


class BoostedTreesClassifier(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Fits softmax boosting to ``features``, ``target`` and ``row_hash``, given its params as keywords.

    Rows whose ``fold`` is null are not fitted. They are scored after each round: fitting stops once their
    kappa has not risen for ``patience`` rounds, and the model keeps the rounds up to the best.
    """

    maxIter = param("maxIter", "most rounds to fit", TypeConverters.toInt)
    maxDepth = param(
        "maxDepth", "levels of splits in a tree, from 1 to 10", TypeConverters.toInt
    )
    maxLeaves = param(
        "maxLeaves", "most leaves in a tree; 0 for no limit", TypeConverters.toInt
    )
    maxBins = param(
        "maxBins",
        "bins per feature, one of them for nulls; from 3 to 256",
        TypeConverters.toInt,
    )
    binSampleRows = param(
        "binSampleRows",
        "most rows whose quantiles place the bins",
        TypeConverters.toInt,
    )
    symmetric = param(
        "symmetric",
        "whether all nodes of a level share one split",
        TypeConverters.toBoolean,
    )
    minLeafWeight = param(
        "minLeafWeight",
        "least curvature in a leaf; a row has about 0.3",
        TypeConverters.toFloat,
    )
    l1 = param("l1", "L1 penalty on leaf scores", TypeConverters.toFloat)
    l2 = param("l2", "L2 penalty on leaf scores", TypeConverters.toFloat)
    stepSize = param("stepSize", "learning rate", TypeConverters.toFloat)
    rowFraction = param(
        "rowFraction",
        "share of the rows that each pass learns from",
        TypeConverters.toFloat,
    )
    featureFraction = param(
        "featureFraction",
        "share of the features tried per level",
        TypeConverters.toFloat,
    )
    patience = param(
        "patience",
        "rounds to go on without a better validation kappa",
        TypeConverters.toInt,
    )
    numClasses = param(
        "numClasses", "number of classes; 0 to go by the targets", TypeConverters.toInt
    )
    seed = param("seed", "seed for sampling rows and features", TypeConverters.toInt)

    def __init__(self, **params):
        super().__init__()
        self._setDefault(
            maxIter=100, maxDepth=5, maxLeaves=0, symmetric=False, minLeafWeight=4.0
        )
        self._setDefault(
            l1=0.0, l2=1.0, stepSize=0.1, rowFraction=1.0, featureFraction=1.0
        )
        self._setDefault(
            maxBins=32, binSampleRows=50_000, patience=PATIENCE, numClasses=0, seed=0
        )
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> "BoostedTreesModel":
        return self.fit_together(
            dataset, [(self, None)], self.getOrDefault(self.numClasses)
        )[0]

    @staticmethod
    def fit_together(
        examples: DataFrame,
        requests: Sequence[tuple["BoostedTreesClassifier", int | None]],
        classes: int | None = None,
        layout: Layout = DEFAULT_LAYOUT,
    ) -> list["BoostedTreesModel"]:
        """Fit a model for each pair of learner and fold to leave out. The fits share every pass over the rows."""
        examples = with_fold(examples)
        row_count, trained_on = examples.agg(F.count("*"), F.count(FOLD)).first()
        if not trained_on:
            raise MissingInputError("there are no training rows")
        sample_rows = max(
            learner.getOrDefault("binSampleRows") for learner, _ in requests
        )
        edges_without = cache(EdgeSample.draw(examples, trained_on, sample_rows).edges)
        fits = [
            _FitState(learner, held_out, edges_without)
            for learner, held_out in requests
        ]

        edges = [fit.edges for fit in fits]
        folds = [held_out for _, held_out in requests]
        rows_type = (
            CompiledRows
            if compiled_passes(examples.sparkSession.sparkContext)
            else BoostingRows
        )
        with closing(
            rows_type(
                examples,
                row_count,
                edges,
                folds,
                class_count(examples, classes),
                layout,
            )
        ) as rows:
            for passes in count():
                running = {
                    number: fit for number, fit in enumerate(fits) if fit.is_running
                }
                if not running:
                    return [fit.model() for fit in fits]
                checkpoint = passes % layout.passes_per_checkpoint == 0
                if passes and (
                    checkpoint
                    or passes % (layout.passes_per_update or rows.passes_per_update)
                    == 0
                ):
                    recent = {
                        number: fit.hand_over_recent()
                        for number, fit in running.items()
                    }
                    rows.update_margins(recent, checkpoint)
                outcomes = rows.run_pass(
                    {number: fit.next_step() for number, fit in running.items()}
                )
                for number, fit in running.items():
                    fit.take(outcomes[number])


class BoostedTreesModel(Model, ParamsPersistenceMixin):
    """Adds ``probability`` and ``prediction`` to rows that have ``features``. Works on streams too."""

    treeLists = param(
        "treeLists", "features, thresholds and leaf scores of each kept tree"
    )
    curvePoints = param(
        "curvePoints", "kappa and loss after every fitted round, kept or not"
    )

    @property
    def trees(self) -> list[Tree]:
        """The trees of rounds 0 to ``best_round``, with thresholds in the features' own units."""
        return list(map(Tree.from_lists, self.getOrDefault(self.treeLists)))

    @property
    def best_round(self) -> int:
        """The last round that the model uses, from 0."""
        return len(self.getOrDefault(self.treeLists)) - 1

    @property
    def curve(self) -> list[CurvePoint]:
        """The learning curve, measured on all training and all validation rows."""
        return [CurvePoint(*point) for point in self.getOrDefault(self.curvePoints)]

    def predictor(self) -> Predictor:
        """The model as a function that tasks can apply."""
        forest = Forest.of(self.getOrDefault(self.treeLists))
        return lambda by_feature: softmax(forest.margins(by_feature))

    def swap_predictor(self) -> SwapPredictor:
        """The same for examples of which one feature at a time is swapped."""
        trees = self.trees
        return lambda own, lent: softmax(swapped_margins(trees, own, lent))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_prediction(dataset, mean_prediction([self.predictor()]))


class _FitState:
    """One fit between passes. Until the end, tree thresholds are bin numbers."""

    def __init__(
        self,
        learner: BoostedTreesClassifier,
        held_out: int | None,
        edges_without: Callable,
    ):
        self._setting = learner.getOrDefault
        self._held_out = held_out
        if self._setting("maxIter") < 1 or not 1 <= self._setting("maxDepth") <= 10:
            raise ValueError("maxIter must be at least 1, and maxDepth from 1 to 10")
        if not 3 <= self._setting("maxBins") <= 256:
            raise ValueError("maxBins must be from 3 to 256")
        self.edges = edges_without(held_out, self._setting("maxBins"))
        self._random = np.random.default_rng(self._setting("seed"))
        self._finished: list[Tree] = []
        self._growing: list[Tree] = []
        self._curve: list[CurvePoint] = []
        self._best: CurvePoint | None = None
        self._stored = 0
        self.is_running = True

    def next_step(self) -> Step:
        """Start another tree, unless the round limit is reached, and draw this pass's features and rows."""
        if len(self._finished) + len(self._growing) < self._setting("maxIter"):
            self._growing.append(EMPTY_TREE)
        width = len(self.edges)
        tried = max(1, round(width * self._setting("featureFraction")))
        return Step(
            self._held_out,
            recent=self._finished[self._stored :],
            growing=self._growing,
            candidates=[
                np.sort(self._random.choice(width, tried, replace=False))
                for _ in self._growing
            ],
            row_fraction=self._setting("rowFraction"),
            row_salt=int(self._random.integers(2**63)),
            rules=TreeGrowthParams(*map(self._setting, TreeGrowthParams._fields)),
        )

    def take(self, outcome: StepResult) -> None:
        """Extend the curve, decide whether to go on, and finish the oldest tree if it is deep enough."""
        if self._finished:
            last_round = len(self._finished) - 1
            for split, confusion, loss in zip(
                (TRAIN, VALIDATION), outcome.confusion, outcome.loss, strict=True
            ):
                n = int(confusion.sum())
                kappa = float(kappa_from_confusion(confusion))
                if n:
                    self._curve.append(
                        CurvePoint(
                            split,
                            last_round,
                            n,
                            None if math.isnan(kappa) else kappa,
                            loss / n,
                        )
                    )
                if split == VALIDATION and kappa > (
                    self._best.kappa if self._best else -math.inf
                ):
                    self._best = self._curve[-1]
            self.is_running = bool(
                outcome.grown
            ) and last_round - self._best_round() < self._setting("patience")
        self._growing = outcome.grown
        if self.is_running and self._growing[0].depth == self._setting("maxDepth"):
            self._finished.append(self._growing.pop(0))

    def hand_over_recent(self) -> list[Tree]:
        """The trees that the stored margins lack, which count as stored from now on."""
        recent, self._stored = self._finished[self._stored :], len(self._finished)
        return recent

    def _best_round(self) -> int:
        """The earliest round with the highest validation kappa, or the last if there is nothing to go by."""
        return self._best.iter if self._best else len(self._finished) - 1

    def model(self) -> BoostedTreesModel:
        kept = self._finished[: self._best_round() + 1]
        trees = [
            tree._replace(thresholds=self.edges[tree.features, tree.thresholds])
            for tree in kept
        ]
        return BoostedTreesModel()._set(
            treeLists=list(map(Tree.as_lists, trees)), curvePoints=self._curve
        )
