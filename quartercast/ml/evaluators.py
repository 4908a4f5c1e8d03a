"""Cohen's kappa evaluator for MLlib's tuning tools, since no built-in evaluator supports this metric."""

from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param import TypeConverters
from pyspark.ml.param.shared import HasLabelCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartercast.functions.metrics import cohen_kappa
from quartercast.ml.columns import TARGET, class_count
from quartercast.ml.params import param


class KappaEvaluator(
    Evaluator,
    HasLabelCol,
    HasPredictionCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Evaluate unweighted kappa on zero-based labels, e.g. for ``CrossValidator``. Returns NaN if it is undefined."""

    numClasses = param(
        "numClasses", "number of classes; 0 to go by the labels", TypeConverters.toInt
    )

    def __init__(self, **params):
        super().__init__()
        self._setDefault(labelCol=TARGET, numClasses=0)
        self._set(**params)

    def _evaluate(self, dataset: DataFrame) -> float:
        label = F.col(self.getLabelCol())
        prediction = F.col(self.getPredictionCol())
        num_classes = class_count(
            dataset.select(label.cast("int").alias(TARGET)),
            self.getOrDefault(self.numClasses),
        )
        kappa = dataset.agg(cohen_kappa(label, prediction, range(num_classes))).first()[
            0
        ]
        return float("nan") if kappa is None else kappa
