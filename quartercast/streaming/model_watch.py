"""Streaming jobs for model monitoring: evaluation metrics and early stopping of training runs."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from quartercast.functions import metrics
from quartercast.functions.banking import LABELS, valid_label_or_null
from quartercast.operators.evaluation import PRED
from quartercast.operators.records import nan_to_null, union_by_name
from quartercast.operators.stopping import PATIENCE
from quartercast.plans.fold_scores import (
    FAMILY,
    FOLD_MODEL_KEY,
    SCORED_QUARTER,
    STAGE,
    unpack_probabilities,
    with_pred,
)
from quartercast.plans.labels import LABEL
from quartercast.plans.run_logs import (
    ITERATION,
    RUN,
    STOPPING_METRIC,
    find_run_stopping_points,
)
from quartercast.sources.extracts import clean_keyed_rows
from quartercast.sources.feeds import FILE_QUARTER, KEY, ROW_ID
from quartercast.sources.keyed_tables import KeyedTable
from quartercast.sources.scratch import cached
from quartercast.streaming.job import StreamJob
from quartercast.streaming.revisions import (
    AFTER,
    RetractableTotals,
    RecordAggregator,
    assign_group_ids,
    revisions,
    state_buckets,
)

_CONFUSION_CELL_KEY = [STAGE, FAMILY, LABEL, PRED]


def _count_confusion_cells(records: pa.Table) -> pa.Table:
    """Match each score to its customer's label and count the rows per confusion matrix cell.

    Records without a fold model are labels. Invalid records are kept as nulls so they still supersede older rows.
    """
    customer_ids = assign_group_ids(records, [KEY])
    labelled_indices = np.flatnonzero(records[LABEL].is_valid())
    label_index_by_customer = np.full(len(records), -1)
    label_index_by_customer[customer_ids[labelled_indices]] = labelled_indices
    label_indices = label_index_by_customer[customer_ids]
    labels = records[LABEL].take(pa.array(label_indices, mask=label_indices < 0))
    cells = (
        records.drop_columns(LABEL)
        .append_column(LABEL, labels)
        .select(_CONFUSION_CELL_KEY)
        .drop_null()
    )
    _, first_indices, counts = np.unique(
        assign_group_ids(cells, _CONFUSION_CELL_KEY),
        return_index=True,
        return_counts=True,
    )
    return cells.take(first_indices).append_column("n", pa.array(counts, pa.int64()))


class RunningKappa(StreamJob):
    """Maintain accuracy and kappa per stage and family, handling out-of-order and corrected scores and labels.

    Confusion matrices are stored as running totals. Each micro-batch recounts only the customers it contains,
    inside the stateful operator, so only counts are emitted.
    """

    def __init__(self, spark: SparkSession, folder: str, quarter: int = SCORED_QUARTER):
        super().__init__(spark, folder)
        self._quarter = quarter
        self._confusion = RetractableTotals(
            spark,
            folder,
            _CONFUSION_CELL_KEY,
            lambda cells: cells.drop(AFTER),
            self._measures,
        )

    @staticmethod
    def _measures(cells: DataFrame) -> DataFrame:
        metric_args = F.col(LABEL), F.col(PRED), LABELS, F.col("n")
        agg_exprs = [
            F.sum("n").alias("n"),
            metrics.accuracy(*metric_args).alias("accuracy"),
            metrics.cohen_kappa(*metric_args).alias("kappa"),
        ]
        return cells.groupBy(STAGE, FAMILY).agg(*agg_exprs).filter("n > 0")

    def sinks(
        self, scores: DataFrame, labels: DataFrame
    ) -> Mapping[str, DataStreamWriter]:
        predictions = with_pred(unpack_probabilities(scores)).select(
            KEY, *FOLD_MODEL_KEY, ROW_ID, PRED
        )
        quarter_labels = labels.filter(F.col(FILE_QUARTER) == self._quarter)
        true_labels = quarter_labels.select(
            KEY, ROW_ID, valid_label_or_null(F.col(LABEL)).alias(LABEL)
        )
        records = clean_keyed_rows(union_by_name([predictions, true_labels]))
        num_buckets = state_buckets(self.spark, self.folder)
        aggregator = RecordAggregator(
            StructType([records.schema[name] for name in _CONFUSION_CELL_KEY]).add(
                "n", "long"
            ),
            _count_confusion_cells,
        )
        return {
            "result": self._confusion.sink(
                revisions(records, [KEY], FOLD_MODEL_KEY, num_buckets, aggregator)
            )
        }

    def result(self) -> DataFrame:
        return self._confusion.result.read()


class EarlyStoppingMonitor(StreamJob):
    """Track boosting runs that have not improved for ``patience`` iterations, and how much longer they ran.

    A late or corrected iteration can change a run's stopping point or remove it from the result, so each
    micro-batch recomputes the runs it affects. The state for a run is one score per iteration.
    """

    def __init__(self, spark: SparkSession, folder: str, patience: int = PATIENCE):
        super().__init__(spark, folder)
        self._patience = patience
        self._endings = KeyedTable(spark, f"{folder}/result", [RUN])

    def _add_batch(self, changes: DataFrame, _: int) -> None:
        with cached(changes.filter(AFTER).drop(AFTER)) as logs:
            # The left join also clears runs whose scores have all been corrected to null.
            self._endings.upsert(
                logs.select(RUN)
                .distinct()
                .join(find_run_stopping_points(logs, self._patience), RUN, "left")
            )

    def sinks(self, logs: DataFrame) -> Mapping[str, DataStreamWriter]:
        scores = nan_to_null(logs.select(RUN, ITERATION, ROW_ID, STOPPING_METRIC))
        changes = revisions(
            scores, [RUN], [ITERATION], state_buckets(self.spark, self.folder)
        )
        return {"result": changes.writeStream.foreachBatch(self._add_batch)}

    def result(self) -> DataFrame:
        return self._endings.read().filter("stopped").drop("stopped")
