"""Track the latest records in Spark's state store and emit a changelog for each micro-batch.

An update-mode aggregation emits a key's new value but not its old one, so downstream totals could not retract a
superseded value. This module keeps the few latest records of each *entity*, such as a customer, in state. Spark calls
Python once per state key, at a cost equivalent to hundreds of rows, so entities are hashed into *buckets* and each
bucket is updated as one table. A batch touches only the buckets it has rows for and emits only the entities it changes.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import BooleanType, IntegralType, StructField, StructType

from quartercast.operators.records import union_by_name
from quartercast.sources.feeds import ROW_ID
from quartercast.sources.files import FileSystem
from quartercast.sources.scratch import cached
from quartercast.sources.tables import StoredTable

AFTER = "after"
FEWEST_BUCKETS = 1024
BUCKETS_PER_PARTITION = 16


class RecordAggregator(NamedTuple):
    """An aggregation over all the latest records of a set of entities.

    ``of`` must return rows that match ``schema`` and have no nulls in integer columns.
    """

    schema: StructType
    of: Callable[[pa.Table], pa.Table]


def state_buckets(spark: SparkSession, folder: str) -> int:
    """Return the bucket count of the job in ``folder``. Like Spark's state partitions, it is fixed on the first run."""
    fs, path = FileSystem(spark), f"{folder}/buckets"
    if not fs.exists(path):
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        staging_dir = fs.temporary_folder(folder, "_draft")
        fs.write_line(
            f"{staging_dir.path}/buckets",
            str(max(FEWEST_BUCKETS, BUCKETS_PER_PARTITION * num_partitions)),
        )
        fs.rename(f"{staging_dir.path}/buckets", path)
        staging_dir.remove()
    return int(fs.first_line(path))


def assign_group_ids(table: pa.Table, columns: Sequence[str]) -> np.ndarray:
    """Return an integer group ID for each row, grouping by ``columns`` with null-safe equality."""
    group_ids = np.zeros(len(table), np.int64)
    for name in columns:
        encoded = table[name].combine_chunks().dictionary_encode(null_encoding="encode")
        group_ids, _ = pd.factorize(
            group_ids * len(encoded.dictionary) + encoded.indices.to_numpy()
        )
    return group_ids


def _latest_record_indices(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Return the index of the row with the highest ``row_id`` per key, taking the first of any duplicates."""
    group_ids = assign_group_ids(table, keys)
    sort_indices = np.lexsort((~table[ROW_ID].to_numpy(), group_ids))
    return sort_indices[np.diff(group_ids[sort_indices], prepend=-1) != 0]


def _serialize_rows(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _apply_revisions_by_bucket(
    df: DataFrame,
    entity_keys: Sequence[str],
    record_keys: Sequence[str],
    num_buckets: int,
    aggregator: RecordAggregator,
) -> DataFrame:
    arrow_schema = to_arrow_schema(df.schema)
    keys = [*entity_keys, *record_keys]

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            batch.take(_latest_record_indices(pa.table(batch), keys))
            for batch in batches
        )

    def update_state(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        previous = (
            pa.ipc.open_stream(state.get[0]).read_all()
            if state.exists
            else arrow_schema.empty_table()
        )
        incoming = (
            [pa.array(batch[field.name], field.type) for field in arrow_schema]
            for batch in batches
        )
        combined = pa.concat_tables(
            [
                previous,
                *(pa.table(columns, schema=arrow_schema) for columns in incoming),
            ]
        )
        latest_indices = _latest_record_indices(combined, keys)
        if len(new_indices := latest_indices[latest_indices >= len(previous)]):
            state.update((_serialize_rows(combined.take(latest_indices)),))
            entity_ids = assign_group_ids(combined, entity_keys)
            changed_mask = np.isin(entity_ids, entity_ids[new_indices])
            before_after_indices = (
                np.flatnonzero(changed_mask[: len(previous)]),
                latest_indices[changed_mask[latest_indices]],
            )
            retractions, additions = (
                aggregator.of(combined.take(indices))
                for indices in before_after_indices
            )
            is_after = pa.array(
                np.repeat([False, True], [len(retractions), len(additions)])
            )
            yield pa.concat_tables([retractions, additions]).append_column(
                AFTER, is_after
            ).to_pandas(use_threads=False)

    bucketed = df.mapInArrow(deduplicate_batches, df.schema).withColumn(
        "_bucket", F.pmod(F.xxhash64(*entity_keys), F.lit(num_buckets))
    )
    output_schema = StructType([*aggregator.schema, StructField(AFTER, BooleanType())])
    return bucketed.groupBy("_bucket").applyInPandasWithState(
        update_state,
        output_schema,
        "records binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )


def revisions(
    df: DataFrame,
    entity_keys: Sequence[str],
    record_keys: Sequence[str],
    num_buckets: int,
    aggregator: RecordAggregator | None = None,
) -> DataFrame:
    """Emit the before and after images of each entity that a batch changes, distinguished by the ``after`` flag.

    ``record_keys`` identify a record within an entity, and the row with the highest ``row_id`` is its latest version.
    Stateful operators have no map-side combine, so rows are deduplicated before the shuffle to limit skew from hot
    keys. NaN becomes null. ``num_buckets`` must not change for the lifetime of a query; see :func:`state_buckets`.

    Returning a row to Spark costs more than updating it. With an ``aggregator``, each bucket emits only its counts.
    """
    # pandas would lose precision on integer columns that contain nulls, so encode the nulls as flag columns.
    integer_cols = [
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    ]
    null_flags = {name: f"_no_{name}" for name in integer_cols if name != ROW_ID}
    filled = df.withColumns(
        {flag: F.col(name).isNull() for name, flag in null_flags.items()}
    ).fillna(0, integer_cols)
    entity_keys, record_keys = (
        [*names, *(null_flags[name] for name in names if name in null_flags)]
        for names in (entity_keys, record_keys)
    )

    def aggregate_with_nulls(records: pa.Table) -> pa.Table:
        nullable_cols = {
            name: pc.if_else(records[flag], None, records[name])
            for name, flag in null_flags.items()
        }
        return aggregator.of(
            pa.table(
                {name: records[name] for name in records.column_names} | nullable_cols
            )
        )

    if aggregator:
        return _apply_revisions_by_bucket(
            filled,
            entity_keys,
            record_keys,
            num_buckets,
            RecordAggregator(aggregator.schema, aggregate_with_nulls),
        )
    changes = _apply_revisions_by_bucket(
        filled,
        entity_keys,
        record_keys,
        num_buckets,
        RecordAggregator(filled.schema, lambda records: records),
    )
    restored = changes.withColumns(
        {name: F.when(~F.col(flag), F.col(name)) for name, flag in null_flags.items()}
    )
    return restored.drop(ROW_ID, *null_flags.values())


def decompose_double(amount: Column) -> tuple[Column, Column]:
    """Split a double into a power-of-two scale and a decimal coefficient that sums exactly at any magnitude.

    An infinite amount is its own scale, with coefficient 1. Null and NaN have coefficient 0.
    """
    amount = F.zeroifnull(F.nanvl(amount, F.lit(0.0)))
    exponent = F.greatest(
        F.zeroifnull(20 * F.floor(F.log2(F.abs(amount)) / 20)), F.lit(-1060)
    )
    is_infinite = F.abs(amount) == float("inf")
    scale = F.when(is_infinite, amount).otherwise(F.pow(F.lit(2.0), exponent))
    return scale, F.when(is_infinite, 1.0).otherwise(amount / scale).cast(
        "decimal(38, 20)"
    )


def sum_decomposed(scale_col: str, coefficient_col: str) -> Column:
    """Aggregate per-scale totals of :func:`decompose_double` coefficients back into a double."""
    terms = F.collect_list(
        F.when(
            F.col(coefficient_col) != 0,
            F.col(coefficient_col).cast("double") * F.col(scale_col),
        )
    )
    return F.aggregate(
        F.sort_array(terms), F.lit(0.0), lambda total, term: total + term
    )


class RetractableTotals:
    """Persisted running totals over the latest records, where a correction retracts the value it supersedes.

    ``contributions_fn`` maps all the latest records of a set of entities to rows of ``group_cols`` and amounts. Amounts
    must be integers or decimals so that retraction is exact. ``summary_fn`` computes the result from the totals.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        group_cols: Sequence[str],
        contributions_fn: Callable[[DataFrame], DataFrame],
        summary_fn: Callable[[DataFrame], DataFrame],
    ):
        self._totals = StoredTable(spark, f"{folder}/totals")
        self.result = StoredTable(spark, f"{folder}/result")
        self._groups = group_cols
        self._contributions = contributions_fn
        self._summarise = summary_fn

    def sink(self, changes: DataFrame) -> DataStreamWriter:
        """Return a writer for :func:`revisions` output. Totals store the batch ID, so replays are idempotent."""
        return changes.writeStream.foreachBatch(self._add_batch)

    def _add_batch(self, changes: DataFrame, batch_id: int) -> None:
        with cached(changes):
            # Spark commits state only when the batch is computed, so materialize it even on a replay.
            changes.count()
            if self._totals.notes().get("batch") != batch_id:
                self._totals.replace(self._revised(changes), batch=batch_id)
        self.result.replace(self._summarise(self._totals.read()))

    def _revised(self, changes: DataFrame) -> DataFrame:
        additions, retractions = (
            self._contributions(changes.where(condition))
            for condition in (F.col(AFTER), ~F.col(AFTER))
        )
        amount_cols = [name for name in additions.columns if name not in self._groups]
        dfs = [
            additions,
            retractions.withColumns({name: -F.col(name) for name in amount_cols}),
        ]
        if self._totals.exists():
            dfs.append(self._totals.read())
        return (
            union_by_name(dfs)
            .groupBy(*self._groups)
            .agg(*(F.sum(name).alias(name) for name in amount_cols))
        )
