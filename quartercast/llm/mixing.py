"""Interleave sources into one training stream that maintains the target proportions throughout.

The stream is a sequence of *slots*, each holding a fixed-size block of words from one source. Slot ``i`` is assigned
to the source whose cumulative weight interval contains the ``i``-th van der Corput point. This is a low-discrepancy
sequence, so after ``n`` slots each source is within about ``log n`` blocks of its share, compared with ``sqrt(n)``
for random sampling. A source's documents are shuffled and concatenated once per epoch, and its ``k``-th slot holds
the ``k``-th block of the result.

Sources are never collected or broadcast, so their number is unbounded. A null source is treated like any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quartercast.llm.frames import Materializer, unit_hash, working_tables
from quartercast.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
BLOCK_WORDS = 2048
MAX_EPOCHS = 3


def compute_document_sizes(docs: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Materialize ``doc_id``, ``source`` and the word count ``size`` of each row. Null text has size 0.

    Each row gets a unique ID, ``number``, so duplicate rows are mixed as separate documents. The pass-through columns
    listed in ``carried`` are packed into the struct ``row``.
    """
    word_count = (
        F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN)))
        .cast("long")
        .alias("size")
    )
    columns = [
        "doc_id",
        "source",
        word_count,
        F.xxhash64("doc_id", "text").alias("content"),
    ]
    passthrough = [F.struct(*carried).alias("row")] if carried else []
    return materialize(
        docs.select(
            *columns, F.monotonically_increasing_id().alias("number"), *passthrough
        )
    )


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality."""
    right_keys = {key: f"other_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def _with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_cols: list[str],
    bucket: Column,
    order_by,
) -> DataFrame:
    """Add the sum of ``value`` over the preceding rows of each group, without shuffling a group into one partition.

    ``bucket`` must be non-decreasing along ``order_by``. One window runs within each bucket and one over bucket totals.
    """

    def sum_preceding(window, col_name: str) -> Column:
        return F.sum(col_name).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col(col_name)

    bucketed_df = df.withColumns({"part": bucket, "value": value})
    keys = [*group_cols, "part"]
    totals = bucketed_df.groupBy(*keys).agg(F.sum("value").alias("total"))
    offsets = totals.select(
        *keys,
        sum_preceding(Window.partitionBy(*group_cols).orderBy("part"), "total").alias(
            "offset"
        ),
    )
    local_sums = bucketed_df.withColumn(
        output_col, sum_preceding(Window.partitionBy(*keys).orderBy(*order_by), "value")
    )
    prefix_sums = _null_safe_join(local_sums, offsets, keys).withColumn(
        output_col, F.col(output_col) + F.col("offset")
    )
    return prefix_sums.drop("part", "value", "offset")


def _with_source_prefix_sum(
    sources: DataFrame, output_col: str, value: Column, materializer: Materializer
) -> DataFrame:
    """Add the sum of ``value`` over the preceding sources, ordered by code point with nulls last."""
    order_by = F.col("source").asc_nulls_last()
    partitioned_df = materializer(
        sources.repartitionByRange(order_by).withColumn("range", F.spark_partition_id())
    )
    return _with_exclusive_prefix_sum(
        partitioned_df, output_col, value, [], F.col("range"), [order_by]
    ).drop("range")


def cyclic_weights(doc_sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``source, weight``, assigning ``weights`` round-robin to sources ordered by code point with nulls last."""
    ranked_df = _with_source_prefix_sum(
        doc_sizes.select("source").distinct(), "rank", F.lit(1), materialize
    )
    return ranked_df.select(
        "source",
        F.lit(list(weights))[F.col("rank") % len(weights)]
        .cast("double")
        .alias("weight"),
    )


def source_targets(
    doc_sizes: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """Allocate ``budget`` times the total word count by weight, returning ``source, source_rows, source_size, target``.

    Each target is capped at ``max_epochs`` times the source's size, and the excess is redistributed by weight. Sources
    with no positive entry in ``weights`` get a target of 0. Multiple positive weights for a source are summed.
    """
    source_sizes = doc_sizes.groupBy("source").agg(
        F.count("*").alias("source_rows"), F.sum("size").alias("source_size")
    )
    source_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = materialize(
        _null_safe_join(source_sizes, source_weights, ["source"], "left").fillna(
            {"weight": 0.0}
        )
    )
    max_words = max_epochs * F.col("source_size")
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = max_words <= words_per_weight * weight
        remaining_budget = budget * F.sum("source_size") - F.sum(
            F.when(is_capped, max_words).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(max_words.cast("double"), words_per_weight * weight)
            ).drop("weight")
        words_per_weight = next_words_per_weight


def van_der_corput(index: Column, n_bits: int) -> Column:
    """Return the ``index``-th van der Corput point scaled by ``2 ** n_bits``, which is the bit-reversed index."""
    reversed_bits = (
        F.shiftleft(F.shiftright(index, bit).bitwiseAND(1), n_bits - 1 - bit)
        for bit in range(n_bits)
    )
    return sum(reversed_bits, F.lit(0).cast("long"))


def _target_word_count() -> Column:
    return F.round("target").cast("long")


def slot_schedule(
    targets: DataFrame, block_words: int, materializer: Materializer = materialize
) -> DataFrame:
    """Assign each source's blocks to slots, returning ``slot, source, block``. Slots are ordered but may have gaps.

    The points are the integers from 0 up to a power of two. Each source's interval is as long as its block count, so
    it gets exactly that many slots. Points beyond the last interval are unused.
    """
    quotas = targets.select(
        "source", F.ceil(_target_word_count() / block_words).alias("blocks")
    ).filter("blocks > 0")
    intervals = materializer(
        _with_source_prefix_sum(quotas, "first", F.col("blocks"), materializer)
    )
    n_bits = (intervals.agg(F.sum("blocks")).first()[0] or 0).bit_length()
    # Run the point-in-interval range join as an equi-join on coarse bins, using about sqrt(n) bins for n points.
    last_point = F.col("first") + F.col("blocks") - 1
    bin_ids = F.sequence(
        F.shiftright("first", n_bits // 2), F.shiftright(last_point, n_bits // 2)
    )
    binned_intervals = intervals.withColumn("cell", F.explode(bin_ids))
    points = (
        targets.sparkSession.range(1 << n_bits)
        .toDF("slot")
        .withColumn("point", van_der_corput(F.col("slot"), n_bits))
    )
    joined_df = points.withColumn("cell", F.shiftright("point", n_bits // 2)).join(
        binned_intervals, "cell"
    )
    slots = joined_df.filter(F.col("point").between(F.col("first"), last_point)).select(
        "slot", "source", "blocks"
    )
    bucket = F.floor(F.col("slot") / float(1 << n_bits) * F.sqrt("blocks"))
    return _with_exclusive_prefix_sum(
        slots, "block", F.lit(1), ["source"], bucket, ["slot"]
    ).drop("blocks")


def _build_shuffled_streams(
    doc_sizes: DataFrame, targets: DataFrame, seed: int
) -> DataFrame:
    """Return each document and epoch with its ``start`` in the source's stream and words ``taken`` up to the target."""
    joined_df = _null_safe_join(
        doc_sizes.filter("size > 0").select("source", "size", "content", "number"),
        targets,
        ["source"],
    )
    epochs = F.sequence(
        F.lit(0), (F.ceil(_target_word_count() / F.col("source_size")) - 1).cast("int")
    )
    doc_epochs = joined_df.filter(_target_word_count() > 0).withColumn(
        "epoch", F.explode(epochs)
    )
    hashed_df = doc_epochs.withColumn(
        "draw", unit_hash("content", "epoch", F.lit(seed))
    )
    bucket = F.floor(F.col("draw") * F.sqrt("source_rows"))
    streams = _with_exclusive_prefix_sum(
        hashed_df,
        "start",
        F.col("size"),
        ["source", "epoch"],
        bucket,
        ["draw", "number"],
    )
    streams = streams.withColumn(
        "start", F.col("start") + F.col("epoch") * F.col("source_size")
    )
    return streams.withColumn(
        "taken", F.least("size", _target_word_count() - F.col("start"))
    ).filter("taken > 0")


def plan_mix(
    doc_sizes: DataFrame,
    targets: DataFrame,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> DataFrame:
    """Return one row per sampled document and epoch: ``number``, ``epoch``, words ``taken`` and their ``placements``.

    A placement maps ``n_words`` words, starting at the document's ``first_word``, to ``offset`` in the block at ``slot``.
    Each source contributes exactly its rounded target, so only its last document and last block may be partial.
    Documents with no words are excluded. The plan depends on the rows and the seed, not on row order or partitioning.
    """
    with working_tables() as materializer:
        start = F.col("start")
        end = F.col("start") + F.col("taken")
        blocks = F.sequence(
            F.expr(f"start div {block_words}"),
            F.expr(f"(start + taken - 1) div {block_words}"),
        )
        segments = _build_shuffled_streams(doc_sizes, targets, seed).withColumn(
            "block", F.explode(blocks)
        )
        block_start = F.col("block") * block_words
        segment_start = F.greatest(start, block_start)
        placement = F.struct(
            "slot",
            (segment_start - block_start).alias("offset"),
            (segment_start - start).alias("first_word"),
            (F.least(end, block_start + block_words) - segment_start).alias("n_words"),
        )
        scheduled_df = _null_safe_join(
            segments,
            slot_schedule(targets, block_words, materializer),
            ["source", "block"],
        )
        placements = F.sort_array(F.collect_list(placement)).alias("placements")
        return materialize(
            scheduled_df.groupBy("number", "epoch", "taken").agg(placements)
        )


def report_sampled_words(
    doc_sizes: DataFrame, targets: DataFrame, plan: DataFrame
) -> DataFrame:
    """Return ``doc_id, size, source_size, target, taken, source`` per input row, summing ``taken`` across epochs."""
    sampled_counts = doc_sizes.join(
        plan.groupBy("number").agg(F.sum("taken").alias("taken")), "number", "left"
    )
    report = _null_safe_join(sampled_counts.fillna({"taken": 0}), targets, ["source"])
    return report.select("doc_id", "size", "source_size", "target", "taken", "source")


def mixed_documents(doc_sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the pass-through columns per plan row, adding or overwriting ``epoch``, ``taken`` and ``placements``.

    The ``text`` of a partially sampled document is truncated after its last sampled word.
    """
    words_with_whitespace = F.regexp_extract_all(
        "row.text", F.lit(rf"\G{WHITESPACE_PATTERN}*+{WORD_PATTERN}"), 0
    )
    truncated = F.array_join(
        F.slice(words_with_whitespace, 1, F.col("taken").cast("int")), ""
    )
    row = F.col("row").withField(
        "text",
        F.when(F.col("taken") < F.col("size"), truncated).otherwise(F.col("row.text")),
    )
    for name in ("epoch", "taken", "placements"):
        row = row.withField(name, F.col(name))
    return (
        doc_sizes.join(plan.hint("shuffle_hash"), "number")
        .select(row.alias("row"))
        .select("row.*")
    )
