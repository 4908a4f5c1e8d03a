"""Apply early stopping to the logged scores of many runs at once."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PATIENCE = 100
BLOCK_STEPS = 2048


def find_early_stopping_points(
    scores_df: DataFrame,
    run_col: str,
    step_col: str,
    score_col: str,
    patience: int = PATIENCE,
    block_steps: int = BLOCK_STEPS,
) -> DataFrame:
    """Find where each run first goes ``patience`` steps without a higher score.

    ``scores_df`` has one row per run and step; steps may be missing, and null scores are ignored. The result has
    ``stopped``, ``stop_step`` (the last step if the run never stops), the ``best_step`` and ``best_score`` up
    to that step (ties go to the earliest), and ``steps_after``, the number of scores logged after stopping.

    Each run is partitioned into blocks of steps, each seeded with the best score of the preceding blocks, so a
    very long run is not processed by a single task.
    """
    scores_df = scores_df.filter(F.col(score_col).isNotNull()).select(
        run_col,
        F.col(step_col).alias("step"),
        F.floor(F.col(step_col) / block_steps).alias("block"),
        F.struct(
            F.col(score_col).alias("score"), (-F.col(step_col)).alias("earliness")
        ).alias("mark"),
    )
    prior_blocks_window = (
        Window.partitionBy(run_col)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_state_df = (
        scores_df.groupBy(run_col, "block")
        .agg(F.max("mark").alias("mark"), F.count("*").alias("steps"))
        .select(
            run_col,
            "block",
            F.max("mark").over(prior_blocks_window).alias("best_before"),
            F.zeroifnull(F.sum("steps").over(prior_blocks_window)).alias(
                "steps_before"
            ),
        )
    )
    running_window = (
        Window.partitionBy(run_col, "block")
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_best_df = scores_df.join(
        block_state_df.hint("shuffle_hash"), [run_col, "block"]
    ).select(
        run_col,
        "step",
        (F.col("steps_before") + F.row_number().over(running_window)).alias("position"),
        F.greatest("best_before", F.max("mark").over(running_window)).alias("best"),
    )
    state = F.struct("step", "position", "best")
    should_stop = F.col("step") + F.col("best.earliness") >= patience
    run_summary_df = running_best_df.groupBy(run_col).agg(
        F.min(F.when(should_stop, state)).alias("stop"), F.max(state).alias("last")
    )
    final_state = F.coalesce("stop", "last")
    return run_summary_df.select(
        run_col,
        F.col("stop").isNotNull().alias("stopped"),
        final_state["step"].alias("stop_step"),
        (-final_state["best"]["earliness"]).alias("best_step"),
        final_state["best"]["score"].alias("best_score"),
        (F.col("last.position") - final_state["position"]).alias("steps_after"),
    )
