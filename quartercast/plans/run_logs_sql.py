"""DuckDB SQL queries for early stopping and mean learning curves."""

from quartercast.sources.feeds_sql import latest_records, without_nan

_LOGS = latest_records(
    "round_logs",
    "run_id",
    "iter",
    columns=without_nan("learn_kappa", "learn_loss", "valid_kappa", "valid_loss"),
)

RUN_STOPPING_POINTS = f"""
    WITH running AS (
        SELECT run_id, iter, max(valid_kappa) OVER (PARTITION BY run_id ORDER BY iter) AS best_kappa,
               count(*) OVER (PARTITION BY run_id ORDER BY iter DESC) - 1 AS rounds_after
        FROM {_LOGS} WHERE valid_kappa IS NOT NULL),
    tracked AS (SELECT *, min(iter) OVER (PARTITION BY run_id, best_kappa) AS best_iter FROM running)
    SELECT run_id, iter - best_iter >= 100 AS stopped, iter AS stop_iter, best_iter, best_kappa, rounds_after
    FROM tracked WHERE stopped OR rounds_after = 0
    QUALIFY iter = min(iter) OVER (PARTITION BY run_id)"""

EARLY_STOPPING_ROUND = f"SELECT * EXCLUDE (rounds_after) FROM ({RUN_STOPPING_POINTS})"

MEAN_LEARNING_CURVE = f"""
    SELECT family, iter, count(*) AS runs, avg(learn_kappa) AS mean_learn_kappa,
           avg(learn_loss) AS mean_learn_loss, avg(valid_kappa) AS mean_valid_kappa,
           avg(valid_loss) AS mean_valid_loss, stddev_samp(valid_kappa) AS std_valid_kappa
    FROM {_LOGS} GROUP BY family, iter"""
