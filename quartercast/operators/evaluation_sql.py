"""Cohen's kappa in DuckDB SQL."""


def kappa_query(source_query: str, group_cols: str) -> str:
    """Build a query for ``n``, ``p_o``, ``p_e`` and ``kappa`` per group from ``label`` and ``pred`` columns."""
    marginal_products = " + ".join(
        f"count(*) FILTER (label = {k}) * count(*) FILTER (pred = {k})"
        for k in (-1, 0, 1)
    )
    return f"""
        SELECT *, (p_o - p_e) / nullif(1 - p_e, 0) AS kappa
        FROM (SELECT {group_cols}, count(*) AS n, count(*) FILTER (label = pred) / count(*) AS p_o,
                     ({marginal_products}) / (count(*) * count(*)) AS p_e
              FROM ({source_query}) GROUP BY {group_cols})"""
