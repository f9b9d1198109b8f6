"""SQL checks for results that depend on randomness or training and cannot be compared exactly.

A check is a query over the input tables and `result` that must return one row of true values.
"""


def same_rows_sql(left: str, right: str) -> str:
    """Build a check that two queries return the same rows, including duplicates."""
    return f"""
        SELECT NOT EXISTS (({left}) EXCEPT ALL ({right})), NOT EXISTS (({right}) EXCEPT ALL ({left}))
    """


def top_five_checks(
    key_col: str, item_col: str, keys_sql: str, score: str = "score"
) -> list[str]:
    """Build checks that `result` has a top-five list for exactly the keys in `keys_sql`.

    Each list must contain five distinct items ranked by descending score.
    """
    select_keys = f"SELECT DISTINCT {key_col} FROM"
    return [
        same_rows_sql(f"{select_keys} result", f"{select_keys} ({keys_sql})"),
        f"""
        SELECT bool_and(ranks = [1, 2, 3, 4, 5]), bool_and(items = 5),
               bool_and(scores = list_reverse_sort(scores))
        FROM (SELECT list(rank ORDER BY rank) AS ranks, count(DISTINCT {item_col}) AS items,
                     list({score} ORDER BY rank) AS scores
              FROM result GROUP BY {key_col})
        """,
    ]
