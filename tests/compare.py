"""Reference implementations and table comparisons that ignore row and column order."""

import math
import re
from collections.abc import Sequence
from contextlib import redirect_stdout
from io import StringIO
from threading import Lock

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from furlong.modelling.trees import Node
from furlong.plans import sql
from furlong.schemas import TABLE_SCHEMAS

Table = DataFrame | pa.Table

# Traversing every tree in SQL uses gigabytes of memory, so run one query at a time.
_SQL_LOCK = Lock()


def _to_arrow(table: Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _column_types(table: pa.Table) -> set[tuple[str, str]]:
    return {(field.name, str(field.type)) for field in table.schema}


def _sorted_rows(table: pa.Table) -> list[dict]:
    sort_fields = sorted(
        table.schema, key=lambda field: (field.type == pa.float64(), field.name)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def find_first_difference(actual: Table, expected: Table) -> str | None:
    """Describe the first mismatch, or return None. Doubles are compared with a tolerance."""
    actual = _to_arrow(actual)
    expected = _to_arrow(expected)
    actual_cols = _column_types(actual)
    expected_cols = _column_types(expected)
    if actual_cols != expected_cols:
        return f"unexpected columns {actual_cols - expected_cols}, missing {expected_cols - actual_cols}"
    if actual.num_rows != expected.num_rows:
        return f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        if actual_row != expected_row:
            for name, value in actual_row.items():
                if not _values_equal(value, expected_row[name]):
                    return f"{name} is {value!r} instead of {expected_row[name]!r} in {actual_row}"
    return None


def assert_tables_equal(actual: Table, expected: Table) -> None:
    """Assert that both tables have the same columns, types and rows."""
    difference = find_first_difference(actual, expected)
    assert difference is None, difference


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run one of the library's SQL queries in DuckDB against the tables in ``data_dir``."""
    with _SQL_LOCK, duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql.build_query(query_name)).to_arrow_table()


def values(rows: DataFrame, *columns: str) -> list:
    """Collect sorted values for one column, or sorted tuples for multiple columns."""
    collected = rows.select(*columns).orderBy(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in collected]


def pairwise_auc(targets: Sequence[int], scores: Sequence[float]) -> float | None:
    """Compute AUC as the fraction of correctly ranked positive-negative pairs (ties count half)."""
    targets = np.asarray(targets)
    scores = np.asarray(scores)
    score_diffs = np.subtract.outer(scores[targets == 1], scores[targets == 0])
    return float(np.mean((np.sign(score_diffs) + 1) / 2)) if score_diffs.size else None


def _finite_or_none(value: object) -> float | None:
    return value if isinstance(value, int | float) and math.isfinite(value) else None


def reference_raw_score(model: list[Node], row: dict) -> float:
    """Compute a row's raw score by traversing each tree and summing the leaf values."""
    nodes = {(node.tree, node.node): node for node in model}
    total = 0.0
    for tree in {node.tree for node in model}:
        node = nodes.get((tree, 1))
        while node and node.feature and _finite_or_none(node.threshold) is not None:
            goes_right = (_finite_or_none(row.get(node.feature)) or 0) > node.threshold
            node = nodes.get((tree, 2 * node.node + goes_right))
        if node and not node.feature:
            total += _finite_or_none(node.leaf_value) or 0
    return total


def shuffle_column_counts(rows: DataFrame) -> list[int]:
    """Return the number of input columns for each shuffle in the physical plan."""
    with redirect_stdout(StringIO()) as plan:
        rows.explain("formatted")
    return [
        int(count)
        for count in re.findall(r"\) Exchange\nInput \[(\d+)]", plan.getvalue())
    ]
