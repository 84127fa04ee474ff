"""Exact ridge regression on two crossed factors, here called rows and columns.

Given the column effects, each row's effect follows from its own cells. Eliminating the rows leaves
one equation per column: ``weight * effect - coupling(effects) = residual - coupling of residuals``.
Systems with few columns, such as a network's routes, are solved directly after one pass. Larger
systems are solved by conjugate gradients, with every vector stored in a DataFrame.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    collect_list,
    from_json,
    lit,
    map_from_arrays,
    map_from_entries,
    sqrt,
    struct,
    transform,
    try_element_at,
)

from punctua.scratch import materialize

# The direct solver holds a square matrix of this dimension in memory (8 MB).
MAX_DIRECT_COLUMNS = 1000
_MAX_ITERATIONS = 500
_RELATIVE_RESIDUAL = 1e-11


def _array_literal(values: Sequence[float], element_type: str) -> Column:
    """Build an array literal, sent to Spark as one JSON string rather than element by element."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def _compute_row_effects(
    cells: DataFrame, column_effects: DataFrame, penalty: float
) -> DataFrame:
    """Compute the optimal effect of each row, given an ``effect`` for each column."""
    residual_sum = F.sum(col("residual") - col("cases") * col("effect"))
    by_row = cells.join(column_effects.select("column", "effect"), "column").groupBy(
        "row"
    )
    return by_row.agg((residual_sum / (F.sum("cases") + penalty)).alias("effect"))


def _solve_directly(cells: DataFrame, columns: Sequence[Row], penalty: float) -> Column:
    """Solve for the column effects using the rows' Gram matrix and return a lookup on ``column``."""
    keys = _array_literal([column["column"] for column in columns], "long")
    rows = cells.groupBy("row").agg(
        map_from_entries(collect_list(struct("column", "cases"))).alias("cases"),
        F.sum("residual").alias("residual"),
        sqrt(F.sum("cases") + penalty).alias("scale"),
    )
    cases = transform(
        keys, lambda key: coalesce(try_element_at("cases", key), lit(0.0))
    )
    scaled = transform(array_append(cases, col("residual")), lambda x: x / col("scale"))
    vectors = MLUtils.convertVectorColumnsFromML(
        rows.select(array_to_vector(scaled).alias("row"))
    )
    gram = RowMatrix(vectors).computeGramianMatrix().toArray()

    weights, residuals = np.array(
        [[column.weight, column.residual] for column in columns]
    ).T
    effects = np.linalg.solve(
        np.diag(weights) - gram[:-1, :-1], residuals - gram[:-1, -1]
    )
    return map_from_arrays(keys, _array_literal(effects.tolist(), "double"))[
        col("column")
    ]


def _solve_iteratively(
    cells: DataFrame, columns: DataFrame, penalty: float
) -> DataFrame:
    """Solve for the column effects by conjugate gradients, preconditioned with column weights."""

    def compute_explained(cells: DataFrame, vector: DataFrame) -> DataFrame:
        """Compute the residual per column explained by the row effects fitted given ``vector``."""
        by_column = cells.join(
            _compute_row_effects(cells, vector, penalty), "row"
        ).groupBy("column")
        return by_column.agg(F.sum(col("cases") * col("effect")).alias("explained"))

    weight = col("weight")
    error = col("error")
    direction = col("direction")
    initial_effects = columns.withColumn("effect", lit(0.0))
    state = materialize(
        initial_effects.join(compute_explained(cells, initial_effects), "column")
        .withColumn("error", col("residual") - col("explained"))
        .select(
            "column", "weight", "effect", "error", (error / weight).alias("direction")
        )
    )
    zeroed_cells = cells.withColumn("residual", lit(0.0))
    matvec = weight * direction + col("explained")
    sq_norm = initial_sq_norm = state.agg(F.sum(error * error / weight)).first()[0]

    for _ in range(_MAX_ITERATIONS):
        if sq_norm <= initial_sq_norm * _RELATIVE_RESIDUAL**2:
            return state
        direction_df = state.select("column", direction.alias("effect"))
        state = materialize(
            state.join(compute_explained(zeroed_cells, direction_df), "column")
        )
        step_size = sq_norm / state.agg(F.sum(direction * matvec)).first()[0]
        state = state.withColumns(
            {
                "effect": col("effect") + step_size * direction,
                "error": error - step_size * matvec,
            }
        ).drop("explained")
        sq_norm, prev_sq_norm = (
            state.agg(F.sum(error * error / weight)).first()[0],
            sq_norm,
        )
        state = state.withColumn(
            "direction", error / weight + sq_norm / prev_sq_norm * direction
        )
    raise ArithmeticError(
        f"the effects did not converge in {_MAX_ITERATIONS} iterations"
    )


def fit_two_way(
    cells: DataFrame, penalty: float, max_direct_columns: int = MAX_DIRECT_COLUMNS
) -> tuple[DataFrame, DataFrame]:
    """Minimise the squared residuals plus ``penalty`` times the squared effects.

    ``cells`` has one row per integer ``row`` and ``column``, with its number of ``cases`` and the
    sum of their ``residual``. It is read several times. Returns the rows and the columns, each
    with its ``effect``.
    """
    if penalty <= 0:
        raise ValueError("without a positive penalty the effects are not unique")
    columns = cells.groupBy("column").agg(
        (F.sum("cases") + penalty).alias("weight"), F.sum("residual").alias("residual")
    )
    collected = columns.limit(max_direct_columns + 1).collect()
    if len(collected) > max_direct_columns:
        solution = _solve_iteratively(cells, columns, penalty)
    else:
        effect = _solve_directly(cells, collected, penalty) if collected else lit(0.0)
        solution = columns.withColumn("effect", effect)
    return _compute_row_effects(cells, solution, penalty), solution.select(
        "column", "effect"
    )
