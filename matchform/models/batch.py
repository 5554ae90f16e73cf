"""Fit many models at once, where MLlib can only fit them sequentially.

Candidates with the same training data share every scan, so a full hyperparameter grid takes about six scans.
For per-group models, each small group is fitted within a single task, while large groups also share scans.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import asdict
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchform.functions.matches import is_training_row
from matchform.models.linear import MODEL_TYPE, LinearModel
from matchform.models.newton import NewtonSolver, ModelSpec
from matchform.operators.packing import repartition_packed
from matchform.schema import GOALS_COLUMN_BY_SIDE, OUTCOMES, SCORE_COLUMNS
from matchform.sources.scratch import materialize
from matchform.sources.tables import create_local_dataframe

TASK_ROWS = 50_000
_GROUPS_PER_BATCH = 500


def _select_fit_inputs(
    features_df: DataFrame, specs: Sequence[ModelSpec], *extra_exprs: str
) -> DataFrame:
    """Select the training rows and columns required by `NewtonSolver.measure`."""
    return features_df.where(
        is_training_row(max(spec.before for spec in specs))
    ).selectExpr(
        *extra_exprs,
        "unix_date(match_date) AS day",
        *(f"tinyint(ftr <=> '{code}') AS {code}" for code in OUTCOMES),
        *(f"{column} AS {side}" for side, column in GOALS_COLUMN_BY_SIDE.items()),
        *sorted({name for spec in specs for name in spec.features}),
    )


def fit_recipes(
    features_df: DataFrame, specs: Sequence[ModelSpec]
) -> list[LinearModel | None]:
    """Fit one model per spec, returning None for specs with no usable training data."""
    solvers = [(0, NewtonSolver(spec)) for spec in specs]
    if solvers:
        _fit_until_converged(
            _select_fit_inputs(features_df, specs, "0 AS slot"), solvers
        )
    return [solver.model for _, solver in solvers]


def fit_per_group(
    features_df: DataFrame, key: str, spec: ModelSpec, max_task_rows: int = TASK_ROWS
) -> DataFrame:
    """Return `key` and a fitted ``model`` for each non-null value of that string column with usable training data."""
    spark = features_df.sparkSession
    schema = f"{key} string, model {MODEL_TYPE}"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    inputs_df = _select_fit_inputs(features_df, [spec], key).where(
        F.col(key).isNotNull()
    )
    large_groups_df = materialize(
        inputs_df.groupBy(key).count().where(F.col("count") > max_task_rows)
    )

    def fit_group(group: pa.Table) -> pa.Table:
        solver = NewtonSolver(spec)
        while not solver.done:
            solver.update(solver.measure(group))
        model_rows = (
            [{key: group[key][0].as_py(), "model": asdict(solver.model)}]
            if solver.model
            else []
        )
        return pa.Table.from_pylist(model_rows, arrow_schema)

    # There is at most one large group per `max_task_rows` rows, so their keys are few enough to broadcast.
    train_df = features_df.where(is_training_row(spec.before) & F.col(key).isNotNull())
    small_groups_df = train_df.select(
        key, "match_date", *SCORE_COLUMNS, *spec.features
    ).join(F.broadcast(large_groups_df), key, "anti")
    partitioned_df = repartition_packed(small_groups_df, key, n_rows=train_df.count())
    models_df = (
        _select_fit_inputs(partitioned_df, [spec], key)
        .groupBy(key)
        .applyInArrow(fit_group, schema)
    )

    pending_keys = (row[key] for row in large_groups_df.toLocalIterator())
    while batch_keys := list(islice(pending_keys, _GROUPS_PER_BATCH)):
        slots_df = create_local_dataframe(
            spark, enumerate(batch_keys), f"slot int, {key} string"
        )
        solvers = [(slot, NewtonSolver(spec)) for slot in range(len(batch_keys))]
        _fit_until_converged(
            materialize(inputs_df.join(F.broadcast(slots_df), key).drop(key)), solvers
        )
        model_rows = (
            (batch_keys[slot], asdict(solver.model))
            for slot, solver in solvers
            if solver.model
        )
        models_df = materialize(
            models_df.unionByName(create_local_dataframe(spark, model_rows, schema))
        )
    return models_df


def _fit_until_converged(
    inputs_df: DataFrame, solvers: Sequence[tuple[int, NewtonSolver]]
) -> None:
    """Run each solver to completion on its slot's rows, sharing one scan of `inputs_df` per iteration."""
    while active_solvers := [
        (slot, solver) for slot, solver in solvers if not solver.done
    ]:
        for (_, solver), stats in zip(
            active_solvers, _aggregate_fit_statistics(inputs_df, active_solvers)
        ):
            solver.update(stats)


def _aggregate_fit_statistics(
    inputs_df: DataFrame, solvers: Sequence[tuple[int, NewtonSolver]]
) -> list[np.ndarray]:
    """Sum each solver's statistics over its rows, first within partitions and then across them with a shuffle."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sums = defaultdict(float)
        for batch in batches:
            rows_by_slot = _split_by_slot(batch)
            for solver_index, (slot, solver) in enumerate(solvers):
                if slot in rows_by_slot:
                    partial_sums[solver_index] += solver.measure(rows_by_slot[slot])
        if partial_sums:
            yield pa.record_batch(
                {"fit": list(partial_sums), "sums": list(partial_sums.values())}
            )

    stats_df = (
        inputs_df.mapInArrow(aggregate_partition, "fit bigint, sums array<double>")
        .selectExpr("fit", "posexplode(sums) AS (cell, value)")
        .groupBy("fit", "cell")
        .sum("value")
    )
    empty_table = to_arrow_schema(inputs_df.schema).empty_table()
    totals = [solver.measure(empty_table) for _, solver in solvers]
    for solver_index, stat_index, value in stats_df.collect():
        totals[solver_index][stat_index] = value
    return totals


def _split_by_slot(batch: pa.RecordBatch) -> dict[int, pa.RecordBatch]:
    slots, sizes = np.unique(batch["slot"].to_numpy(), return_counts=True)
    sorted_batch = batch.sort_by("slot") if len(slots) > 1 else batch
    return {
        slot: sorted_batch.slice(end - size, size)
        for slot, size, end in zip(slots.tolist(), sizes, sizes.cumsum())
    }
