"""Build and write the models, either incrementally or as a full refresh."""

from __future__ import annotations

import enum
import logging
from collections.abc import Collection, Mapping
from concurrent.futures import Future
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructField, StructType

from chartloom.models.definitions import (
    CONDITION_BY_GENDER,
    LAYERS,
    MODELS_BY_TABLE,
    MODELS,
    Model,
)
from chartloom.models.descriptions import COLUMN_DESCRIPTIONS
from chartloom.models.marts import compute_code_counts
from chartloom.operators.keyed import filter_new_keys
from chartloom.plans.attempts import map_concurrently
from chartloom.sources.scratch import materialize, release
from chartloom.sources.snapshot import Sources
from chartloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


class Status(enum.Enum):
    BUILT = "built"
    FAILED = "failed"
    SKIPPED = "skipped"


@dataclass(frozen=True)
class ModelResult:
    """The outcome of building one model."""

    status: Status
    rows_written: int = 0
    unreadable_times: int = 0
    error: BaseException | None = None


class ModelRunError(RuntimeError):
    """Raised when any model in a run failed or was skipped."""


def raise_unless_built(results: Mapping[str, ModelResult]) -> Mapping[str, ModelResult]:
    """Return `results` if every model was built; otherwise raise `ModelRunError`."""
    unbuilt = {
        name: r.status.value
        for name, r in results.items()
        if r.status is not Status.BUILT
    }
    if unbuilt:
        cause = next(result.error for result in results.values() if result.error)
        raise ModelRunError(f"models not built: {unbuilt}") from cause
    return results


@dataclass(frozen=True)
class ModelRun:
    """A single run of the models.

    Attributes:
        warehouse: The warehouse that the models are written to.
        sources: Source of the raw tables and the vocabulary; often the warehouse itself.
        full_refresh: Overwrite existing rows. Otherwise keyed models only append rows with new
            keys and never update existing rows.
        as_of: Reference date for computing ages; today if None.
        audit_columns: Constant columns added to every row written, such as a run number.
    """

    warehouse: Warehouse
    sources: Sources
    full_refresh: bool = False
    as_of: date | None = None
    audit_columns: Mapping[str, int | str] = field(default_factory=dict)

    def build_all(self, models: Collection[Model] = MODELS) -> dict[str, ModelResult]:
        """Build layer by layer. A failed model keeps its old rows; its dependents are skipped."""
        results: dict[Model, ModelResult] = {}
        for layer in LAYERS:
            stale_tables = {
                m.table
                for m, result in results.items()
                if result.status is not Status.BUILT
            }
            selected = [model for model in layer if model in models]
            results.update({model: ModelResult(Status.SKIPPED) for model in selected})
            runnable = [
                model for model in selected if stale_tables.isdisjoint(model.inputs)
            ]
            for model, future in self._build_together(runnable).items():
                if error := future.exception():
                    logger.error("%s failed", model.name, exc_info=error)
                    results[model] = ModelResult(Status.FAILED, error=error)
                else:
                    results[model] = future.result()
        return {model.name: result for model, result in results.items()}

    def build(self, model: Model, code_counts: DataFrame | None = None) -> ModelResult:
        """Build one model and report the number of rows written and unparseable dates or times.

        Code reports reuse `code_counts`, the output of `compute_code_counts`, if it is provided.
        """
        target = self.warehouse.analytics(model.table)
        primary_input, *other_inputs = [self._read(name) for name in model.inputs]
        incremental = model.input_key and not self.full_refresh and target.exists()
        if incremental:
            primary_input = filter_new_keys(
                primary_input, model.input_key, target.read().select(model.key)
            )

        primary_input, raw_counts = _observe_non_null_counts(
            primary_input, model.parsed_times.values()
        )
        df = model.rows([primary_input, *other_inputs], self.as_of, code_counts)
        df, parsed_counts = _observe_non_null_counts(df, model.parsed_times)
        df = df.withColumns(
            {name: lit(value) for name, value in self.audit_columns.items()}
        )
        df = _with_comments(df, COLUMN_DESCRIPTIONS.get(model.table, {}))
        if incremental:
            rows_written = target.append(df)
        else:
            rows_written = target.replace(df, {"description": model.description})

        parse_failures = (
            raw_counts.get["values"] - parsed_counts.get["values"]
            if raw_counts and rows_written
            else 0
        )
        logger.info(
            "%s: %d rows written, %d unreadable times",
            model.table,
            rows_written,
            parse_failures,
        )
        return ModelResult(Status.BUILT, rows_written, parse_failures)

    def _build_together(
        self, models: Collection[Model]
    ) -> dict[Model, Future[ModelResult]]:
        code_counts = self._shared_counts(models)
        futures = map_concurrently(
            self.warehouse.spark, lambda m: self.build(m, code_counts), models
        )
        if code_counts is not None:
            release(code_counts)
        return futures

    def _shared_counts(self, models: Collection[Model]) -> DataFrame | None:
        """Materialize the gender report's code counts if other reports can reuse them."""
        if (
            CONDITION_BY_GENDER not in models
            or sum(model.counts_codes for model in models) < 2
        ):
            return None
        try:
            return materialize(
                compute_code_counts(*map(self._read, CONDITION_BY_GENDER.inputs))
            )
        except Exception:
            # The error may come from the person input, which must not fail reports that don't use it.
            logger.warning(
                "shared counts failed; each report counts for itself", exc_info=True
            )
            return None

    def _read(self, name: str) -> DataFrame:
        """Read a source or model table. A model that was never written is evaluated as a view."""
        if name not in MODELS_BY_TABLE:
            return self.sources.read(name)
        table = self.warehouse.analytics(name)
        model = MODELS_BY_TABLE[name]
        if table.exists():
            return table.read()
        return model.rows([self._read(parent) for parent in model.inputs], self.as_of)


def _observe_non_null_counts(
    df: DataFrame, columns: Collection[str]
) -> tuple[DataFrame, Observation | None]:
    """Attach an observation that counts non-null values in `columns`, avoiding a second scan."""
    if not columns:
        return df, None
    observation = Observation()
    return (
        df.observe(observation, sum(map(count, columns)).alias("values")),
        observation,
    )


def _with_comments(df: DataFrame, comments: Mapping[str, str]) -> DataFrame:
    fields = [
        (
            StructField(
                column.name, column.dataType, True, {"comment": comments[column.name]}
            )
            if column.name in comments
            else column
        )
        for column in df.schema
    ]
    return df.to(StructType(fields))
