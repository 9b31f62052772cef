"""Run the data quality checks declared by the models."""

from __future__ import annotations

import functools
import logging
from collections.abc import Collection
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql.functions import col, lit

from chartloom.models.definitions import MODELS, Model
from chartloom.operators.checks import TableReader, count_failures
from chartloom.operators.projection import union_all

logger = logging.getLogger(__name__)


class CheckResult(NamedTuple):
    model: str
    column_name: str
    check_name: str
    failures: int
    passed: bool


@dataclass(frozen=True)
class CheckReport:
    """Data quality results, one per declared check."""

    results: list[CheckResult]

    @property
    def passed(self) -> bool:
        return all(result.passed for result in self.results)


def run_checks(
    read_table: TableReader, models: Collection[Model] = MODELS
) -> CheckReport:
    """Run all checks in one query without failing fast. `read_table` loads a model table by name."""
    read_table = functools.cache(read_table)
    failure_counts = union_all(
        count_failures(read_table(model.table), model.checks, read_table).withColumn(
            "model", lit(model.name)
        )
        for model in models
        if model.checks
    )
    results_df = failure_counts.withColumn("passed", col("failures") == 0)
    results = sorted(CheckResult(**row.asDict()) for row in results_df.collect())
    for result in results:
        if not result.passed:
            logger.warning("%s.%s fails %s %d times", *result[:4])
    return CheckReport(results)
