"""Publishing: export full copies of the model tables for consumers outside the warehouse."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from chartloom.models.definitions import MODELS, Model
from chartloom.plans.attempts import map_concurrently, with_one_retry
from chartloom.sources.files import escape_glob
from chartloom.sources.scratch import materialize
from chartloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_TABLE_PLACEHOLDER = "{table}"


class Destination(Protocol):
    """A sink for published tables."""

    def replace(self, model: Model, df: DataFrame) -> None:
        """Overwrite the model's table with `df`, leaving it unchanged if computing `df` fails."""

    def read(self, spark: SparkSession, model: Model) -> DataFrame:
        """Read the model's published table."""


@dataclass(frozen=True)
class FolderDestination:
    """Writes each table to a `table=NAME` subdirectory, in any file format Spark supports.

    Each table is written as a partition of the root using dynamic partition overwrite, so Spark
    stages the new files and commits them only once all are complete.
    """

    root: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def replace(self, model: Model, df: DataFrame) -> None:
        observation = Observation()
        observed_df = df.observe(observation, count("*").alias("n"))
        output_df = observed_df.withColumn("table", lit(model.table))
        writer = output_df.write.partitionBy("table").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.save(self.root, self.format, "overwrite", **self.options)
        if not observation.get["n"]:
            df.limit(0).write.save(
                self.path(model), self.format, "overwrite", **self.options
            )

    def read(self, spark: SparkSession, model: Model) -> DataFrame:
        return spark.read.load(
            escape_glob(self.path(model)), self.format, **self.options
        )

    def path(self, model: Model) -> str:
        return f"{self.root}/table={model.table}"


@dataclass(frozen=True)
class CatalogDestination:
    """Writes to a database in any configured catalog, storing model descriptions as comments.

    Not every catalog replaces tables atomically, so the data is fully materialized in scratch
    space before the overwrite. The same applies to `ConnectorDestination`.
    """

    database: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def replace(self, model: Model, df: DataFrame) -> None:
        name = f"{self.database}.{model.table}"
        materialize(df).write.saveAsTable(
            name, self.format, "overwrite", **self.options
        )
        df.sparkSession.sql(
            "COMMENT ON TABLE IDENTIFIER(:name) IS :text",
            {"name": name, "text": model.description},
        )

    def read(self, spark: SparkSession, model: Model) -> DataFrame:
        return spark.table(f"{self.database}.{model.table}")


@dataclass(frozen=True)
class ConnectorDestination:
    """Writes to a database or warehouse through a Spark data source, such as `jdbc`.

    The `{table}` placeholder in option values is replaced with the table name, as in
    `{"url": ..., "dbtable": "analytics.{table}"}`.
    """

    format: str
    options: Mapping[str, str] = field(repr=False)

    def __post_init__(self) -> None:
        if not any(_TABLE_PLACEHOLDER in value for value in self.options.values()):
            raise ValueError(
                f"no option has {_TABLE_PLACEHOLDER}, so each table would replace the last"
            )

    def replace(self, model: Model, df: DataFrame) -> None:
        writer = (
            materialize(df).write.format(self.format).options(**self._options_of(model))
        )
        writer.mode("overwrite").save()

    def read(self, spark: SparkSession, model: Model) -> DataFrame:
        return spark.read.format(self.format).options(**self._options_of(model)).load()

    def _options_of(self, model: Model) -> dict[str, str]:
        return {
            key: value.replace(_TABLE_PLACEHOLDER, model.table)
            for key, value in self.options.items()
        }


@dataclass(frozen=True)
class PublishReport:
    """Row counts for published tables, and errors for tables that still failed after a retry."""

    rows: dict[str, int]
    errors: dict[str, BaseException]

    def raise_on_failure(self) -> None:
        if self.errors:
            cause = next(iter(self.errors.values()))
            raise RuntimeError(
                f"tables not published: {sorted(self.errors)}"
            ) from cause


def publish(
    warehouse: Warehouse,
    destination: Destination,
    models: Collection[Model] = MODELS,
    retry_delay_seconds: float = 0,
) -> PublishReport:
    """Publish the stored model tables. Each is retried once, and failures do not affect others."""

    def export(model: Model) -> int:
        observation = Observation()
        df = warehouse.analytics(model.table).read()
        destination.replace(model, df.observe(observation, count("*").alias("rows")))
        return observation.get["rows"]

    def export_with_retry(model: Model) -> int:
        return with_one_retry(
            f"publishing {model.table}", lambda: export(model), retry_delay_seconds
        )

    report = PublishReport({}, {})
    for model, future in map_concurrently(
        warehouse.spark, export_with_retry, models
    ).items():
        if error := future.exception():
            report.errors[model.table] = error
            logger.error("%s was not published", model.table, exc_info=error)
        else:
            report.rows[model.table] = future.result()
            logger.info("%s: %d rows published", model.table, future.result())
    return report
