"""Permanently erase persons from the landing zone, the raw tables and the ten models."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit

from chartloom.functions.documents import JsonPath
from chartloom.functions.times import parse_local_date
from chartloom.models.definitions import MODELS
from chartloom.plans.attempts import map_concurrently
from chartloom.plans.build import ModelRun, raise_unless_built
from chartloom.plans.erased import ErasedPersons, owner_person_id
from chartloom.plans.loading import unreadable_objects
from chartloom.plans.rewrites import finish_rewrite, rewrite_batches
from chartloom.quality.deliveries import find_rejected_objects
from chartloom.sources.tables import Table
from chartloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

STORES = ("landed_objects", "raw_patients", "raw_conditions")


class BatchErasure(NamedTuple):
    """Row count before erasure and number of persons erased, for one batch of a store."""

    store: str
    batch_name: str
    rows_before: int
    persons_erased: int


@dataclass(frozen=True)
class ErasureReport:
    """Per-batch results for all stores, and the count of unreadable conditions with unknown owner."""

    batches: list[BatchErasure]
    unchecked_objects: int


def erase(
    warehouse: Warehouse, person_ids: DataFrame, as_of: date | None = None
) -> ErasureReport:
    """Erase each given `person_id` from all batches and versions, then rebuild the models.

    The persons are added to the suppression list first, and each step removes everyone on it, so
    rerunning completes an interrupted erasure. Unaffected batches are not rewritten.
    """
    erased_persons = ErasedPersons(warehouse)
    erased_persons.add(person_ids)

    def erase_from_store(store: str) -> list[BatchErasure]:
        return _erase_from_table(warehouse.source(store), store, erased_persons)

    futures = map_concurrently(warehouse.spark, erase_from_store, STORES).values()
    batches = [batch for future in futures for batch in future.result()]
    _erase_from_table(
        unreadable_objects(warehouse, "patient"), "landed_objects", erased_persons
    )

    raise_unless_built(
        ModelRun(warehouse, warehouse, full_refresh=True, as_of=as_of).build_all()
    )
    for model in MODELS:
        warehouse.analytics(model.table).forget_earlier()

    quarantine = warehouse.quarantine("unchecked_by_erasure")
    conditions = warehouse.read("landed_objects").filter("resource_type = 'condition'")
    unchecked_count = quarantine.replace(
        find_rejected_objects(conditions).select("object_path", "batch_name")
    )
    if unchecked_count:
        logger.warning(
            "%d unreadable conditions went unchecked; see %s",
            unchecked_count,
            quarantine.path,
        )
    return ErasureReport(batches, unchecked_count)


def find_persons_born_before(
    raw_patients: DataFrame, landed_objects: DataFrame, cutoff: date
) -> DataFrame:
    """Return each `person_id` with a birth date before `cutoff` in any raw or landed record."""
    landed_births = landed_objects.filter("resource_type = 'patient'").select(
        owner_person_id("landed_objects"),
        JsonPath.parse("resource_json").at("birthDate").text(),
    )
    births = raw_patients.selectExpr("id AS person_id", "birthdate").union(
        landed_births
    )
    return births.filter(parse_local_date("birthdate") < lit(cutoff)).select(
        "person_id"
    )


def _erase_from_table(
    table: Table, store: str, erased_persons: ErasedPersons
) -> list[BatchErasure]:
    if not table.exists():
        return []
    finish_rewrite(table)
    marked = erased_persons.marked(table.read(), store)
    counts = marked.groupBy("batch_name").agg(count("*"), count_distinct("_erased"))
    batches = [BatchErasure(store, *row) for row in counts.collect()]
    if affected_batches := [
        batch.batch_name for batch in batches if batch.persons_erased
    ]:
        affected_df = table.read().filter(col("batch_name").isin(affected_batches))
        rewrite_batches(
            table,
            erased_persons.removed_from(affected_df, store),
            affected_batches,
            gather=False,
        )
    table.forget_earlier()
    return batches
