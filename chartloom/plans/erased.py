"""Suppression list of erased persons, which stops later jobs from reloading their records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sha2,
    substr,
    when,
)

from chartloom.functions.clinical import RELATIVE_PREFIX, strip_uuid_prefix
from chartloom.functions.documents import JsonPath
from chartloom.functions.names import quoted
from chartloom.operators.lookup import Lookup
from chartloom.operators.projection import select_once
from chartloom.sources.warehouse import Warehouse


def owner_person_id(store: str) -> Column:
    """Return the person id that a landing zone or raw table row belongs to, or null if unknown."""
    if store == "raw_patients":
        return col("id")
    if store == "raw_conditions":
        return _referenced_person_id(col("subject_reference"))
    relative_path = substr("object_path", length("batch_name") + 1)
    patient_id = nullif(
        regexp_extract(relative_path, r"(?s)^/patient/(.*)\.json\z", 1), lit("")
    )
    subject_id = _referenced_person_id(
        JsonPath.parse("resource_json").at("subject", "reference").text()
    )
    return when(relative_path.startswith("/condition/"), subject_id).otherwise(
        patient_id
    )


class ErasedPersons:
    """A warehouse's suppression list of erased persons. Stores SHA-256 digests, not raw ids."""

    def __init__(self, warehouse: Warehouse):
        self._table = warehouse.state("erased_persons")

    def add(self, person_ids: DataFrame) -> None:
        digests = (
            person_ids.select(sha2("person_id", 256).alias("_owner"))
            .dropna()
            .distinct()
        )
        if self._table.exists():
            digests = digests.join(self._table.read(), "_owner", "left_anti")
        self._table.append(digests)

    def marked(self, df: DataFrame, store: str) -> DataFrame:
        """Add an `_erased` column holding the person's digest if they were erased, else null."""
        erased_digests = self._table.read().distinct().withColumn("_erased", lit(True))
        with_owner = select_once(df, "*", _owner=sha2(owner_person_id(store), 256))
        joined = Lookup(erased_digests, "_owner").join_sparse(with_owner, "left")
        return joined.withColumn("_erased", when(col("_erased"), col("_owner")))

    def removed_from(self, df: DataFrame, store: str = "landed_objects") -> DataFrame:
        if not self._table.exists():
            return df
        return (
            self.marked(df, store)
            .filter("_erased IS NULL")
            .select(*map(quoted, df.columns))
        )


def _referenced_person_id(reference: Column) -> Column:
    return regexp_replace(strip_uuid_prefix(reference), f"^{RELATIVE_PREFIX}", "")
