"""Export pseudonymized, date-shifted persons and conditions for research.

Keys and shifts depend only on the secret and the id, so they are stable across loads. All of a
person's dates are shifted by the same number of days, which preserves the intervals between them.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import concat, conv, expr, lit, sha2, substring

from chartloom.operators.lookup import Lookup
from chartloom.operators.records import (
    select_condition_person_ids,
    latest_conditions,
    latest_patients,
)
from chartloom.sources.files import Folder, escape_glob

logger = logging.getLogger(__name__)

_MAX_DATE_SHIFT_DAYS = 365


@dataclass(frozen=True)
class PseudonymizedRelease:
    """Tables `person` and `condition` in `folder`, with the re-identification key in `key_folder`."""

    folder: str
    key_folder: str

    def write(
        self, raw_patients: DataFrame, raw_conditions: DataFrame, secret: str
    ) -> int:
        """Write the latest versions to new folders. Return the count of dropped orphan conditions."""
        spark = raw_patients.sparkSession
        if not secret:
            raise ValueError("without a secret anyone could work out the pseudonyms")
        release_path, key_path = (
            f"{Folder(spark, path).path}/" for path in (self.folder, self.key_folder)
        )
        if key_path.startswith(release_path):
            raise ValueError("the key must be kept apart from the release")

        def hash_id(namespace: str, id_col: str) -> Column:
            return sha2(concat(lit(f"{secret}:{namespace}:"), id_col), 256)

        shift_hash = conv(substring(hash_id("shift", "person_id"), 1, 8), 16, 10).cast(
            "bigint"
        )
        pseudonym_cols = {
            "person_key": hash_id("person", "person_id"),
            "shift": (1 + shift_hash % _MAX_DATE_SHIFT_DAYS).cast("int"),
        }
        patients = latest_patients(raw_patients, "gender_concept_id", "birth_date")
        persons = Lookup(patients.withColumns(pseudonym_cols), "person_id")
        persons.rows.select("person_key", "person_id").write.parquet(self.key_folder)
        persons.rows.selectExpr(
            "person_key",
            "gender_concept_id",
            "year(birth_date - shift) AS year_of_birth",
        ).sortWithinPartitions("person_key").write.parquet(f"{self.folder}/person")

        fields = ("person_id", "code", "start_date", "end_date")
        conditions = latest_conditions(raw_conditions, *fields)
        orphan_metrics = Observation()
        (
            persons.join(
                conditions, "left", select_condition_person_ids(raw_conditions)
            )
            .observe(orphan_metrics, expr("count_if(person_key IS NULL) AS conditions"))
            .filter("person_key IS NOT NULL")
            .select(
                "person_key",
                hash_id("condition", "id").alias("condition_key"),
                expr("code AS condition_source_value"),
                expr("start_date - shift AS condition_start_date"),
                expr("end_date - shift AS condition_end_date"),
            )
            .sortWithinPartitions("condition_key")
            .write.parquet(f"{self.folder}/condition")
        )
        if orphan_count := orphan_metrics.get["conditions"]:
            logger.warning(
                "%d conditions were left out for lack of a patient", orphan_count
            )
        return orphan_count

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the released persons, left-joined to their conditions."""
        persons, conditions = (
            spark.read.parquet(escape_glob(f"{self.folder}/{name}"))
            for name in ("person", "condition")
        )
        return persons.join(conditions, "person_key", "left").select(
            "person_key", "condition_key", *persons.columns[1:], *conditions.columns[2:]
        )
