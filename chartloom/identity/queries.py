"""Patient identity queries over the source tables in `data`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartloom.identity import anonymity, linkage, match_model, pseudonyms, versions
from chartloom.sources.scratch import new_scratch_path
from chartloom.sources.snapshot import Data, read_tables
from chartloom.sources.warehouse import stored


def patient_history(
    spark: SparkSession, data: Data, output_dir: str | None = None
) -> DataFrame:
    """Store the history of each patient's gender, birth date and address as validity periods."""
    periods = versions.build_validity_periods(*read_tables(spark, data, "raw_patients"))
    return stored(periods, "patient_history", output_dir)


def provider_overlap(spark: SparkSession, data: Data) -> DataFrame:
    """Count shared patients and conflicting records for each pair of providers."""
    return versions.shared_patients(*read_tables(spark, data, "raw_patients"))


def duplicate_patient_pairs(
    spark: SparkSession, data: Data, max_edits: int = 2
) -> DataFrame:
    """Find likely duplicate patients by exact birth date and fuzzy name match."""
    return linkage.find_fuzzy_matches(
        *read_tables(spark, data, "raw_patients"), max_edits
    )


def patient_identity_groups(
    spark: SparkSession, data: Data, output_dir: str | None = None
) -> DataFrame:
    """Store one master id for all linked records of a patient, following links across providers."""
    master_ids = linkage.assign_master_ids(*read_tables(spark, data, "raw_patients"))
    return stored(master_ids, "patient_master_id", output_dir)


def patient_match_model(spark: SparkSession, data: Data) -> DataFrame:
    """Train a match model on linked records and score the unlinked candidate pairs."""
    return match_model.score_candidate_pairs(*read_tables(spark, data, "raw_patients"))


def anonymous_patient_counts(
    spark: SparkSession, data: Data, min_patients: int = 11
) -> DataFrame:
    """Count patients by birth year, gender and home area, generalized to satisfy k-anonymity."""
    return anonymity.build_k_anonymous_groups(
        *read_tables(spark, data, "raw_patients"), min_patients
    )


def research_extract(
    spark: SparkSession, data: Data, secret: str = "study-2025"
) -> DataFrame:
    """Build a trial release of pseudonymized, date-shifted persons and conditions."""
    release = pseudonyms.PseudonymizedRelease(
        new_scratch_path(spark, "release"), new_scratch_path(spark, "release-key")
    )
    release.write(*read_tables(spark, data, "raw_patients", "raw_conditions"), secret)
    return release.read(spark)
