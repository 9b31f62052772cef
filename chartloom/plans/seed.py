"""Seed the `concept` table by overwriting it from the vocabulary CSV file."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from chartloom.sources.tables import Table
from chartloom.sources.vocabulary_file import VocabularyRecords
from chartloom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class SeedReport:
    """Accepted and rejected counts, which sum to the file's non-empty lines after the header."""

    accepted: int
    rejected: int


def get_rejected_records_table(warehouse: Warehouse) -> Table:
    """Return the quarantine table of records rejected by the last seed run, with reasons."""
    return warehouse.quarantine("vocabulary_records")


def seed(warehouse: Warehouse, records: VocabularyRecords) -> SeedReport:
    """Overwrite the seed table with the accepted records and quarantine the rejected ones."""
    quarantine = get_rejected_records_table(warehouse)
    rejected_count = quarantine.replace(records.rejected())
    if rejected_count:
        logger.warning(
            "%d vocabulary records were rejected; see %s",
            rejected_count,
            quarantine.path,
        )
    accepted_count = warehouse.source("concept").replace(records.accepted())
    logger.info("concept: %d rows seeded", accepted_count)
    return SeedReport(accepted_count, rejected_count)
