"""Restore missing or corrupted receipt files.

The collector does not recheck a receipt once it is registered. This job re-downloads missing or
corrupted receipts and restores each one only if it is identical to the registered document. The
registry therefore stays valid, and the job is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ledgerloom.schemas import ORDER_KEY
from ledgerloom.scratch import materialize
from ledgerloom.sources.documents import fetch_documents, restore_receipts
from ledgerloom.sources.folder import Folder, Location
from ledgerloom.sources.transport import HTTP, Transport


def repair_receipts(
    damaged_receipts: DataFrame,
    base_folder: Location,
    transport: Transport = HTTP,
    registered_base: str | None = None,
) -> DataFrame:
    """Restore damaged receipts and return the outcome for each.

    Takes the output of :func:`~ledgerloom.operators.receipt_audit.damaged_receipts`.
    ``registered_base`` is the base path recorded in the registry, if the folder has since moved.
    """
    folder = Folder.at(damaged_receipts.sparkSession, base_folder)
    fetched = fetch_documents(
        damaged_receipts.withColumn("cycle_no", lit(1)), transport
    )
    restored = restore_receipts(fetched, folder, registered_base or str(folder))
    report = restored.select(
        ORDER_KEY, "receipt_path", "registered_md5", "damage", "outcome"
    )
    return materialize(report, "repairs")
