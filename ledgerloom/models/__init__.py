"""Models trained with Spark ML on the ledger and on the download log."""
