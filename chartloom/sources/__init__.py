"""Data sources and storage: inboxes, the vocabulary file, tables and the ledger."""
