"""DataFrame -> DataFrame operators over statements and the ledger."""
