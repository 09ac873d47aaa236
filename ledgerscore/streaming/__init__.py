"""streaming of the ledgerscore package."""
