"""sources of the ledgerscore package."""
