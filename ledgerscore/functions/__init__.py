"""functions of the ledgerscore package."""
