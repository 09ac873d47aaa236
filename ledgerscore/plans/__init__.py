"""plans of the ledgerscore package."""
