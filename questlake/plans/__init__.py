"""Layer jobs: bronze, silver and gold refreshes and incremental loads."""
