"""End-to-end jobs: layer builds, the daily batch, restarts, incremental merges and the run ledger."""
