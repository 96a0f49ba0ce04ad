"""The jobs: rental reports and lookups, retail reports, table maintenance,
market-feed loads, and migration replication and reconciliation."""
