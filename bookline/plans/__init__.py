"""Query plans over named table folders, and whole jobs (batch ingest and publish)."""
