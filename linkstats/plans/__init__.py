"""End-to-end jobs: reports, the all-tasks job, feed ingest and folder-level jobs."""
