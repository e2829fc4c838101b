"""Multi-step jobs that write tables: plan loads, history snapshots, request replay, ingestion."""
