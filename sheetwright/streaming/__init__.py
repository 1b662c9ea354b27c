"""Structured Streaming jobs: continuous upload ingest, grid normalization, headcounts and
duplicate alerts, each restartable from its checkpoint."""
