"""Multi-step jobs: whole exports, folder slices, lookups and incremental upkeep."""
