"""Structured Streaming jobs: rollups, slice upserts, release watching and publication activity kept current as files land."""
