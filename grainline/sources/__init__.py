"""Readers: stored tables, JSON payloads and documents, CSV ledgers and seeds, and the keyed fetch."""
