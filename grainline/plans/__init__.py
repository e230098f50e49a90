"""Runnable jobs and queries: each takes a session and the folder of stored tables."""
