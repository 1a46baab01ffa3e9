"""Structured Streaming jobs: feed normalisation, ingest, candles, latest
prices, de-duplication and alerts, each with a checkpoint so a restart
resumes where the last committed micro-batch ended."""
