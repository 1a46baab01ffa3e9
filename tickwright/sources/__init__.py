"""Readers and writers for the tick store, the landed frames and the topic."""
