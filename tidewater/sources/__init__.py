"""Readers and writers: raw tables, topic envelopes, landed documents and sinks."""
