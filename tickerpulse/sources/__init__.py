"""Readers for landed tables and payloads, and the sinks the jobs write to."""
