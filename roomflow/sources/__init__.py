"""Readers for the telemetry tables and raw exports."""
