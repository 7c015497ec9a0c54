"""Structured Streaming jobs for incoming GPX files and the live feed of GPS fixes from devices."""
