"""Readers and writers: GPX files, Parquet layers, SQL tables, geocoder responses and GeoJSON."""
