"""Analytical queries over points and trips: demand, speed, data quality, maps and routes."""
