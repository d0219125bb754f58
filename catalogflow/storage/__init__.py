"""Storage layer: datasets, zones, merged tables and scratch space."""
