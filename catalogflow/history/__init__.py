"""Change tracking across snapshots, and incremental maintenance of the stored tables.

Each report first reduces the data to one row per product and day. This bounds each window partition
by the number of days, regardless of how many duplicates a product has.
"""
