"""Catalogue reports on brands, categories, products, prices and ingredients.

Each report is a DataFrame transformation that can run on any processed dataset, paired with a
``(spark, data_dir)`` query that applies it to the tables in a data directory. Most reports
deduplicate products with ``deduplicate_by_key`` and drop rows with a null id.
"""
