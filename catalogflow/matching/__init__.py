"""Entity resolution and similarity matching for relisted products, misspelt brands, imitations and substitutes."""
