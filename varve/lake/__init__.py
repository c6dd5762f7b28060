"""Storage layer: write datasets and table versions, register them in the catalog, and query them."""
