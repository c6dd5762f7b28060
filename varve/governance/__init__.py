"""Data lake governance: data quality results, lineage and documentation."""
