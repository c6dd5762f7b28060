"""Flight pipeline: from landed CSV files to a star schema, a wide table and on-time performance reports."""
