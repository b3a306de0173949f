"""Jobs (write tables) and queries (return DataFrames) built from the operators."""
