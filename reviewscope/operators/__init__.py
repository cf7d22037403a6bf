"""Table operations over review DataFrames."""
