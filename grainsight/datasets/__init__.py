"""Cleaned datasets: one module per source. The functions take DataFrames and write no outputs."""
