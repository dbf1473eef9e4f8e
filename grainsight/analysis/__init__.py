"""Analyses built on the cleaned datasets. The functions take DataFrames and write no outputs."""
