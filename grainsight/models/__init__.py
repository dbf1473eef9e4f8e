"""Statistical models. All passes over the data run in Spark; only aggregates and coefficients are collected."""
