"""Food security statistics on Spark: from publishers' raw tables to chart-ready reports."""

__version__ = "0.1.0"
