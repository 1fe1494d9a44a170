"""Models fitted to sales history, using Spark ML or aggregated moments."""
