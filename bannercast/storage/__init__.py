"""Storage for results and intermediate data."""
