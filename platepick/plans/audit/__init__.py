"""Data quality jobs that surface problems before they affect recommendations."""
