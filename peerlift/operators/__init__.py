"""DataFrame transformations for the daily pipeline. None of them write tables."""
