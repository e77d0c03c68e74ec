"""Reports on run results, and diagnostics for input data, segments and attributed lift."""
