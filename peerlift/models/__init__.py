"""Statistical models that refine the segment comparison or quantify its uncertainty."""
