"""Named jobs and reports: each is a function of (spark, base folder) returning a DataFrame."""
