"""Named reports and jobs, each a function of (spark, root, ...)."""
