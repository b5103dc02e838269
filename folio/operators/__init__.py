"""DataFrame-to-DataFrame steps used by the jobs."""
