"""DataFrame transformations used as steps in the jobs."""
