"""DataFrame-to-DataFrame operators of the allocation and impact jobs."""
