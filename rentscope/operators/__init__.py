"""DataFrame-to-DataFrame building blocks of the rental jobs."""
