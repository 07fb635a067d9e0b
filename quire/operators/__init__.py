"""DataFrame-to-DataFrame logic of the jobs."""
