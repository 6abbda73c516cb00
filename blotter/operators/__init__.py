"""DataFrame transformations shared by streaming and batch jobs."""
