"""DataFrame transformations shared by the audit's batch and streaming jobs."""
