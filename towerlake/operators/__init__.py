"""DataFrame transformations shared by batch loads, streaming jobs and analytics."""
