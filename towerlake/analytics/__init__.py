"""Traffic and signal analytics on the silver and gold layers, by region and tower."""
