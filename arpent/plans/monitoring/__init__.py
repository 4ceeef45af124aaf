"""Service monitoring based on the request log: traffic, errors, latency, alerts and outages."""
