"""The bronze, silver and gold layers, and the jobs that load and publish them."""
