"""Entity resolution for customer records."""
