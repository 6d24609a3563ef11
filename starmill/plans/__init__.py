"""Multi-step loads that write, validate and then publish tables."""
