"""Multi-step jobs that build and maintain stored tables."""
