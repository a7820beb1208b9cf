"""Domain-agnostic DataFrame operators. Each tolerates a heavily skewed key."""
