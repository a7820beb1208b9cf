"""Agent network analysis: identity resolution and co-broking."""
