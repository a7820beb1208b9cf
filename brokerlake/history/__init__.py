"""Agent change history across directory snapshots, and point-in-time attribution of transactions."""
