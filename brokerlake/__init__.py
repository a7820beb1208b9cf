"""Load, model and analyse a register of property agents and their transactions on Spark."""
