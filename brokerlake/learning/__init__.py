"""Machine learning models trained on the register data. All models are deterministic."""
