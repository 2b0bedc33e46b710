"""The point-in-time feature store and the training datasets built from it."""
