"""The customer-merchant graph and the features derived from it."""
