"""Training, persistence, scoring and explainability for default risk models."""
