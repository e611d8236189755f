"""Feature preparation, fitted models, scoring and evaluation."""
