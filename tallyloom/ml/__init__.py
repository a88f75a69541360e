"""Training, storing, scoring and evaluating classifiers."""
