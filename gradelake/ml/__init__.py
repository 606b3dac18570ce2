"""Training, persistence, inference and evaluation for the at-risk model."""
