"""Training, persistence and scoring of lateness models."""
