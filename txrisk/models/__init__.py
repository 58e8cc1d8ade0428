"""Training, persistence, scoring and explainability for boosted-tree fraud models."""
