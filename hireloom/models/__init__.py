"""Models trained on historical jobs, applications and A/B tests."""
