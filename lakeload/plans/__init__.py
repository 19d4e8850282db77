"""Multi-step plans: batch folds, gates with reports, and whole daily loads."""
