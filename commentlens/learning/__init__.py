"""Models trained on the comment history."""
