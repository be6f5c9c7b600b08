"""Machine learning models trained on loaded and archived events."""
