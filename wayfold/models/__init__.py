"""Models trained on recorded trips."""
