"""Models trained on prices and notes."""
