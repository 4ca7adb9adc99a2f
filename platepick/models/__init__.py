"""Machine learning models: rating prediction from text and collaborative filtering on ratings."""
