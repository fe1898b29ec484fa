"""Input preparation, training, scoring, evaluation and persistence for the delay models."""
