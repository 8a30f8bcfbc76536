"""Training, persistence and inference for the classifiers that produce the model score."""
