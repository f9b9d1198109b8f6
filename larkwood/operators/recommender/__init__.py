"""Training, serving and evaluation of an implicit-feedback recommender."""
