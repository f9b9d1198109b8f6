"""Feature preparation, training, tuning and evaluation for forest cell classifiers."""
