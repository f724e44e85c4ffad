"""DataFrame transformations for selection, featurization, training, scoring and evaluation."""
