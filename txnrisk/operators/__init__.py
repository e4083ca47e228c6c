"""DataFrame-to-DataFrame operators: labelling, profiles, positions, samples,
features, models and review metrics."""
