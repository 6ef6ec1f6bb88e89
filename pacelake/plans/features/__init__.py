"""Features for the lap time models: training data, encoding, averages, scaling, sequences and validation."""
