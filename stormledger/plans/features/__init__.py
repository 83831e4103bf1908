"""Jobs that build the feature matrix, its samples and its train/test splits."""
