"""Three outlier detectors over unscaled numeric columns, and the rule that combines them."""
