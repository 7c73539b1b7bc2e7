"""Models trained on complete records to impute missing values or repair incorrect ones."""
