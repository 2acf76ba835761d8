"""Training and evaluation with MLlib: split, standardize, logistic regression, random forest."""
