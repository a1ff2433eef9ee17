"""Toxicity classifier: logistic regression on hashed word features, trained with FTRL-Proximal."""
