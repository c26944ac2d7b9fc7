"""Analyses, BI extracts, churn model and whole jobs built from the operators."""
