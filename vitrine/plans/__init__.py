"""Batch plans: change batches over catalogues, assessments and accounts, and the start-up load."""
