"""Assembled plans: the cleaning chain, the batch job, and runnable jobs per report."""
