"""Runnable plans: batch reports over a data folder and end-to-end streaming jobs."""
