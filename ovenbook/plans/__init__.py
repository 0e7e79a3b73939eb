"""Batch jobs that stage, enrich, update and publish datasets."""
