"""Batch jobs. Each takes a workspace and its inputs, and stores its results in the workspace."""
