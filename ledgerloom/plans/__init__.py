"""Batch jobs that combine sources and operators. Each is safe to rerun after a crash."""
