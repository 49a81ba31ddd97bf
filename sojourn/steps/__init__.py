"""Intermediate results of each load step, for tracing a value through the pipeline."""
