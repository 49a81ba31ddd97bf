"""Readers for landed input data, each with an explicit schema."""
