"""Genotype data transformations that take and return DataFrames without writing output tables."""
