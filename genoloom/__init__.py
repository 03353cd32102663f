"""Genotype quality control, imputation and association testing on Apache Spark."""

__version__ = "0.2.0"
