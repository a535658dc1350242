"""Spark jobs that turn point-of-sale order lines into dashboard reports."""

__version__ = "0.1.0"
