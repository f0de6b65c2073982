"""Spark jobs that locate phone calls in a radio network and report on calls, cells and SIMs."""

__version__ = "0.1.0"
