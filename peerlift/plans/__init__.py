"""Restartable batch jobs that compose operators and write output tables."""
