"""Batch jobs that compose operators, write outputs and report the results.

Every job is safe to rerun after an interruption and replaces its previous output only on success.
"""
