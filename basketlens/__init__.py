"""Retail analytics on Spark: clean invoice lines, score and segment customers, report sales."""
