"""Retail analytics on Spark: clean the shops' landed feeds, build a star-schema warehouse
and compute stock, reconciliation, credit and festival-demand reports."""
