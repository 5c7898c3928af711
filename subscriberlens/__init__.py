"""Subscriber analytics on Spark.

Composable DataFrame operators and ready-made jobs for subscription businesses:
paywall conversion, A/B experiment readouts with Welch t-tests, trial renewal,
consent-based user recognition, and engagement benchmarks for B2B licence
contracts. Everything is expressed with Spark's own DataFrame expressions so
that Catalyst plans the work and it runs distributed.
"""

__version__ = "0.1.0"
