"""The analyses: paywall conversion, experiment readout, trial renewal,
consent recognition, the B2B engagement benchmark, ingestion and data quality.

Each module holds DataFrame-to-DataFrame operators, ``run_*`` functions that
read a folder of raw tables with the standard parameters, and reference SQL
that states the same result independently for tests.
"""
