"""Predictive models that are fitted and applied with Spark."""
