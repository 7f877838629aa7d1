"""cdrlens: Spark jobs for USSD offer-purchase call records.

The package cleans and pseudonymises raw record lines, rolls them up into
business indicators, builds a 30-minute activity series with forecasting
features, fits and explains tree forecasts, raises alerts with their likely
cause and publishes serving tables. Every operator is a function from
DataFrames to a DataFrame; the end-to-end jobs in :mod:`cdrlens.plans`
compose them and write each stage as a table.
"""

from cdrlens.config import Params

__all__ = ["Params"]
