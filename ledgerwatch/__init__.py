"""ledgerwatch: payments compliance on Spark.

DataFrame and Structured Streaming operators that clean payments, keep
counterparty history, flag suspicious payments, erase personal data on
request, classify operational incidents and publish audit and model
evidence. Operators are plain functions from DataFrames to a DataFrame;
jobs in ``ledgerwatch.plans`` read tables, run operators and write results.
"""

__version__ = "0.1.0"
