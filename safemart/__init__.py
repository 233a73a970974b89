"""safemart: governed analytics on sensitive payer tables, built on Spark DataFrames.

The package profiles raw extracts, de-identifies them under a column policy,
builds aggregate marts, answers plain-English questions from those marts only
and keeps an append-only audit log. Every operator is a function from
DataFrames to DataFrames; actions happen only in ``sources`` (publishing),
``streaming`` and ``plans``.
"""

__version__ = "0.1.0"
