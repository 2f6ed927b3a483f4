"""gridlens: DataFrame operators and jobs for revised energy-market time series.

The library ingests an append-only revision log of electricity-market observations
(generation, load and day-ahead prices), resolves each point to its latest published
value, places it on the local market calendar and answers before/after questions
around a cutoff date.  Every operator is a function from DataFrames to DataFrames, so
Catalyst plans each job as a whole; jobs that own a sink take table locations as
arguments.
"""

from gridlens.config import DEFAULT_CONFIG, MarketConfig

__all__ = ["DEFAULT_CONFIG", "MarketConfig"]
