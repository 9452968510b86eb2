"""rill: analytics jobs for text, logs, clickstreams, cell stores, feeds,
message topics, graphs and models, written as Spark DataFrame plans.

Every public function takes and returns DataFrames (or runs a streaming
query and returns its result as a DataFrame). Column names are arguments;
nothing here knows where the data lives.
"""

__all__ = ["session", "tables"]
