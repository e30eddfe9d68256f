"""gamepulse: a Spark job library that measures attention to video games.

It cleans and merges catalog records, live-stream audience snapshots and forum
text, links stream categories to catalog titles with a distributed fuzzy join,
scores sentiment with a lexicon method, and builds a star schema with rankings,
summaries and data-quality checks. Every job is a DataFrame transform; state is
kept in Parquet folders under a warehouse root.
"""

__all__ = ["schemas"]
