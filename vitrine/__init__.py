"""vitrine: a Spark-native engine for curating and querying media catalogues.

The package cleans raw catalogue feeds (movies, games, songs, books), searches
the cleaned catalogues, derives tag vocabularies and genre hierarchies, links
users' assessments to catalogue records, and applies batches of change
requests under key, vocabulary and ownership rules. Every job is a DataFrame
plan over whole tables.
"""

__version__ = "0.1.0"
