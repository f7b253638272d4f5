"""tagsmith: rule-driven user tagging on Spark.

A tag catalog describes families of tags; each family names a source table, a feature
to derive per user and the rules (literals or inclusive ranges) that turn the feature
into tag ids. Jobs match users to rules, merge the tags into stored profiles and write
the profiles back by user key, all as DataFrame plans.
"""

__version__ = "0.1.0"
