"""riskframe: credit-risk feature engineering and scoring on Spark.

The library cleans and encodes applicant and credit-history tables, rolls the
one-to-many histories up to one row per applicant, joins them into a wide
feature matrix, and trains, cross-validates, tunes and applies default models.
Every step is a DataFrame-to-DataFrame function, so the work runs as ordinary
Spark jobs planned by Catalyst.
"""

__version__ = "0.1.0"
