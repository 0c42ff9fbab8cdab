"""tripstack: metered taxi trip analytics on Apache Spark.

The package lands raw trip records and the zone lookup (bronze), cleans and
enriches them with six quality rules plus zone and payment labels (silver),
and publishes reporting marts (gold).  Every operator is a DataFrame to
DataFrame transformation built from Spark's own operators, so Catalyst plans,
prunes and pushes down the whole job; sources, sinks and layer jobs are the
only places that touch storage.
"""

__version__ = "0.1.0"
