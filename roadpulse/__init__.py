"""roadpulse: incident impact analytics and deployment planning on Apache Spark.

The package turns a raw export of traffic-incident records into a clean
current-incidents table, measures each incident's impact from its temporal
neighbours on the same corridor, profiles data quality and text, trains MLlib
models, and assembles deployment plans for upcoming events.  Every job is a
DataFrame program; see README.md for the job catalogue.
"""

__version__ = "0.1.0"
