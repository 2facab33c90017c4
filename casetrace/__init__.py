"""Case-tracing analytics on Spark.

Bulk-loads raw delimited case files, normalises them into nine keyed tables
(victims, associates, hospitals, locations, treatments and the four link tables
between them), checks the model's integrity and answers the outbreak reports.
Every job is a DataFrame plan that Catalyst optimises and Spark runs at scale.
"""

__version__ = "0.1.0"
