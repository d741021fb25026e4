"""roomflow: building telemetry and room occupancy analytics on Spark.

Every operator is a function from DataFrames to DataFrames keyed by room (or
recording, meter, device), so one job handles a whole estate of rooms.
"""

__version__ = "0.1.0"
