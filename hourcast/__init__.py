"""hourcast: hourly demand forecasting and monitoring on Spark.

Raw trip events become a gap-free zone x hour panel, the panel becomes lag,
rolling and calendar features, boosted trees are trained and scored from
point-in-time history, and a message stream is watched for distribution
drift that triggers retraining behind a promotion gate.
"""

__version__ = "0.1.0"
