"""photonflow: Spark-native data work for solar series forecasting, rated-photo
labelling and classification, and object detection over video frames.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, windows, joins and aggregates; Python runs on executors only for
pixels, model kernels and raw file output.
"""

__version__ = "0.1.0"
