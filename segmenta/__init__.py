"""segmenta: daily audience segmentation on Spark.

The package turns raw advertising inputs (code tables, per-device activity and
prediction snapshots, retargeting events and stored audience rules) into

* a unified segment dictionary per day,
* custom audience memberships per day, and
* one sorted, exposed segment list per valid device per day,

plus the reports and streaming jobs that watch them. Every operator is a
``DataFrame -> DataFrame`` function built from Spark built-ins, so Catalyst
prunes columns, pushes filters to the scan and plans the shuffles.

Sub-packages:

``sources``    declared input schemas, table readers and the day-partitioned store
``functions``  column expressions: day arithmetic, id classification, prices
``operators``  dictionary, profile, rule, purchase, report and sketch operators
``plans``      the daily jobs (dictionary, members, profiles) and runnable jobs
``streaming``  Structured Streaming versions of the event jobs
"""

__version__ = "0.1.0"
