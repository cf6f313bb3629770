"""tidepool: a customer-data lake on Spark.

Land uploaded files as tables, register and clone existing Parquet data,
read multi-part tables whose schemas drift, query the latest snapshot with
SQL, run YAML-defined SQL pipelines, export to Parquet, CSV and JDBC, profile
datasets, train and apply classifiers, and run the lake's customer analytics
(identity resolution, sessions, attribution, purchases) as Spark jobs.
"""

from tidepool.lake import Lake
from tidepool.session import local_session, work_root

__all__ = ["Lake", "local_session", "work_root"]
