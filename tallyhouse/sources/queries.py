"""Queries over the landed CSV records in a directory of raw tables.

Readers write rejected records to the table under ``root``, or to scratch space.
With ``strict``, the read fails on the first invalid record instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.conversion import null_date_sentinels
from tallyhouse.sources import feeds
from tallyhouse.sources.tables import read_table
from tallyhouse.storage.scratch import checkpoint_table, create_scratch_folder
