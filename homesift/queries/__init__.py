"""Every job exposed as a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet``. Jobs that write output use a new folder
under the session's checkpoint directory, then read the output back and return it.
"""
