"""Named jobs: each callable takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet``.  Jobs that write
(landing, publishing, streams) put their output under a fresh folder inside the
session's checkpoint directory (see ``questlog.sources.workspace``).
"""
