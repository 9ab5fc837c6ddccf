"""One function per named query, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the shop's tables as ``<name>.parquet``.
Jobs that store tables write them to the session catalog or below the
shared output folder (see :mod:`clicklake.session`) and return what they
wrote, read back.
"""
