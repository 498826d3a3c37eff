"""End-to-end jobs: each takes (spark, warehouse_dir, parameters) and returns a DataFrame.

``warehouse_dir`` holds the shop's tables as ``<table>.parquet`` datasets.  Jobs that
store a result write it to a fresh folder under the session's checkpoint root and
return a scan of what they wrote.
"""
