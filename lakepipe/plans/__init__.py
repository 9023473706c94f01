"""End-to-end jobs.

Each job takes a ``SparkSession`` and the folder holding the input tables
(one Parquet table per name) and returns a DataFrame with the job's result.
Jobs that write output do so under a fresh folder from
``lakepipe.session.work_dir`` and return the written data read back.
"""
