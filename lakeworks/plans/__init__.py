"""End-to-end jobs.  Each job function takes a session and the folder that holds
the raw tables (one Parquet file per table) and returns the job's result as a
DataFrame; jobs that store tables write them below the session's shared folder
(see :mod:`lakeworks.session`)."""
