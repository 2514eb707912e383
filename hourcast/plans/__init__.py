"""End-to-end jobs.  Each public job takes ``(spark, data_dir)`` plus keyword
parameters, reads the raw tables of ``data_dir``, writes what it must write
under the job warehouse (see :func:`hourcast.session.warehouse`) and returns
its result as a DataFrame."""
