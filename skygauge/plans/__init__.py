"""Named queries: functions of ``(spark, data_dir)`` that run one job with its default settings.

``data_dir`` is a directory of input tables; see :class:`skygauge.sources.inputs.InputTables`.
Jobs that write output use a new scratch directory under ``spark.checkpoint.dir``.
Queries expressible in plain SQL have a reference ``.sql`` file of the same name in their package.
"""
