"""Named jobs. Every function here takes ``(spark, data_dir, ...)``, reads the
input tables it needs from ``data_dir`` and returns the job's result as a
DataFrame; ``run_*`` functions additionally write their outputs."""
