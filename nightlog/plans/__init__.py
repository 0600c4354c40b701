"""Whole jobs. Each public function takes ``(spark, data_dir)``, reads the
archive tables it needs from ``data_dir`` and returns a DataFrame. Jobs that
write output do so under a fresh folder of the session's shared working root
(``spark.checkpoint.dir``) and return what they wrote, read back."""
