"""Query plans: each public function takes ``(spark, base_dir)``, where ``base_dir``
holds the feed tables as ``<name>.parquet``, and returns a DataFrame."""
