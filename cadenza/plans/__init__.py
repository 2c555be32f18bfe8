"""The store's analyses. Each takes ``(spark, source, **parameters)``, where
``source`` is a folder of Parquet tables or a :class:`cadenza.Store`, and
returns a lazy DataFrame."""
