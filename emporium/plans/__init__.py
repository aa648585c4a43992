"""End-to-end jobs that read a folder of landed feeds and return a result DataFrame.

Every public function here takes ``(spark, feed_dir)``, where ``feed_dir`` holds
one Parquet table per landed feed (``order_feed.parquet`` and so on).
"""
