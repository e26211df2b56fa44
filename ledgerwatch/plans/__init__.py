"""Jobs: each reads the tables under a data folder and returns one DataFrame.

A job takes ``(spark, data_dir)``, where ``data_dir`` holds one Parquet table
per name (``tx_messages``, ``tx_store``, ``alert_store``, ``sent_edges``,
``history_rows``, ``scan_runs``). Jobs that write (stores, archives, models)
do so under a fresh folder of the shared checkpoint root and return what they
wrote, read back.
"""
