"""shelfline: a Spark-native retail sales and inventory warehouse.

Daily landed files and a point-of-sale message stream are cleaned, staged,
turned into a star schema with product history, tested and reported on, all
with the DataFrame, SQL and Structured Streaming APIs.

Sub-packages:

* ``functions``  - column expressions (text cleanup, surrogate keys, money, payload parsing)
* ``sources``    - landing CSV files, raw table loads, message sources
* ``operators``  - DataFrame -> DataFrame transforms (staging, history, dimensions,
                   facts, reports, data-quality checks, sketches)
* ``streaming``  - Structured Streaming jobs (POS ingest, dead letters, live totals,
                   landing-file arrival)
* ``plans``      - whole jobs over a folder of raw tables, each ``(spark, data_dir)``
"""

__version__ = "0.1.0"
