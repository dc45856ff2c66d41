"""Jobs: each takes ``(spark, source_dir)`` (a warehouse folder) and returns a DataFrame.

* ``reports``   business reports and their JSON payloads.
* ``analysis``  clean and winsorized tables, summaries, fences, covariance.
* ``charts``    the data behind each chart.
* ``audits``    foreign-key, key-uniqueness and late-load checks.
* ``snapshot``  the start-up snapshot and the export of all chart tables.
"""
