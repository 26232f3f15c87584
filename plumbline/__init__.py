"""Project controls for an engineering portfolio, built on Apache Spark.

Package layers, from lowest to highest:

- ``functions``: column expressions that parse text, numbers, dates and links in planning data.
- ``sources``: access to input tables, the workbook file share and stored tables.
- ``operators``: DataFrame-to-DataFrame transformations.
- ``plans``: restartable batch jobs that read, transform and publish.
- ``streaming``: jobs that incrementally update stored tables as input arrives.
- ``queries``: one entry point per result, each reading from a folder of input tables.
"""

__version__ = "0.1.0"
