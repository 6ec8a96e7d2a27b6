"""stockflow: order, stock and catalogue processing for a shop, as Spark jobs.

Every operator is a pure function from DataFrames to DataFrames. Operators take
time (an ``as_of`` value or request timestamps) and order (a ``seq`` or id) as
input; none reads the clock and none collects rows to the driver.

Sub-packages:

* ``sources``   typed table specs, scans, ingestion and the CSV report writer
* ``functions`` column expressions: text cleaning, search patterns, money
  text, status labels, and the skew-safe prefix scan used by the ledger
* ``operators`` catalogue upkeep, searches, reports, order pricing and
  admission, status changes, the stock ledger, point-of-sale and access rules
* ``plans``     ready-made jobs that read a folder of shop tables and run an
  operator over them
* ``streaming`` Structured Streaming forms of the ledger and counter sales
"""

__version__ = "0.1.0"
