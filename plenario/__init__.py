"""plenario: council-session analytics on Spark.

Two halves, both plain DataFrame-to-DataFrame functions made of built-in Spark
expressions:

* extraction turns a corpus of Portuguese council-session transcripts, stored
  video pages and the member roster into a table of bill mentions (session
  date, bill, author, outcome, attendance, source file);
* analytics cleans the stored mention archive and answers the dashboard's
  questions: filtered indicators, rankings, monthly activity, bill histories,
  search, author co-occurrence and data-quality reports.

Sub-packages: ``sources`` (scans and sinks), ``functions`` (column expressions
and patterns), ``operators`` (DataFrame transformations), ``plans`` (jobs that
read a table folder and compose operators) and ``streaming`` (the incremental
and streaming variants).
"""

__version__ = "0.1.0"
