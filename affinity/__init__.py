"""Co-occurrence recommendations on Spark.

Two families of batch jobs, each a chain of DataFrame operators:

* friend recommendation: for every member, the people they are not yet linked
  to, ranked by the number of friend lists the two share;
* market-basket mining: A-Priori frequent items, pairs and triples counted by
  occurrence, and the association rules they imply ranked by confidence.

Around them sit text readers and writers, change-event and receipt intake,
streaming maintenance of the same results, and approximate variants.
"""

__version__ = "0.1.0"
