"""genehood: find neighbourhoods of genes across large genome collections on Spark.

The library turns the raw outputs of a gene caller (protein FASTA files) and of a
profile-HMM search (hit tables), together with a hand-written gene label table,
into neighbourhood tables: every labelled hit joined to its gene's coordinates,
its distance in genes to the neighbouring hits on the same scaffold, and the
clusters, spans and gene tracks built from them.

Every function is a plain ``DataFrame -> DataFrame`` transformation made of
built-in Spark SQL operators, so Catalyst prunes columns, pushes filters into
the scans and picks join strategies, and nothing passes through the Spark driver.
"""

__version__ = "0.1.0"
