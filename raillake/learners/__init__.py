"""Learning algorithms for encoded feature rows.

Each row has an array of ``numbers`` and an array of category ``codes``. ``categories`` gives the cardinality of
each categorical feature, which also serves as the code for unknown values. Training rows also have a ``label``
and a ``draw``: a hash of the row key that makes ordering and sharding independent of the storage layout.
"""
