"""Graph algorithms on the account transfer network, implemented with joins and aggregations only.

Every iteration materializes its state to the cluster's shared storage. A node's neighbours and a group's
members are never collected in one place.
"""
