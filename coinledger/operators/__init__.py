"""DataFrame-to-DataFrame operators of the ledger, its checks and its analytics."""
